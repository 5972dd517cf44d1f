-- Each landed archive against the routed update list: listed, how often, size and MD5 match.
WITH f AS (
  SELECT regexp_split_to_array(regexp_replace(line, '^\s+|\s+$', '', 'g'), '\s+') AS parts FROM feed_manifest
), routed AS (
  SELECT TRY_CAST(parts[1] AS BIGINT) AS size, parts[2] AS checksum, parts[3] AS url
  FROM f
  WHERE len(parts) = 3
    AND (lower(parts[3]) LIKE '%.export.%' OR lower(parts[3]) LIKE '%events%'
         OR lower(parts[3]) LIKE '%gkg%' OR lower(parts[3]) LIKE '%mentions%')
), l AS (
  SELECT split_part(url, '/', -1) AS name, size, lower(checksum) AS checksum FROM routed
)
SELECT a.archive_name, count(l.name) > 0 AS listed, CAST(count(l.name) AS BIGINT) AS listings,
       coalesce(bool_or(l.size = octet_length(a.content)), false) AS size_ok,
       coalesce(bool_or(l.checksum = md5(a.content)), false) AS checksum_ok
FROM feed_archives a LEFT JOIN l ON l.name = a.archive_name
GROUP BY a.archive_name
