-- Update-list lines split into size, checksum and URL, routed to a table.
WITH f AS (
  SELECT timezone('UTC', polled_at) AS polled_at, regexp_split_to_array(regexp_replace(line, '^\s+|\s+$', '', 'g'), '\s+') AS parts
  FROM feed_manifest
), p AS (
  SELECT polled_at, TRY_CAST(parts[1] AS BIGINT) AS size, parts[2] AS checksum, parts[3] AS url,
         CASE WHEN lower(parts[3]) LIKE '%.export.%' THEN 'events'
              WHEN lower(parts[3]) LIKE '%events%' THEN 'events'
              WHEN lower(parts[3]) LIKE '%gkg%' THEN 'gkg'
              WHEN lower(parts[3]) LIKE '%mentions%' THEN 'mentions' END AS target_table
  FROM f WHERE len(parts) = 3
)
SELECT * FROM p WHERE target_table IS NOT NULL
