-- The ten most frequent themes per (region, year), counting every (theme, location) pair.
WITH d AS (
  SELECT row_number() OVER () AS rid, TRY_CAST(substr(CAST(date AS VARCHAR), 1, 4) AS INTEGER) AS year,
         themes, locations
  FROM gkg WHERE themes IS NOT NULL AND locations IS NOT NULL
), th AS (
  SELECT rid, year, unnest(string_split(themes, ';')) AS theme FROM d
), lo AS (
  SELECT rid, regexp_extract(unnest(string_split(locations, ';')), '#([A-Z]{2})#', 1) AS country FROM d
), pairs AS (
  SELECT th.year, th.theme, lo.country FROM th JOIN lo ON th.rid = lo.rid
  WHERE th.theme <> '' AND lo.country <> ''
), c AS (
  SELECT coalesce(r.region, 'Unclassified') AS region, p.year, p.theme, CAST(count(*) AS BIGINT) AS frequency
  FROM pairs p LEFT JOIN country_regions r ON p.country = r.country_code
  GROUP BY 1, 2, 3
), k AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY region, year ORDER BY frequency DESC, theme ASC) AS INTEGER) AS rank
  FROM c
)
SELECT region, year, theme, frequency, rank FROM k WHERE rank <= 10
