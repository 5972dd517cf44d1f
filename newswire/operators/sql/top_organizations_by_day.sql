-- The ten most listed organizations per document day.
WITH t AS (
  SELECT CAST(try_strptime(substr(CAST(date AS VARCHAR), 1, 8), '%Y%m%d') AS DATE) AS day,
         unnest(string_split(organizations, ';')) AS organization
  FROM gkg WHERE organizations IS NOT NULL
), c AS (
  SELECT day, organization, CAST(count(*) AS BIGINT) AS mentions FROM t WHERE organization <> '' GROUP BY 1, 2
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY mentions DESC, organization ASC) AS INTEGER) AS rank
  FROM c
)
SELECT day, organization, mentions, rank FROM r WHERE rank <= 10
