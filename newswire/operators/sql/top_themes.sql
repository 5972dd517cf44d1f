-- The ten most listed themes over all documents.
WITH t AS (SELECT unnest(string_split(themes, ';')) AS theme FROM gkg WHERE themes IS NOT NULL)
SELECT theme, CAST(count(*) AS BIGINT) AS mentions FROM t WHERE theme <> ''
GROUP BY 1 ORDER BY mentions DESC, theme ASC LIMIT 10
