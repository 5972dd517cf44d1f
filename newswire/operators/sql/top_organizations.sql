-- The ten most listed organizations over all documents.
WITH t AS (SELECT unnest(string_split(organizations, ';')) AS organization FROM gkg WHERE organizations IS NOT NULL)
SELECT organization, CAST(count(*) AS BIGINT) AS mentions FROM t WHERE organization <> ''
GROUP BY 1 ORDER BY mentions DESC, organization ASC LIMIT 10
