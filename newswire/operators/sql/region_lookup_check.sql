-- Lookup codes in several regions, and codes that are not two capitals.
WITH c AS (SELECT country_code, CAST(count(DISTINCT region) AS BIGINT) AS regions FROM country_regions GROUP BY 1)
SELECT country_code, 'several regions' AS issue, regions FROM c WHERE regions > 1
UNION ALL
SELECT country_code, 'malformed' AS issue, regions FROM c WHERE NOT regexp_full_match(country_code, '[A-Z]{2}')
