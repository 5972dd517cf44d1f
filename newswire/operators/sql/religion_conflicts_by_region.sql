-- Conflicts per (region, religion), counting both actors.
WITH c AS (
  SELECT actiongeo_countrycode AS country, goldsteinscale, actor1religion1code, actor2religion1code
  FROM news_events
  WHERE goldsteinscale IS NOT NULL AND goldsteinscale < 0 AND actiongeo_countrycode IS NOT NULL
), items AS (
  SELECT country, goldsteinscale, actor1religion1code AS religion FROM c WHERE actor1religion1code IS NOT NULL
  UNION ALL
  SELECT country, goldsteinscale, actor2religion1code AS religion FROM c WHERE actor2religion1code IS NOT NULL
)
SELECT coalesce(r.region, 'Unclassified') AS region, i.religion,
       CAST(count(*) AS BIGINT) AS conflicts, avg(i.goldsteinscale) AS avg_intensity
FROM items i LEFT JOIN country_regions r ON i.country = r.country_code
GROUP BY 1, 2
