-- Events per region when each country takes its first region in byte order.
WITH first_region AS (
  SELECT country_code, min(region) AS region FROM country_regions GROUP BY 1
)
SELECT coalesce(f.region, 'Unclassified') AS region, CAST(count(*) AS BIGINT) AS events
FROM news_events e LEFT JOIN first_region f ON e.actiongeo_countrycode = f.country_code
GROUP BY 1
