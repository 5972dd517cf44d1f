-- The ten action countries with the fewest events.
SELECT actiongeo_countrycode AS country, CAST(count(*) AS BIGINT) AS events
FROM news_events WHERE actiongeo_countrycode IS NOT NULL
GROUP BY 1 ORDER BY events ASC, country ASC LIMIT 10
