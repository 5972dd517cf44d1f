-- Conflict intensity per ISO week (Monday) and action country.
SELECT CAST(date_trunc('week', CAST(try_strptime(CAST(sqldate AS VARCHAR), '%Y%m%d') AS DATE)) AS DATE) AS week,
       actiongeo_countrycode AS country,
       avg(goldsteinscale) AS avg_intensity,
       CAST(count(*) AS BIGINT) AS conflict_events
FROM news_events
WHERE sqldate IS NOT NULL AND actiongeo_countrycode IS NOT NULL
  AND goldsteinscale IS NOT NULL AND goldsteinscale < 0
GROUP BY 1, 2
