-- Per action country (null kept): mean score, mean tone, events.
SELECT actiongeo_countrycode AS country, avg(goldsteinscale) AS avg_score, avg(avgtone) AS avg_tone,
       CAST(count(*) AS BIGINT) AS events
FROM news_events GROUP BY 1
