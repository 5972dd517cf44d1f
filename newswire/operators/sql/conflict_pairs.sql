-- Conflicts per unordered pair of actor countries.
SELECT least(actor1countrycode, actor2countrycode) AS country_a,
       greatest(actor1countrycode, actor2countrycode) AS country_b,
       CAST(count(*) AS BIGINT) AS conflicts,
       avg(goldsteinscale) AS avg_intensity, min(goldsteinscale) AS worst_intensity
FROM news_events
WHERE actor1countrycode IS NOT NULL AND actor2countrycode IS NOT NULL
  AND actor1countrycode <> actor2countrycode
  AND goldsteinscale IS NOT NULL AND goldsteinscale < 0
GROUP BY 1, 2
