-- Mean tone and score per ordered pair of actor countries.
SELECT actor1countrycode AS source, actor2countrycode AS target, CAST(count(*) AS BIGINT) AS events,
       avg(avgtone) AS avg_tone, avg(goldsteinscale) AS avg_score
FROM news_events
WHERE actor1countrycode IS NOT NULL AND actor2countrycode IS NOT NULL
  AND actor1countrycode <> actor2countrycode AND avgtone IS NOT NULL
GROUP BY 1, 2
