-- Directed country edges labelled diplomatic or conflict.
SELECT actor1countrycode AS source, actor2countrycode AS target,
       CASE WHEN goldsteinscale >= 0 THEN 'diplomatic' ELSE 'conflict' END AS relation,
       CAST(count(*) AS BIGINT) AS weight, avg(goldsteinscale) AS avg_score
FROM news_events
WHERE goldsteinscale IS NOT NULL AND actor1countrycode IS NOT NULL
  AND actor2countrycode IS NOT NULL AND actor1countrycode <> actor2countrycode
GROUP BY 1, 2, 3
