-- Conflicts per actor ethnic code, counting both actors.
WITH c AS (
  SELECT goldsteinscale, actor1ethniccode, actor2ethniccode FROM news_events
  WHERE goldsteinscale IS NOT NULL AND goldsteinscale < 0
), items AS (
  SELECT goldsteinscale, actor1ethniccode AS ethnicity FROM c WHERE actor1ethniccode IS NOT NULL AND actor1ethniccode <> ''
  UNION ALL
  SELECT goldsteinscale, actor2ethniccode AS ethnicity FROM c WHERE actor2ethniccode IS NOT NULL AND actor2ethniccode <> ''
)
SELECT ethnicity, CAST(count(*) AS BIGINT) AS conflicts,
       avg(goldsteinscale) AS avg_intensity, min(goldsteinscale) AS worst_intensity
FROM items GROUP BY 1
