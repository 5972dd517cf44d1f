-- The actor-type matrix over conflicts, with mean and worst score.
SELECT actor1type1code AS source_type, actor2type1code AS target_type,
       CAST(count(*) AS BIGINT) AS conflicts,
       avg(goldsteinscale) AS avg_intensity, min(goldsteinscale) AS worst_intensity
FROM news_events
WHERE actor1type1code IN ('GOV', 'MIL', 'REB', 'OPP', 'COP', 'MED', 'BUS', 'CVL', 'NGO')
  AND actor2type1code IN ('GOV', 'MIL', 'REB', 'OPP', 'COP', 'MED', 'BUS', 'CVL', 'NGO')
  AND goldsteinscale IS NOT NULL AND goldsteinscale < 0
GROUP BY 1, 2
