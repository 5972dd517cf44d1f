-- Scored events split into cooperation and conflict.
SELECT CASE WHEN goldsteinscale >= 0 THEN 'Cooperation' ELSE 'Conflict' END AS event_class,
       CAST(count(*) AS BIGINT) AS events
FROM news_events WHERE goldsteinscale IS NOT NULL GROUP BY 1
