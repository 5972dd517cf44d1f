-- Per event day: mean tone, conflicts and events.
SELECT CAST(try_strptime(CAST(sqldate AS VARCHAR), '%Y%m%d') AS DATE) AS day,
       avg(avgtone) AS avg_tone,
       CAST(count(*) FILTER (WHERE goldsteinscale < 0) AS BIGINT) AS conflicts,
       CAST(count(*) AS BIGINT) AS events
FROM news_events
WHERE sqldate IS NOT NULL AND avgtone IS NOT NULL AND goldsteinscale IS NOT NULL
GROUP BY 1
