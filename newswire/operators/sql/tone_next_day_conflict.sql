-- Each day's tone and conflicts beside the next calendar day's conflicts.
WITH d AS (
  SELECT CAST(try_strptime(CAST(sqldate AS VARCHAR), '%Y%m%d') AS DATE) AS day,
         avg(avgtone) AS avg_tone,
         CAST(count(*) FILTER (WHERE goldsteinscale < 0) AS BIGINT) AS conflicts
  FROM news_events
  WHERE sqldate IS NOT NULL AND avgtone IS NOT NULL AND goldsteinscale IS NOT NULL
  GROUP BY 1
)
SELECT a.day, a.avg_tone, a.conflicts, b.conflicts AS next_conflicts
FROM d a LEFT JOIN d b ON b.day = CAST(a.day + INTERVAL 1 DAY AS DATE)
