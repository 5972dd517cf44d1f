-- Correlation of a day's tone with the next calendar day's conflicts.
WITH d AS (
  SELECT CAST(try_strptime(CAST(sqldate AS VARCHAR), '%Y%m%d') AS DATE) AS day,
         avg(avgtone) AS avg_tone,
         CAST(count(*) FILTER (WHERE goldsteinscale < 0) AS DOUBLE) AS conflicts
  FROM news_events
  WHERE sqldate IS NOT NULL AND avgtone IS NOT NULL AND goldsteinscale IS NOT NULL
  GROUP BY 1
), p AS (
  SELECT a.avg_tone, b.conflicts AS next_conflicts
  FROM d a JOIN d b ON b.day = CAST(a.day + INTERVAL 1 DAY AS DATE)
)
SELECT CASE WHEN count(*) < 2 OR stddev_samp(avg_tone) = 0 OR stddev_samp(next_conflicts) = 0 THEN NULL
            ELSE covar_samp(avg_tone, next_conflicts) / (stddev_samp(avg_tone) * stddev_samp(next_conflicts)) END
         AS correlation,
       CAST(count(*) AS BIGINT) AS pairs
FROM p
