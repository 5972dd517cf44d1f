-- Correlation across days of mean tone and same-day conflicts.
WITH d AS (
  SELECT CAST(try_strptime(CAST(sqldate AS VARCHAR), '%Y%m%d') AS DATE) AS day,
         avg(avgtone) AS avg_tone,
         CAST(count(*) FILTER (WHERE goldsteinscale < 0) AS DOUBLE) AS conflicts
  FROM news_events
  WHERE sqldate IS NOT NULL AND avgtone IS NOT NULL AND goldsteinscale IS NOT NULL
  GROUP BY 1
)
SELECT CASE WHEN count(*) < 2 OR stddev_samp(avg_tone) = 0 OR stddev_samp(conflicts) = 0 THEN NULL
            ELSE covar_samp(avg_tone, conflicts) / (stddev_samp(avg_tone) * stddev_samp(conflicts)) END
         AS correlation,
       CAST(count(*) AS BIGINT) AS days
FROM d
