-- Batches kept at or after the latest batch minus one hour, with their row counts.
WITH b AS (
  SELECT 'news_events' AS table_name, batch_ts FROM news_events
  UNION ALL SELECT 'mentions', batch_ts FROM mentions
  UNION ALL SELECT 'gkg', batch_ts FROM gkg
), cutoff AS (
  SELECT strptime(CAST(max(batch_ts) AS VARCHAR), '%Y%m%d%H%M%S') - INTERVAL 1 HOUR AS t FROM b
)
SELECT table_name, batch_ts, CAST(count(*) AS BIGINT) AS rows
FROM b, cutoff
WHERE strptime(CAST(batch_ts AS VARCHAR), '%Y%m%d%H%M%S') >= cutoff.t
GROUP BY 1, 2
