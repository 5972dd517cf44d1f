WITH held AS (
    SELECT table_name, try_strptime(batch_ts::varchar, '%Y%m%d%H%M%S') AS due_at
    FROM (SELECT 'news_events' AS table_name, batch_ts FROM news_events UNION SELECT 'mentions', batch_ts FROM mentions
          UNION SELECT 'gkg', batch_ts FROM gkg)
    WHERE length(batch_ts::varchar) = 14 AND epoch(try_strptime(batch_ts::varchar, '%Y%m%d%H%M%S')) % 900 = 0),
due AS (SELECT unnest(generate_series(min(due_at), max(due_at), INTERVAL 15 MINUTES)) AS due_at FROM held),
landed AS (
    SELECT DISTINCT CASE WHEN archive_name ILIKE '%.export.csv.zip' THEN 'news_events' WHEN archive_name ILIKE '%.mentions.csv.zip' THEN 'mentions'
                         WHEN archive_name ILIKE '%.gkg.csv.zip' THEN 'gkg' END AS table_name,
           try_strptime(left(archive_name, 14), '%Y%m%d%H%M%S') AS due_at
    FROM feed_archives),
missing AS (
    SELECT table_name, due_at, epoch(due_at) // 900 - row_number() OVER (PARTITION BY table_name ORDER BY due_at) AS run
    FROM due, (VALUES ('news_events'), ('mentions'), ('gkg')) t(table_name)
    WHERE (table_name, due_at) NOT IN (SELECT (table_name, due_at) FROM held))
SELECT m.table_name, strftime(min(m.due_at), '%Y%m%d%H%M%S')::bigint AS first_batch, strftime(max(m.due_at), '%Y%m%d%H%M%S')::bigint AS last_batch,
       count(*) AS batches, count(l.due_at) AS landed
FROM missing m LEFT JOIN landed l ON m.table_name = l.table_name AND m.due_at = l.due_at
GROUP BY m.table_name, run
