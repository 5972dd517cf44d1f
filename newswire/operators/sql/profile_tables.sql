-- Every input table's columns with position, Spark type name and row count.
WITH cols AS (
  SELECT table_name, column_name, CAST(ordinal_position AS INTEGER) AS position,
         CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double'
                        WHEN 'VARCHAR' THEN 'string' WHEN 'BLOB' THEN 'binary'
                        WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'TIMESTAMP' THEN 'timestamp'
                        ELSE lower(data_type) END AS data_type
  FROM information_schema.columns
  WHERE table_name IN ('news_events', 'mentions', 'gkg', 'country_regions', 'feed_manifest', 'feed_archives')
), counts AS (
  SELECT 'news_events' AS t, count(*) AS n FROM news_events
  UNION ALL SELECT 'mentions', count(*) FROM mentions
  UNION ALL SELECT 'gkg', count(*) FROM gkg
  UNION ALL SELECT 'country_regions', count(*) FROM country_regions
  UNION ALL SELECT 'feed_manifest', count(*) FROM feed_manifest
  UNION ALL SELECT 'feed_archives', count(*) FROM feed_archives
)
SELECT c.table_name, c.column_name, c.position, c.data_type, CAST(n.n AS BIGINT) AS rows
FROM cols c JOIN counts n ON c.table_name = n.t
