-- Event ids named by mentions but absent from the event table.
SELECT m.globaleventid AS event_id, CAST(count(*) AS BIGINT) AS mentions,
       min(try_strptime(CAST(m.mentiontimedate AS VARCHAR), '%Y%m%d%H%M%S')) AS first_mention,
       CAST(count(DISTINCT m.batch_ts) AS BIGINT) AS batches
FROM mentions m
WHERE m.globaleventid IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM news_events e WHERE e.globaleventid = m.globaleventid)
GROUP BY 1
