-- Event hours with at least 100 mentions and none in the clock hour before.
WITH h AS (
  SELECT globaleventid AS event_id,
         date_trunc('hour', try_strptime(CAST(mentiontimedate AS VARCHAR), '%Y%m%d%H%M%S')) AS hour,
         CAST(count(*) AS BIGINT) AS mentions
  FROM mentions
  WHERE globaleventid IS NOT NULL
    AND try_strptime(CAST(mentiontimedate AS VARCHAR), '%Y%m%d%H%M%S') IS NOT NULL
  GROUP BY 1, 2
)
SELECT a.event_id, a.hour, a.mentions, CAST(0 AS BIGINT) AS previous_mentions
FROM h a
WHERE a.mentions >= 100
  AND NOT EXISTS (SELECT 1 FROM h b WHERE b.event_id = a.event_id AND b.hour = a.hour - INTERVAL 1 HOUR)
