-- Hours whose previous observed hour (0 if none) had no mentions: each event's first hour.
WITH h AS (
  SELECT globaleventid AS event_id,
         date_trunc('hour', try_strptime(CAST(mentiontimedate AS VARCHAR), '%Y%m%d%H%M%S')) AS hour,
         CAST(count(*) AS BIGINT) AS mentions
  FROM mentions
  WHERE globaleventid IS NOT NULL
    AND try_strptime(CAST(mentiontimedate AS VARCHAR), '%Y%m%d%H%M%S') IS NOT NULL
  GROUP BY 1, 2
), p AS (
  SELECT *, coalesce(lag(mentions) OVER (PARTITION BY event_id ORDER BY hour), 0) AS previous_mentions FROM h
)
SELECT event_id, hour, mentions, CAST(previous_mentions AS BIGINT) AS previous_mentions
FROM p WHERE previous_mentions = 0 AND mentions >= 1
