-- Hourly mentions summed over this and the 23 previous observed hours (rows).
WITH h AS (
  SELECT globaleventid AS event_id,
         date_trunc('hour', try_strptime(CAST(mentiontimedate AS VARCHAR), '%Y%m%d%H%M%S')) AS hour,
         CAST(count(*) AS BIGINT) AS mentions
  FROM mentions
  WHERE globaleventid IS NOT NULL
    AND try_strptime(CAST(mentiontimedate AS VARCHAR), '%Y%m%d%H%M%S') IS NOT NULL
  GROUP BY 1, 2
)
SELECT event_id, hour, mentions,
       CAST(sum(mentions) OVER (PARTITION BY event_id ORDER BY hour
                                ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) AS BIGINT) AS rolling_mentions
FROM h
