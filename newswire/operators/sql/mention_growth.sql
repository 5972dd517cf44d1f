-- Mentions in the last 24 clock hours against the 24 before.
WITH h AS (
  SELECT globaleventid AS event_id,
         date_trunc('hour', try_strptime(CAST(mentiontimedate AS VARCHAR), '%Y%m%d%H%M%S')) AS hour,
         CAST(count(*) AS BIGINT) AS mentions
  FROM mentions
  WHERE globaleventid IS NOT NULL
    AND try_strptime(CAST(mentiontimedate AS VARCHAR), '%Y%m%d%H%M%S') IS NOT NULL
  GROUP BY 1, 2
), k AS (
  SELECT *, CAST(epoch(hour) AS BIGINT) // 3600 AS hk FROM h
), w AS (
  SELECT event_id, hour, mentions,
         CAST(sum(mentions) OVER (PARTITION BY event_id ORDER BY hk
                                  RANGE BETWEEN 23 PRECEDING AND CURRENT ROW) AS BIGINT) AS mentions_24h,
         CAST(sum(mentions) OVER (PARTITION BY event_id ORDER BY hk
                                  RANGE BETWEEN 47 PRECEDING AND 24 PRECEDING) AS BIGINT) AS previous_24h
  FROM k
)
SELECT event_id, hour, mentions, mentions_24h, previous_24h,
       mentions_24h - coalesce(previous_24h, 0) AS increase,
       CAST(mentions_24h AS DOUBLE) / previous_24h AS growth_factor
FROM w
