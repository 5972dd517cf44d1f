-- Per mentioned event: first hour, latency from its feed batch, peak hour, volume, first-day share.
WITH h AS (
  SELECT globaleventid AS event_id,
         date_trunc('hour', try_strptime(CAST(mentiontimedate AS VARCHAR), '%Y%m%d%H%M%S')) AS hour,
         CAST(count(*) AS BIGINT) AS mentions,
         min(try_strptime(CAST(mentiontimedate AS VARCHAR), '%Y%m%d%H%M%S')) AS earliest
  FROM mentions
  WHERE globaleventid IS NOT NULL
    AND try_strptime(CAST(mentiontimedate AS VARCHAR), '%Y%m%d%H%M%S') IS NOT NULL
  GROUP BY 1, 2
), f AS (
  SELECT *, min(hour) OVER (PARTITION BY event_id) AS first_hour,
         row_number() OVER (PARTITION BY event_id ORDER BY mentions DESC, hour ASC) AS peak_rank
  FROM h
), s AS (
  SELECT event_id, min(first_hour) AS first_hour, min(earliest) AS earliest,
         min(hour) FILTER (WHERE peak_rank = 1) AS peak_hour,
         max(mentions) AS peak_mentions, CAST(sum(mentions) AS BIGINT) AS mentions,
         sum(mentions) FILTER (WHERE hour < first_hour + INTERVAL 24 HOUR) AS first_day
  FROM f GROUP BY 1
), e AS (
  SELECT DISTINCT globaleventid, try_strptime(CAST(dateadded AS VARCHAR), '%Y%m%d%H%M%S') AS added FROM news_events
)
SELECT s.event_id, s.first_hour, (epoch(s.earliest) - epoch(e.added)) / 3600.0 AS latency_hours,
       s.peak_hour, s.peak_mentions, s.mentions, CAST(s.first_day AS DOUBLE) / s.mentions AS first_day_share
FROM s LEFT JOIN e ON s.event_id = e.globaleventid
