-- Breaking-news hours with the event's country, root code, tone and score.
WITH h AS (
  SELECT globaleventid AS event_id,
         date_trunc('hour', try_strptime(CAST(mentiontimedate AS VARCHAR), '%Y%m%d%H%M%S')) AS hour,
         CAST(count(*) AS BIGINT) AS mentions
  FROM mentions
  WHERE globaleventid IS NOT NULL
    AND try_strptime(CAST(mentiontimedate AS VARCHAR), '%Y%m%d%H%M%S') IS NOT NULL
  GROUP BY 1, 2
), alerts AS (
  SELECT a.event_id, a.hour, a.mentions
  FROM h a
  WHERE a.mentions >= 100
    AND NOT EXISTS (SELECT 1 FROM h b WHERE b.event_id = a.event_id AND b.hour = a.hour - INTERVAL 1 HOUR)
), ev AS (
  SELECT DISTINCT ON (globaleventid) globaleventid, actiongeo_countrycode, eventrootcode, avgtone, goldsteinscale
  FROM news_events
)
SELECT a.event_id, a.hour, a.mentions, e.actiongeo_countrycode AS country, e.eventrootcode AS root_code,
       e.avgtone, e.goldsteinscale
FROM alerts a LEFT JOIN ev e ON a.event_id = e.globaleventid
