WITH reports AS (
    SELECT globaleventid, mentionsourcename AS outlet, min(epoch(try_strptime(mentiontimedate::varchar, '%Y%m%d%H%M%S'))) AS at
    FROM mentions
    WHERE mentionsourcename IS NOT NULL AND length(mentiontimedate::varchar) = 14
      AND try_strptime(mentiontimedate::varchar, '%Y%m%d%H%M%S') IS NOT NULL
    GROUP BY ALL)
SELECT l.outlet AS leader, f.outlet AS follower, count(*) FILTER (l.at < f.at) AS led_events, count(*) AS shared_events,
       avg(f.at - l.at) FILTER (l.at < f.at) / 3600 AS mean_lead_hours
FROM reports l JOIN reports f ON l.globaleventid = f.globaleventid AND l.outlet <> f.outlet
GROUP BY ALL HAVING led_events > 0
