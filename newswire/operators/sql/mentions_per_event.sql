-- Mention rows per distinct (event, actor countries); zero when never mentioned.
WITH c AS (SELECT globaleventid, count(*) AS n FROM mentions GROUP BY 1),
     k AS (SELECT DISTINCT globaleventid, actor1countrycode, actor2countrycode FROM news_events)
SELECT k.globaleventid, k.actor1countrycode, k.actor2countrycode,
       CAST(coalesce(c.n, 0) AS BIGINT) AS mentions
FROM k LEFT JOIN c ON k.globaleventid = c.globaleventid
