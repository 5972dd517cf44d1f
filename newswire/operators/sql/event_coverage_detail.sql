-- Per event: country, mentions, distinct outlets, first and last valid mention time.
WITH e AS (
  SELECT DISTINCT ON (globaleventid) globaleventid, actiongeo_countrycode AS country FROM news_events
), m AS (
  SELECT globaleventid, count(*) AS n, count(DISTINCT mentionsourcename) AS o,
         min(try_strptime(CAST(mentiontimedate AS VARCHAR), '%Y%m%d%H%M%S')) AS first_mention,
         max(try_strptime(CAST(mentiontimedate AS VARCHAR), '%Y%m%d%H%M%S')) AS last_mention
  FROM mentions GROUP BY 1
)
SELECT e.globaleventid, e.country, CAST(coalesce(m.n, 0) AS BIGINT) AS mentions,
       CAST(coalesce(m.o, 0) AS BIGINT) AS outlets, m.first_mention, m.last_mention
FROM e LEFT JOIN m ON e.globaleventid = m.globaleventid
