-- Per outlet: mentions, distinct events and action countries, share of all mentions naming an outlet.
WITH named AS (
  SELECT mentionsourcename, globaleventid FROM mentions
  WHERE mentionsourcename IS NOT NULL AND globaleventid IS NOT NULL
), countries AS (
  SELECT DISTINCT globaleventid, actiongeo_countrycode FROM news_events WHERE actiongeo_countrycode IS NOT NULL
)
SELECT n.mentionsourcename AS outlet, CAST(count(*) AS BIGINT) AS mentions,
       CAST(count(DISTINCT n.globaleventid) AS BIGINT) AS events,
       CAST(count(DISTINCT c.actiongeo_countrycode) AS BIGINT) AS countries,
       CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM named) AS share
FROM named n LEFT JOIN countries c ON n.globaleventid = c.globaleventid
GROUP BY 1
