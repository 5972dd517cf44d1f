-- Per action country: distinct outlets, mention pairs, distinct events and outlets per event.
WITH p AS (
  SELECT m.mentionsourcename, m.globaleventid, e.actiongeo_countrycode AS country
  FROM mentions m JOIN news_events e ON m.globaleventid = e.globaleventid
  WHERE m.globaleventid IS NOT NULL AND m.mentionsourcename IS NOT NULL
    AND e.actiongeo_countrycode IS NOT NULL
)
SELECT country, CAST(count(DISTINCT mentionsourcename) AS BIGINT) AS outlets,
       CAST(count(*) AS BIGINT) AS mentions,
       CAST(count(DISTINCT globaleventid) AS BIGINT) AS events,
       CAST(count(DISTINCT mentionsourcename) AS DOUBLE) / count(DISTINCT globaleventid) AS diversity_index
FROM p GROUP BY 1
