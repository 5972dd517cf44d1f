-- Per action country, all events tied first by tone ascending, null tones first.
SELECT country, globaleventid, avgtone, CAST(1 AS INTEGER) AS rank FROM (
  SELECT actiongeo_countrycode AS country, globaleventid, avgtone,
         rank() OVER (PARTITION BY actiongeo_countrycode ORDER BY avgtone ASC NULLS FIRST) AS r
  FROM news_events
) WHERE r = 1
