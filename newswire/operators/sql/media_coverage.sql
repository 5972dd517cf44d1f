-- Per action country: events, reported mentions and their ratio.
SELECT actiongeo_countrycode AS country, CAST(count(*) AS BIGINT) AS events,
       CAST(sum(nummentions) AS BIGINT) AS mentions,
       CAST(sum(nummentions) AS DOUBLE) / count(*) AS mentions_per_event
FROM news_events WHERE actiongeo_countrycode IS NOT NULL AND nummentions IS NOT NULL
GROUP BY 1
