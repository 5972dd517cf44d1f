-- Distinct action countries, null included.
SELECT DISTINCT actiongeo_countrycode AS country FROM news_events
