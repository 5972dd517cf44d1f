-- Events per (region, root event code); a country in two regions counts in both.
SELECT coalesce(r.region, 'Unclassified') AS region, e.eventrootcode AS root_code,
       CAST(count(*) AS BIGINT) AS events
FROM news_events e LEFT JOIN country_regions r ON e.actiongeo_countrycode = r.country_code
WHERE e.actiongeo_countrycode IS NOT NULL AND e.eventrootcode IS NOT NULL
GROUP BY 1, 2
