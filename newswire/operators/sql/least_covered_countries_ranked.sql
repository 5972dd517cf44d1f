-- The ten least covered action countries with their rank.
WITH c AS (
  SELECT actiongeo_countrycode AS country, CAST(count(*) AS BIGINT) AS events
  FROM news_events WHERE actiongeo_countrycode IS NOT NULL GROUP BY 1
)
SELECT country, events, rank FROM (
  SELECT *, CAST(row_number() OVER (ORDER BY events ASC, country ASC) AS INTEGER) AS rank FROM c
) WHERE rank <= 10
