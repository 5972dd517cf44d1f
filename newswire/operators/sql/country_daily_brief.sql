-- One row per (day, action country): volume, its daily rank, conflicts, intensity, tone, mentions.
WITH c AS (
  SELECT CAST(try_strptime(CAST(sqldate AS VARCHAR), '%Y%m%d') AS DATE) AS day,
         actiongeo_countrycode AS country,
         CAST(count(*) AS BIGINT) AS events,
         CAST(count(*) FILTER (WHERE goldsteinscale < 0) AS BIGINT) AS conflicts,
         avg(goldsteinscale) FILTER (WHERE goldsteinscale < 0) AS avg_intensity,
         avg(avgtone) AS avg_tone,
         CAST(coalesce(sum(nummentions), 0) AS BIGINT) AS reported_mentions
  FROM news_events
  WHERE sqldate IS NOT NULL AND actiongeo_countrycode IS NOT NULL
  GROUP BY 1, 2
)
SELECT day, country, events,
       CAST(row_number() OVER (PARTITION BY day ORDER BY events DESC, country ASC) AS INTEGER) AS rank,
       conflicts, avg_intensity, avg_tone, reported_mentions
FROM c
