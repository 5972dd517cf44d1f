WITH per_outlet AS (
    SELECT actiongeo_countrycode AS country, mentionsourcename AS outlet, count(*) AS n
    FROM mentions JOIN news_events USING (globaleventid)
    WHERE mentionsourcename IS NOT NULL AND actiongeo_countrycode IS NOT NULL
    GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY country ORDER BY n DESC, outlet) AS place FROM per_outlet)
SELECT country, sum(n)::bigint AS mentions, count(*) AS outlets, (sum(n) FILTER (place <= 10))::bigint AS top_mentions,
       sum(n) FILTER (place <= 10) / sum(n) AS top_share
FROM ranked GROUP BY country
