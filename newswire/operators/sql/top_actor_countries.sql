-- The ten actor-1 countries with the most events, null as a group.
SELECT actor1countrycode, CAST(count(*) AS BIGINT) AS events FROM news_events
GROUP BY 1 ORDER BY events DESC, actor1countrycode ASC NULLS LAST LIMIT 10
