-- Events per ordered pair of actor types, both among the nine types.
SELECT actor1type1code AS source_type, actor2type1code AS target_type,
       CAST(count(*) AS BIGINT) AS interactions
FROM news_events
WHERE actor1type1code IN ('GOV', 'MIL', 'REB', 'OPP', 'COP', 'MED', 'BUS', 'CVL', 'NGO')
  AND actor2type1code IN ('GOV', 'MIL', 'REB', 'OPP', 'COP', 'MED', 'BUS', 'CVL', 'NGO')
GROUP BY 1, 2
