"""The daily record of a country: what happened, how it was covered and how often documents name it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newswire.functions import day_of, day_of_prefix, is_conflict, location_country

EVENT = "globaleventid"
CELL = ["day", "country"]


def daily_country_record(ev: DataFrame, mentions: DataFrame, gkg: DataFrame) -> DataFrame:
    """Events, conflicts, mean tone, mentions, outlets and documents per (day, action country).

    The inputs hold each record once.  Mentions count on the day and for the country of their event; a document counts on
    its own day for each country it locates.  Mentions are counted per event and outlet before they meet the events, so an event
    that draws a large part of them is a few rows there.
    """
    placed = (ev.select(EVENT, day_of("sqldate").alias("day"), F.col("actiongeo_countrycode").alias("country"),
                        "goldsteinscale", "avgtone").where("day is not null and country is not null"))
    happened = placed.groupBy(*CELL).agg(F.count("*").alias("events"), F.count_if(is_conflict()).alias("conflicts"),
                                         F.avg("avgtone").alias("avg_tone"))
    per_outlet = mentions.groupBy(EVENT, "mentionsourcename").agg(F.count("*").alias("n"))
    covered = (per_outlet.join(placed.select(EVENT, *CELL), EVENT).groupBy(*CELL)
               .agg(F.sum("n").alias("mentions"), F.countDistinct("mentionsourcename").alias("outlets")))
    countries = F.array_distinct(F.transform(F.split("locations", ";", -1), location_country))
    named = (gkg.select(day_of_prefix("date").alias("day"), F.explode(countries).alias("country"))
             .where("day is not null and country <> ''").groupBy(*CELL).agg(F.count("*").alias("documents")))
    parts = happened.unionByName(covered, allowMissingColumns=True).unionByName(named, allowMissingColumns=True)
    counts = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("events", "conflicts", "mentions", "outlets", "documents")]
    return (parts.groupBy(*CELL).agg(*counts, F.max("avg_tone").alias("avg_tone"))
            .select(*CELL, "events", "conflicts", "avg_tone", "mentions", "outlets", "documents"))


# The same record over tables that hold each event, mention and document once.
DAILY_RECORD_SQL = """
WITH placed AS (
    SELECT globaleventid, try_strptime(sqldate::varchar, '%Y%m%d')::date AS day, actiongeo_countrycode AS country, goldsteinscale, avgtone
    FROM news_events WHERE length(sqldate::varchar) = 8),
happened AS (
    SELECT day, country, count(*) AS events, count(*) FILTER (goldsteinscale < 0) AS conflicts, avg(avgtone) AS avg_tone
    FROM placed GROUP BY ALL),
covered AS (
    SELECT day, country, count(*) AS mentions, count(DISTINCT mentionsourcename) AS outlets
    FROM mentions JOIN placed USING (globaleventid) GROUP BY ALL),
named AS (
    SELECT day, country, count(*) AS documents
    FROM (SELECT DISTINCT gkgrecordid, try_strptime(left("date"::varchar, 8), '%Y%m%d')::date AS day,
                 regexp_extract(unnest(string_split(locations, ';')), '#([A-Z]{2})#', 1) AS country FROM gkg)
    WHERE country <> '' GROUP BY ALL)
SELECT day, country, coalesce(events, 0), coalesce(conflicts, 0), avg_tone, coalesce(mentions, 0), coalesce(outlets, 0), coalesce(documents, 0)
FROM happened FULL JOIN covered USING (day, country) FULL JOIN named USING (day, country)
WHERE day IS NOT NULL AND country IS NOT NULL
"""
