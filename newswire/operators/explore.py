"""Exploration and profiling queries.  Unlike the analyses, null keys stay groups."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newswire.functions.codes import QUAD_CLASS_LABELS

COUNTRY = "actiongeo_countrycode"


def profile_tables(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per (table, column): position, Spark type name and the table's row count.

    Column metadata comes from the schemas; only the row counts run on data,
    as one aggregate per table.
    """
    meta = [(name, f.name, i + 1, f.dataType.simpleString())
            for name, df in tables.items() for i, f in enumerate(df.schema.fields)]
    columns = spark.createDataFrame(
        meta, "table_name string, column_name string, position int, data_type string")
    counts = None
    for name, df in tables.items():
        c = df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("_t"), "rows")
        counts = c if counts is None else counts.unionByName(c)
    joined = columns.join(F.broadcast(counts), columns["table_name"] == counts["_t"], "inner")
    return joined.select("table_name", "column_name", "position", "data_type", "rows")


def severe_events(ev: DataFrame, below: float = -5.0) -> DataFrame:
    """Events with a Goldstein score strictly below ``below``."""
    return (ev.where(F.col("goldsteinscale").isNotNull() & (F.col("goldsteinscale") < below))
              .select("globaleventid", "actor1countrycode", "actor2countrycode", "goldsteinscale"))


def top_actor_countries(ev: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` actor-1 countries with most events; the missing country is a group."""
    return (ev.groupBy("actor1countrycode").agg(F.count(F.lit(1)).alias("events"))
              .orderBy(F.col("events").desc(), F.col("actor1countrycode").asc_nulls_last())
              .limit(k))


def country_scorecard(ev: DataFrame) -> DataFrame:
    """Per action country (null kept): mean score, mean tone, events."""
    return (ev.groupBy(F.col(COUNTRY).alias("country"))
              .agg(F.avg("goldsteinscale").alias("avg_score"), F.avg("avgtone").alias("avg_tone"),
                   F.count(F.lit(1)).alias("events")))


def quad_class_distribution(ev: DataFrame) -> DataFrame:
    """Events per quad class with its label (null class kept as a group)."""
    label = None
    for code, name in QUAD_CLASS_LABELS.items():
        cond = F.col("quadclass") == code
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
    return (ev.groupBy("quadclass").agg(F.count(F.lit(1)).alias("events"))
              .select("quadclass", label.alias("label"), "events"))


def most_negative_events(ev: DataFrame, skip_null_tone: bool = False) -> DataFrame:
    """Per action country (null kept), every event tied for the lowest tone.

    By default a missing tone sorts first, so a country with any null tone
    returns its null-tone rows.  Rather than sorting each country's events in
    one task (a country can hold a large share of all rows), each country's
    winning tone is found by a partial aggregation and joined back.
    """
    rows = ev.select(F.col(COUNTRY).alias("country"), "globaleventid", "avgtone")
    if skip_null_tone:
        rows = rows.where(F.col("avgtone").isNotNull())
    best = rows.groupBy(F.col("country").alias("_c")).agg(
        F.max(F.col("avgtone").isNull().cast("int")).alias("_has_null"),
        F.min("avgtone").alias("_min_tone"))
    joined = rows.join(best, rows["country"].eqNullSafe(best["_c"]), "inner")
    winner = F.when(F.col("_has_null") == 1, F.col("avgtone").isNull()).otherwise(
        F.col("avgtone") == F.col("_min_tone"))
    return joined.where(winner).select("country", "globaleventid", "avgtone",
                                       F.lit(1).alias("rank"))


def distinct_countries(ev: DataFrame) -> DataFrame:
    """Distinct action-country codes, null included."""
    return ev.select(F.col(COUNTRY).alias("country")).distinct()
