"""Small hand-built tables in the full feed schemas (unlisted columns are null)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newswire.sources.schemas import COUNTRY_REGIONS, SCHEMAS


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    schema = SCHEMAS[name]
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


def events(spark, rows):
    base = {"batch_ts": 20260301000000, "dateadded": 20260301000000}
    return table(spark, "news_events", [{**base, "globaleventid": i + 1, **r} for i, r in enumerate(rows)])


def mentions(spark, rows):
    return table(spark, "mentions", [{"batch_ts": 20260301000000, **r} for r in rows])


def gkg(spark, rows):
    return table(spark, "gkg", [{"batch_ts": 20260301000000, "gkgrecordid": f"r{i}", **r}
                                for i, r in enumerate(rows)])


def regions(spark, pairs):
    return spark.createDataFrame(pairs, COUNTRY_REGIONS)
