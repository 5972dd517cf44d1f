"""Degenerate inputs of the small shared helpers."""

from __future__ import annotations

from pyspark.sql import functions as F

from newswire.functions import safe_corr
from newswire.sources.checks import region_lookup_check
from newswire.sources.retention import raw_retention


def test_rounding_is_not_a_trend(spark):
    rows = spark.createDataFrame([((0.1 + 0.1 + 0.1) / 3, 1), (0.1, 2), (0.1, 3)], "x double, y int")
    assert rows.agg(safe_corr("x", "y").alias("r")).first()["r"] is None


def test_small_spread_around_zero_still_correlates(spark):
    rows = spark.range(5).select((F.col("id") * 1e-9).alias("x"), "id")
    assert abs(rows.agg(safe_corr("x", "id").alias("r")).first()["r"] - 1) < 1e-9


def test_code_with_line_feed_is_malformed(spark):
    lookup = spark.createDataFrame([("AX\n", "north"), ("AB", "south")], "country_code string, region string")
    assert [r["country_code"] for r in region_lookup_check(lookup).collect()] == ["AX\n"]


def test_retention_of_empty_tables(spark):
    empty = spark.createDataFrame([], "batch_ts long")
    assert raw_retention({"mentions": empty, "gkg": empty}).collect() == []
