"""Consistency checks of the raw inputs."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newswire.functions import time_of
from newswire.sources.archives import archive_batch, archive_target

# Seconds between two feed batches.
INTERVAL = 900


def archive_manifest_check(archives: DataFrame, routed: DataFrame) -> DataFrame:
    """Per landed archive: is it listed, how often, and do size and MD5 match its bytes.

    ``routed`` is the output of :func:`newswire.sources.manifest.route_manifest`.
    A listing names an archive when the last ``/`` segment of its URL equals the
    archive name exactly.  The digest is taken once per archive and the bytes
    are dropped before the join, so only names and digests move.
    """
    digests = archives.select("archive_name", F.length("content").cast("bigint").alias("_bytes"),
                              F.md5("content").alias("_md5"))
    listings = routed.select(F.substring_index("url", "/", -1).alias("_name"),
                             F.col("size").alias("_size"), F.lower("checksum").alias("_sum"))
    joined = digests.join(listings, digests["archive_name"] == listings["_name"], "left")
    return (joined.groupBy("archive_name")
                  .agg(F.count("_name").alias("listings"),
                       F.coalesce(F.max(F.col("_size") == F.col("_bytes")), F.lit(False)).alias("size_ok"),
                       F.coalesce(F.max(F.col("_sum") == F.col("_md5")), F.lit(False)).alias("checksum_ok"))
                  .select("archive_name", (F.col("listings") > 0).alias("listed"), "listings",
                          "size_ok", "checksum_ok"))


def region_lookup_check(regions: DataFrame) -> DataFrame:
    """Lookup codes listed under several regions, and codes not two capitals A-Z."""
    per_code = regions.groupBy("country_code").agg(F.countDistinct("region").alias("regions"))
    several = per_code.where(F.col("regions") > 1).select(
        "country_code", F.lit("several regions").alias("issue"), "regions")
    malformed = per_code.where(~F.coalesce(F.col("country_code").rlike(r"\A[A-Z]{2}\z"), F.lit(False))).select(
        "country_code", F.lit("malformed").alias("issue"), "regions")
    return several.unionByName(malformed)


def _due(key: Column) -> Column:
    """A batch key as epoch seconds; null unless it is a time at which a batch is due."""
    second = F.unix_seconds(time_of(key))
    return F.when(second % INTERVAL == 0, second)


def _batch_key(second: Column) -> Column:
    """Epoch seconds as a ``yyyyMMddHHmmss`` long, whatever the session's time zone."""
    day = F.date_format(F.date_from_unix_date(F.floor(second / 86_400).cast("int")), "yyyyMMdd").cast("long")
    minute = F.floor(second % 86_400 / 60)
    return day * 1_000_000 + F.floor(minute / 60) * 10_000 + minute % 60 * 100


def feed_gaps(tables: Mapping[str, DataFrame], archives: DataFrame) -> DataFrame:
    """The longest runs of due batches that each table lacks, and how many of them landed archives can fill.

    Batches are due every quarter of an hour from the first to the last one that any table holds.  Gaps lie between two
    batches held next to each other, so no grid of due times is built; only distinct batches are compared.
    """
    held = reduce(DataFrame.unionByName, (
        df.select(_due(F.col("batch_ts")).alias("at")).distinct().select(F.lit(name).alias("table_name"), "at")
        for name, df in tables.items())).where("at is not null")
    # The batches just before the first and just after the last one close the gaps at both ends.
    ends = (held.agg(F.array(F.min("at") - INTERVAL, F.max("at") + INTERVAL).alias("ends"))
            .select(F.explode(F.array(*map(F.lit, tables))).alias("table_name"), "ends")
            .select("table_name", F.explode("ends").alias("at")).where("at is not null"))
    landed = archives.select(archive_target(F.col("archive_name")).alias("table_name"), _due(archive_batch(F.col("archive_name"))).alias("at"))
    known = (held.unionByName(ends).withColumn("held", F.lit(True))
             .unionByName(landed.where(F.col("table_name").isin(list(tables)) & F.col("at").isNotNull()).withColumn("held", F.lit(False)))
             .groupBy("table_name", "at").agg(F.max("held").alias("held")))
    by_time = Window.partitionBy("table_name").orderBy("at")
    runs = (known.withColumn("after", F.max(F.when(F.col("held"), F.col("at"))).over(by_time))
            .groupBy("table_name", F.col("after").alias("at")).agg(F.count_if(~F.col("held")).alias("landed")).where("at is not null")
            .withColumn("until", F.lead("at").over(by_time)))
    return (runs.withColumn("batches", F.floor((F.col("until") - F.col("at")) / INTERVAL) - 1).where("batches > 0")
            .select("table_name", _batch_key(F.col("at") + INTERVAL).alias("first_batch"),
                    _batch_key(F.col("until") - INTERVAL).alias("last_batch"), "batches", "landed"))
