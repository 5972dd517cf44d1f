"""Keeps the store of raw feed rows small and readable.

Rows are stored by the day of their batch, in few files for each day.  One run takes in landed archives, drops expired batches and
folds what it touches, all in one new version: queries under way keep what they read, and later ones find no expired batch.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newswire.functions import day_of_prefix, time_of
from newswire.sources.archives import archive_lines, bind_fields, classify_lines, each_archive_once
from newswire.sources.history import quarantine
from newswire.sources.schemas import BATCH_TS, FEED_FIELDS, SCHEMAS
from newswire.sources.versions import Draft, read_version

ROWS = {name: T.StructType([*SCHEMAS[name].fields, T.StructField("archive_name", T.StringType())]) for name in FEED_FIELDS}


def batch_day() -> Column:
    """The slice of a row; those whose batch is no valid time share one."""
    return F.when(time_of(BATCH_TS).isNotNull(), F.concat(F.lit("day-"), F.substring(F.col(BATCH_TS).cast("string"), 1, 8))).otherwise("none")


def keep_store(spark: SparkSession, root: str, archives: DataFrame, keep: timedelta = timedelta(days=7),
               given: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Store the accepted rows of ``archives``, drop batches older than ``keep`` before the newest one, and report what is stored.

    A new store starts from the tables in ``given``.  An archive that lands again replaces its own earlier rows only.  Batches
    without a valid time never expire.  Lines of the wrong width, and archives that cannot be read (as line 0), go to the quarantine table.
    """
    draft = Draft(spark, root)
    lines = classify_lines(archive_lines(each_archive_once(archives))).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        quarantine(draft, lines)
        names = archives.select("archive_name").distinct()
        stored, landed = {}, {}
        for name, schema in ROWS.items():
            stored[name] = draft.read(name, schema)
            if draft.first and given is not None:
                stored[name] = given[name].select(*SCHEMAS[name].names, F.lit(None).cast("string").alias("archive_name"), batch_day().alias("slice"))
            landed[name] = bind_fields(lines, name).withColumn("slice", batch_day())
        newest = reduce(DataFrame.union, (df.select(F.max(time_of(BATCH_TS)).alias("at")) for df in (*stored.values(), *landed.values())))
        newest = newest.select(F.unix_seconds(F.max("at"))).first()[0]
        expired = F.coalesce(F.unix_seconds(time_of(BATCH_TS)) < F.lit((newest or 0) - int(keep.total_seconds())), F.lit(False))
        for name, schema in ROWS.items():
            replaced = stored[name].join(names, "archive_name", "left_semi")
            old = stored[name] if draft.first else stored[name].where(expired)
            touched = reduce(DataFrame.union, (df.select("slice") for df in (old, replaced, landed[name]))).distinct()
            rest = stored[name].join(names, "archive_name", "left_anti").select(*schema.names, "slice")
            kept = rest.unionByName(landed[name]).where(~expired)
            draft.replace(name, kept.join(touched, "slice", "left_semi").select(*schema.names, "slice"), emptied=touched)
    finally:
        lines.unpersist()
    draft.commit()
    return stored_days(spark, root)


def stored_days(spark: SparkSession, root: str) -> DataFrame:
    """``table_name, day, batches, rows, files`` for every day of each stored table."""
    return reduce(DataFrame.unionByName, (
        read_version(spark, root, name, schema, with_files=True)
        .groupBy(F.when(time_of(BATCH_TS).isNotNull(), day_of_prefix(BATCH_TS)).alias("day"))
        .agg(F.countDistinct(BATCH_TS).alias("batches"), F.count("*").alias("rows"), F.countDistinct("file_path").alias("files"))
        .select(F.lit(name).alias("table_name"), "*") for name, schema in ROWS.items()))
