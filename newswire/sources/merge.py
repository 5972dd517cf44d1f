"""Merging landed batches into deduplicated stored tables.

Feed batches can be delivered twice or land out of order.  Both merges are
idempotent and order-independent: merging the same batches again, or in
another order, gives the same table.

The merged table is partitioned by a day taken from the dedupe key itself
(the mention time's day for mentions, the record id's date prefix for
documents), so all copies of a row fall in one partition.  A merge reads only
the partitions its incoming rows touch, deduplicates them together with the
incoming rows and overwrites just those partitions; the rest of the table is
neither read nor rewritten.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from newswire.sources.schemas import BATCH_TS, MENTION_FIELDS, SCHEMAS

MENTION_KEY = [name for name, _ in MENTION_FIELDS]
PART = "key_day"


def dedupe_mentions(df: DataFrame) -> DataFrame:
    """One row per distinct mention (all 16 feed fields, nulls equal), first landing kept."""
    extra = [c for c in df.columns if c not in MENTION_KEY and c != BATCH_TS]
    return df.groupBy(*MENTION_KEY, *extra).agg(F.min(BATCH_TS).alias(BATCH_TS))


def latest_gkg(df: DataFrame) -> DataFrame:
    """One row per ``gkgrecordid``: the copy with the largest ``batch_ts``.

    Rows sharing id and batch are copies of one row, so any of them will do.
    """
    w = Window.partitionBy("gkgrecordid").orderBy(F.desc(BATCH_TS))
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def key_day(table: str) -> Column:
    """Partition value derived from the dedupe key, equal for all copies of a row."""
    if table == "mentions":
        return F.substring(F.col("mentiontimedate").cast("string"), 1, 8)
    return F.substring(F.col("gkgrecordid"), 1, 8)


def read_merged(spark: SparkSession, root: str, table: str) -> DataFrame | None:
    schema = T.StructType(SCHEMAS[table].fields + [T.StructField(PART, T.StringType())])
    try:
        return spark.read.schema(schema).parquet(root)
    except AnalysisException:
        return None


def merge_into(spark: SparkSession, incoming: DataFrame, root: str, table: str) -> DataFrame:
    """Merge ``incoming`` batches into the stored ``table`` at ``root``; return the merged table."""
    columns = SCHEMAS[table].fieldNames()
    rows = incoming.select(*columns).withColumn(PART, key_day(table))
    stored = read_merged(spark, root, table)
    combined = rows
    if stored is not None:
        # The distinct key days of the incoming rows: a handful per feed batch.
        touched = [r[0] for r in rows.select(PART).distinct().collect()]
        days = [d for d in touched if d is not None]
        hit = F.col(PART).isin(days) if days else F.lit(False)
        if len(days) < len(touched):
            hit = hit | F.col(PART).isNull()
        combined = stored.where(hit).select(*columns, PART).unionByName(rows)
    merged = dedupe_mentions(combined) if table == "mentions" else latest_gkg(combined)
    # Rows of one day go to one task, or to several where they are many, so that a day gets few files.
    (merged.select(*columns, PART).hint("rebalance", F.col(PART)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
           .partitionBy(PART).parquet(root))
    return read_merged(spark, root, table).select(*columns)
