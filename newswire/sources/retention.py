"""Expiry of raw feed batches by their ``batch_ts``."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KEY_FORMAT = "%Y%m%d%H%M%S"


def key_to_datetime(key: int) -> datetime:
    return datetime.strptime(str(int(key)), KEY_FORMAT).replace(tzinfo=timezone.utc)


def datetime_to_key(dt: datetime) -> int:
    if dt.tzinfo is not None:
        dt = dt.astimezone(timezone.utc)
    return int(dt.strftime(KEY_FORMAT))


def retention_cutoff(as_of: int | datetime, keep: timedelta = timedelta(hours=1)) -> int:
    """Oldest ``batch_ts`` key that is kept: ``as_of - keep``, as a key."""
    as_of_dt = key_to_datetime(as_of) if isinstance(as_of, int) else as_of
    return datetime_to_key(as_of_dt - keep)


def retain_recent(df: DataFrame, as_of: int | datetime | None,
                  keep: timedelta = timedelta(hours=1)) -> DataFrame:
    """Rows of batches at or after ``as_of - keep``; strictly older batches expire.

    The cutoff becomes a literal key, so the filter reaches the scan and prunes
    whole ``batch_ts`` partitions of a stored table.  ``as_of`` is null only where
    there is no batch at all, and then nothing expires.
    """
    if as_of is None:
        return df
    return df.where(F.col("batch_ts") >= F.lit(retention_cutoff(as_of, keep)))


def latest_batch(tables: Mapping[str, DataFrame]) -> int | None:
    """Largest ``batch_ts`` over the tables: one small aggregate per table."""
    maxima = None
    for df in tables.values():
        m = df.agg(F.max("batch_ts").alias("m"))
        maxima = m if maxima is None else maxima.unionByName(m)
    row = maxima.agg(F.max("m").alias("m")).first()
    return None if row is None or row["m"] is None else int(row["m"])


def raw_retention(tables: Mapping[str, DataFrame], as_of: int | datetime | None = None,
                  keep: timedelta = timedelta(hours=1)) -> DataFrame:
    """Kept batches per table with their row counts, after expiring old ones."""
    if as_of is None:
        as_of = latest_batch(tables)
    out = None
    for name, df in tables.items():
        kept = (retain_recent(df.select("batch_ts"), as_of, keep)
                .groupBy("batch_ts").agg(F.count(F.lit(1)).alias("rows"))
                .select(F.lit(name).alias("table_name"), "batch_ts", "rows"))
        out = kept if out is None else out.unionByName(kept)
    return out


def expose_retained(spark: SparkSession, tables: Mapping[str, DataFrame],
                    as_of: int | datetime | None = None,
                    keep: timedelta = timedelta(hours=1)) -> dict[str, DataFrame]:
    """Register each table as a SQL view showing only its kept batches."""
    if as_of is None:
        as_of = latest_batch(tables)
    kept = {name: retain_recent(df, as_of, keep) for name, df in tables.items()}
    for name, df in kept.items():
        df.createOrReplaceTempView(name)
    return kept
