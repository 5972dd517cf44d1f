"""Live mention feed: hourly counts stored once the hour closes, and breaking news.

Lateness is decided per feed batch, in the order of ``batch_ts``: the watermark before a batch is the largest mention time
of all earlier batches less ``lateness``, and a mention whose clock hour ends at or before it is dropped.  So the
results do not depend on how many batches a trigger happens to read.  An hour is stored once, when the watermark
passes its end, and never revised.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from newswire.functions import hour_of_epoch, time_of

HOURS_SCHEMA = "event_id long, mentions long, hour_key long, day_key long, batch_id long"
OPEN_SCHEMA = "event_id long, hour_key long, mentions long"
ALERTS_SCHEMA = "event_id long, hour timestamp, mentions long, previous_mentions long, batch_id long"
LATENESS = timedelta(minutes=15)


def _hour_end(hour_key: str = "hour_key"):
    return (F.col(hour_key) + 1) * 3600


def batch_hours(mentions: DataFrame) -> DataFrame:
    """``batch_ts, event_id, hour_key, mentions, latest``: counts per feed batch, event and hour, with the last mention's time."""
    return (mentions.where("globaleventid is not null")
            .select("batch_ts", F.col("globaleventid").alias("event_id"),
                    F.unix_seconds(time_of("mentiontimedate")).alias("_t"))
            .where("_t is not null")
            .groupBy("batch_ts", "event_id", F.floor(F.col("_t") / 3600).alias("hour_key"))
            .agg(F.count("*").alias("mentions"), F.max("_t").alias("latest")))


def in_time(hours: DataFrame, seen: int | None, lateness: timedelta) -> DataFrame:
    """The rows of :func:`batch_hours` that were not late when their feed batch came.

    ``seen`` is the largest mention time of all batches before these.  The running maximum goes over one row per feed batch.
    """
    before = Window.orderBy("_batch").rowsBetween(Window.unboundedPreceding, -1)
    marks = (hours.groupBy(F.col("batch_ts").alias("_batch")).agg(F.max("latest").alias("latest"))
             .select("_batch", F.greatest(F.max("latest").over(before), F.lit(seen).cast("long"))
                     .alias("_seen")))
    return (hours.join(marks, F.col("batch_ts").eqNullSafe(F.col("_batch")))
            .where(F.col("_seen").isNull() | (_hour_end() > F.col("_seen") - int(lateness.total_seconds())))
            .select("event_id", "hour_key", "mentions"))


def _close_hours(batch: DataFrame, batch_id: int, sink: str, lateness: timedelta) -> None:
    """Count ``batch``, store the hours it closes and keep the open ones for the next micro-batch.

    The state of micro-batch n lies in slot n modulo 2, so that a replay finds the state before it untouched.
    """
    spark = batch.sparkSession
    kept, written = (f"{sink}/state/slot={n % 2}" for n in (batch_id - 1, batch_id))
    seen = spark.read.schema("seen long").parquet(f"{kept}/seen").first()["seen"] if batch_id else None
    hours = batch_hours(batch).persist()
    try:
        latest = hours.agg(F.max("latest")).first()[0]
        counted = in_time(hours, seen, lateness)
        if batch_id:
            counted = counted.unionByName(spark.read.schema(OPEN_SCHEMA).parquet(f"{kept}/open"))
        counted = counted.groupBy("event_id", "hour_key").agg(F.sum("mentions").alias("mentions"))
        seen = max((t for t in (seen, latest) if t is not None), default=None)
        closed = F.lit(False) if seen is None else _hour_end() <= seen - int(lateness.total_seconds())
        (counted.where(closed)
         .withColumns({"day_key": F.floor(F.col("hour_key") / 24), "batch_id": F.lit(batch_id).cast("long")})
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("day_key", "batch_id").parquet(f"{sink}/hours"))
        counted.where(~closed).write.mode("overwrite").parquet(f"{written}/open")
        spark.range(1).select(F.lit(seen).cast("long").alias("seen")).write.mode("overwrite").parquet(f"{written}/seen")
    finally:
        hours.unpersist()


def _raise_alerts(spark: SparkSession, batch_id: int, sink: str, threshold: int) -> None:
    """Store the hours closed by this micro-batch that reach ``threshold`` after an hour without mentions.

    Hours close in order, so the hour before is always stored; only the days of the candidates are read.
    """
    hours = spark.read.schema(HOURS_SCHEMA).parquet(f"{sink}/hours")
    busy = hours.where((F.col("batch_id") == batch_id) & (F.col("mentions") >= threshold))
    days = [r[0] for r in busy.select(F.explode(F.array("day_key", F.floor((F.col("hour_key") - 1) / 24)))).distinct().collect()]
    if not days:
        return
    before = (hours.where(F.col("day_key").isin(days))
              .select(F.col("event_id").alias("_event"), (F.col("hour_key") + 1).alias("_next")))
    (busy.join(before, (F.col("event_id") == F.col("_event")) & (F.col("hour_key") == F.col("_next")), "left_anti")
     .select("event_id", hour_of_epoch("hour_key").alias("hour"), "mentions",
             F.lit(0).cast("long").alias("previous_mentions"))
     .write.mode("overwrite").parquet(f"{sink}/alerts/batch_id={batch_id}"))


def _start(mentions: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool,
           interval: str) -> StreamingQuery:
    writer = mentions.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()


def hourly_mentions_stream(mentions: DataFrame, sink: str, checkpoint: str, lateness: timedelta = LATENESS,
                           available_now: bool = True, interval: str = "15 minutes") -> StreamingQuery:
    """Store each (event, hour) count under ``sink`` when its hour closes; read them with :func:`read_closed_hours`.

    ``mentions`` carries ``batch_ts``; feed batches arrive in its order, any number per trigger.  A replayed micro-batch
    rewrites its own files only.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        _close_hours(batch, batch_id, sink.rstrip("/"), lateness)

    return _start(mentions, handle, checkpoint, available_now, interval)


def breaking_news_stream(mentions: DataFrame, sink: str, checkpoint: str, threshold: int = 100,
                         lateness: timedelta = LATENESS, available_now: bool = True,
                         interval: str = "15 minutes") -> StreamingQuery:
    """As :func:`hourly_mentions_stream`, with an alert for each hour of ``threshold`` mentions after one without any."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        _close_hours(batch, batch_id, sink.rstrip("/"), lateness)
        _raise_alerts(batch.sparkSession, batch_id, sink.rstrip("/"), threshold)

    return _start(mentions, handle, checkpoint, available_now, interval)


def read_alerts(spark: SparkSession, sink: str) -> DataFrame:
    """All alerts emitted so far."""
    path = f"{sink.rstrip('/')}/alerts"
    try:
        alerts = spark.read.schema(ALERTS_SCHEMA).option("basePath", path).parquet(path)
    except AnalysisException:
        # No micro-batch has raised an alert yet.
        return spark.createDataFrame([], ALERTS_SCHEMA).drop("batch_id")
    return alerts.drop("batch_id")


def read_closed_hours(spark: SparkSession, sink: str) -> DataFrame:
    """``event_id, hour, mentions`` of all hours closed so far."""
    hours = spark.read.schema(HOURS_SCHEMA).parquet(f"{sink.rstrip('/')}/hours")
    return hours.select("event_id", hour_of_epoch("hour_key").alias("hour"), "mentions")
