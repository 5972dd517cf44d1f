"""Keep published results equal to a batch run over the retained raw batches.

After every micro-batch of landed archives: load them (replacing their
``batch_ts`` partitions), expire batches older than ``keep`` before the newest
stored batch, and republish the chosen outputs from the retained rows.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from newswire.plans.inputs import Inputs
from newswire.plans.publish import publish_all
from newswire.sources.archives import archive_ingest, read_loaded, read_report
from newswire.sources.retention import latest_batch, retain_recent

STORED = ("news_events", "mentions", "gkg")


def retained_inputs(spark: SparkSession, raw_root: str, regions: DataFrame,
                    keep: timedelta) -> Inputs:
    """The stored raw tables restricted to batches kept at the newest stored batch."""
    tables = {t: read_loaded(spark, raw_root, t) for t in STORED}
    as_of = latest_batch({"report": read_report(spark, raw_root).where("accepted > 0")})
    if as_of is not None:
        tables = {t: retain_recent(df, as_of, keep) for t, df in tables.items()}
    return Inputs(tables["news_events"], tables["mentions"], tables["gkg"], regions)


def refresh_stream(spark: SparkSession, archives: DataFrame, regions: DataFrame, raw_root: str,
                   results_root: str, checkpoint: str, keep: timedelta = timedelta(hours=1),
                   only: Iterable[str] | None = None, available_now: bool = True,
                   interval: str = "15 minutes") -> StreamingQuery:
    """Start the refresh loop over a stream of landed archives (``archive_name, content``)."""
    chosen = None if only is None else list(only)

    def refresh(batch: DataFrame, batch_id: int) -> None:
        archive_ingest(spark, batch, raw_root)
        publish_all(spark, retained_inputs(spark, raw_root, regions, keep), results_root, chosen)

    writer = archives.writeStream.foreachBatch(refresh).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()
