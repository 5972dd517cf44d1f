"""Continuous archive ingest: load each archive as it lands."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from newswire.sources.archives import archive_ingest
from newswire.sources.schemas import BINARY_FILE


def landed_archives_stream(spark: SparkSession, landing: str, pattern: str = "*.zip",
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Archives appearing in ``landing`` as a stream of ``archive_name, content``.

    The file source remembers every path it has read, so an archive that lands
    again under the same name is not read again.
    """
    reader = (spark.readStream.format("binaryFile").schema(BINARY_FILE)
                   .option("pathGlobFilter", pattern))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    files = reader.load(landing)
    return files.select(F.regexp_extract("path", r"([^/]+)$", 1).alias("archive_name"), "content")


def ingest_stream(spark: SparkSession, archives: DataFrame, out_root: str, checkpoint: str,
                  available_now: bool = True, interval: str = "15 minutes") -> StreamingQuery:
    """Run :func:`archive_ingest` on every micro-batch of landed archives.

    Ingest replaces the rows of each archive as a whole, so a micro-batch replayed
    after a failure rewrites the same rows and adds nothing.  With
    ``available_now`` the job loads what has landed and stops; otherwise it
    polls every ``interval``.
    """
    def load(batch: DataFrame, batch_id: int) -> None:
        archive_ingest(spark, batch, out_root)

    writer = archives.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()
