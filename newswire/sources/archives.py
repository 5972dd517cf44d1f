"""Landed feed archives to typed Parquet tables.

An archive is a zip holding one headerless tab-separated file.  Archives are
unzipped on the executors (``mapInArrow``, one Python pass per archive that
streams lines out in bounded chunks); splitting on tabs, binding fields by
position and typing them then run as Spark expressions.  Accepted rows are
written per table, partitioned by ``batch_ts`` and archive, replacing only the
archives being loaded; lines of the wrong width go to a quarantine table.
"""

from __future__ import annotations

import io
import sys
import time
import zipfile
import zlib
from collections.abc import Callable, Iterator
from typing import IO

import pyarrow as pa
from pyspark import StorageLevel
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newswire.sources.schemas import ARCHIVE_SUFFIXES, BATCH_TS, FEED_FIELDS, SCHEMAS

# Functions of this module run inside Python workers; ship them by value so
# executors need only PySpark and pyarrow, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Lines per Arrow batch handed back from the unzip step.
CHUNK_LINES = 16_384

LINES_SCHEMA = T.StructType([
    T.StructField("archive_name", T.StringType(), False),
    T.StructField("line_number", T.LongType(), False),
    T.StructField("line", T.StringType(), False),
])

REJECTS = "feed_line_rejects"
LOAD_REPORT = "feed_load_report"

REPORT_SCHEMA = T.StructType([
    T.StructField("archive_name", T.StringType()),
    T.StructField("lines", T.LongType()),
    T.StructField("accepted", T.LongType()),
    T.StructField("rejected", T.LongType()),
    T.StructField("target_table", T.StringType()),
    T.StructField(BATCH_TS, T.LongType()),
    T.StructField("load_id", T.LongType()),
])

REJECT_SCHEMA = T.StructType([
    T.StructField("archive_name", T.StringType()),
    T.StructField("line_number", T.LongType()),
    T.StructField("field_count", T.IntegerType()),
    T.StructField("line", T.StringType()),
    T.StructField("target_table", T.StringType()),
    T.StructField(BATCH_TS, T.LongType()),
    T.StructField("load_id", T.LongType()),
])


def archive_target(name: Column) -> Column:
    """Stored table of an archive, from its name's suffix (case ignored)."""
    low = F.lower(name)
    expr = None
    for suffix, table in ARCHIVE_SUFFIXES.items():
        cond = low.endswith(F.lit(suffix))
        expr = F.when(cond, F.lit(table)) if expr is None else expr.when(cond, F.lit(table))
    return expr


def archive_batch(name: Column) -> Column:
    """``batch_ts`` of an archive: the leading 14 digits of its name."""
    return F.nullif(F.regexp_extract(name, r"^([0-9]{14})", 1), F.lit("")).cast("bigint")


def expected_fields(table: Column) -> Column:
    expr = None
    for t, fields in FEED_FIELDS.items():
        cond = table == F.lit(t)
        expr = F.when(cond, F.lit(len(fields))) if expr is None else expr.when(cond, F.lit(len(fields)))
    return expr


# Bytes of decompressed text decoded at a time; chunks end at a line feed.
CHUNK_BYTES = 8 << 20


def _readable_member(content: bytes) -> Callable[[], IO[bytes]] | None:
    """How to open the archive's file, or null if there is none or it cannot be read to its end.

    The file is read once to check its data and checksum, so that a damaged archive gives no line at all.
    """
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        member = next(m for m in archive.infolist() if not m.is_dir())
        with archive.open(member) as fh:
            while fh.read(CHUNK_BYTES):
                pass
    except (StopIteration, zipfile.BadZipFile, zlib.error, EOFError, OSError, NotImplementedError, RuntimeError):
        return None
    return lambda: archive.open(member)


def _unzip_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def emit(name, first, lines):
        return pa.RecordBatch.from_arrays(
            [pa.array([name] * len(lines), pa.string()),
             pa.array(range(first, first + len(lines)), pa.int64()),
             pa.array(lines, pa.string())],
            names=["archive_name", "line_number", "line"])

    for batch in batches:
        names = batch.column("archive_name")
        contents = batch.column("content")
        for i in range(batch.num_rows):
            name = names[i].as_py()
            member = _readable_member(contents[i].as_py())
            if member is None:
                yield emit(name, 0, [""])
                continue
            number = 1
            rest = b""
            with member() as fh:
                while True:
                    block = fh.read(CHUNK_BYTES)
                    data = rest + block
                    if block:
                        cut = data.rfind(b"\n")
                        if cut < 0:
                            rest = data
                            continue
                        data, rest = data[:cut + 1], data[cut + 1:]
                    elif not data:
                        break
                    else:
                        rest = b""
                    # A line feed is never part of a multi-byte sequence, so
                    # decoding whole chunks that end at one equals decoding
                    # line by line; invalid bytes become U+FFFD.
                    lines = data.decode("utf-8", errors="replace").split("\n")
                    if lines and lines[-1] == "":
                        lines.pop()
                    lines = [x[:-1] if x.endswith("\r") else x for x in lines]
                    for start in range(0, len(lines), CHUNK_LINES):
                        part = lines[start:start + CHUNK_LINES]
                        yield emit(name, number, part)
                        number += len(part)
                    if not block:
                        break


def each_archive_once(archives: DataFrame) -> DataFrame:
    """One row per ``archive_name``: of deliveries that differ the largest, since a broken transfer is shorter."""
    return (archives.groupBy("archive_name")
            .agg(F.max(F.struct(F.octet_length("content").alias("size"), "content")).alias("_a"))
            .select("archive_name", "_a.content"))


def archive_lines(archives: DataFrame) -> DataFrame:
    """``archive_name, line_number, line`` for every line of every archive.

    An archive that cannot be read to its end, or holds no file, gives one empty line with number 0.

    Input columns: ``archive_name`` and ``content`` (the zip bytes).  An archive
    cannot be split, so archives are dealt out over all tasks: a few landed files can hold thousands of them.
    """
    return archives.select("archive_name", "content").repartition("archive_name").mapInArrow(_unzip_lines, LINES_SCHEMA)


def _fields() -> Column:
    return F.split(F.col("line"), "\t", -1)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``target_table``, ``batch_ts``, ``field_count`` and ``accepted``.

    The split fields are not kept: binding splits the accepted lines again,
    which is cheaper than caching every line twice.
    """
    table = archive_target(F.col("archive_name"))
    return (lines.withColumns({"target_table": table,
                               BATCH_TS: archive_batch(F.col("archive_name")),
                               # Tabs + 1, counted without building the field array.
                               "field_count": F.length("line") - F.length(F.translate("line", "\t", "")) + 1})
                 .withColumn("accepted", F.coalesce(
                     F.col("field_count") == expected_fields(F.col("target_table")), F.lit(False))))


def bind_fields(classified: DataFrame, table: str, with_lines: bool = False) -> DataFrame:
    """Accepted lines of ``table`` as typed rows in the table's column order.

    An empty field is null; a value that does not convert to a numeric type is
    null; strings (``NA``, stray quotes) are kept as they are.  ``batch_ts``, ``archive_name`` and, if asked for,
    ``line_number`` follow.
    """
    cols = []
    for i, (name, dtype) in enumerate(FEED_FIELDS[table]):
        raw = F.nullif(F.get(F.col("_fields"), i), F.lit(""))
        cols.append((raw if isinstance(dtype, T.StringType) else raw.try_cast(dtype)).alias(name))
    return (classified.where(F.col("accepted") & (F.col("target_table") == table))
                      .withColumn("_fields", _fields())
                      .select(*cols, F.col(BATCH_TS), "archive_name", *(["line_number"] if with_lines else [])))


def rejected_lines(classified: DataFrame) -> DataFrame:
    """The quarantine rows: lines whose field count does not match their table."""
    return (classified.where(~F.col("accepted"))
                      .select("archive_name", "line_number", "target_table",
                              F.col("field_count").cast("int").alias("field_count"), "line",
                              BATCH_TS))


def write_raw(df: DataFrame, root: str, table: str) -> None:
    """Store feed rows as ``<root>/<table>/batch_ts=.../archive_name=...``, replacing only their archives."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(BATCH_TS, "archive_name").parquet(f"{root.rstrip('/')}/{table}"))


def archive_ingest(spark: SparkSession, archives: DataFrame, out_root: str) -> DataFrame:
    """Load archives into ``<out_root>/<table>`` and report each archive.

    Only the rows of these archives are replaced: other archives of the same batch stay, and loading the same
    archives again leaves the stored tables unchanged.  The load report (``archive_name, target_table, batch_ts,
    lines, accepted, rejected``) is added to ``<out_root>/feed_load_report`` last and returned.  The latest
    report of an archive says which stored rows and rejects count, so those of an earlier load never show.

    An archive that cannot be read to its end, or holds no file, has no lines and one reject with line number 0.
    """
    archives = each_archive_once(archives)
    out_root = out_root.rstrip("/")
    load_id = F.lit(time.time_ns()).alias("load_id")
    lines = classify_lines(archive_lines(archives)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for table in FEED_FIELDS:
            write_raw(bind_fields(lines, table), out_root, table)
        rejected_lines(lines).select("*", load_id).write.mode("append").parquet(f"{out_root}/{REJECTS}")
        stats = lines.groupBy("archive_name").agg(
            F.count_if(F.col("line_number") > 0).alias("lines"),
            F.count_if(F.col("accepted")).alias("accepted"),
            F.count_if(~F.col("accepted")).alias("rejected"))
        meta = archives.select("archive_name", archive_target(F.col("archive_name")).alias("target_table"),
                               archive_batch(F.col("archive_name")).alias(BATCH_TS))
        report = meta.join(stats, "archive_name", "left").na.fill(0, ["lines", "accepted", "rejected"])
        report.select("*", load_id).write.mode("append").parquet(f"{out_root}/{LOAD_REPORT}")
    finally:
        lines.unpersist()
    return read_report(spark, out_root).join(archives.select("archive_name"), "archive_name", "left_semi")


def _latest_loads(spark: SparkSession, out_root: str) -> DataFrame:
    reports = spark.read.schema(REPORT_SCHEMA).parquet(f"{out_root.rstrip('/')}/{LOAD_REPORT}")
    latest = F.struct("load_id", "target_table", BATCH_TS, "lines", "accepted", "rejected")
    return reports.groupBy("archive_name").agg(F.max(latest).alias("r")).select("archive_name", "r.*")


def read_report(spark: SparkSession, out_root: str) -> DataFrame:
    """The latest load report of each archive, one row per archive."""
    return _latest_loads(spark, out_root).drop("load_id")


def read_rejects(spark: SparkSession, out_root: str) -> DataFrame:
    """The feed lines that the latest load of each archive rejected."""
    rejects = spark.read.schema(REJECT_SCHEMA).parquet(f"{out_root.rstrip('/')}/{REJECTS}")
    return (rejects.join(_latest_loads(spark, out_root), ["archive_name", "load_id"], "left_semi")
                   .select("archive_name", "line_number", "target_table", "field_count", "line"))


def read_landed_archives(spark: SparkSession, folder: str, pattern: str = "*.zip") -> DataFrame:
    """Archives landed as files, as ``archive_name, content`` (Spark's ``binaryFile``)."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
    return files.select(F.regexp_extract("path", r"([^/]+)$", 1).alias("archive_name"), "content")


def read_loaded(spark: SparkSession, out_root: str, table: str) -> DataFrame:
    """A table written by :func:`archive_ingest`, ``batch_ts`` as its last column."""
    path = f"{out_root.rstrip('/')}/{table}"
    schema = T.StructType([*SCHEMAS[table].fields, T.StructField("archive_name", T.StringType())])
    # An archive left without accepted lines overwrites nothing; its earlier rows no longer count.
    filled = read_report(spark, out_root).where("accepted > 0")
    return (spark.read.schema(schema).option("basePath", path).parquet(path)
                 .join(filled, "archive_name", "left_semi").select(*SCHEMAS[table].names))
