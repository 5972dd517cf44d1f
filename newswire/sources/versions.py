"""Stored tables that change together, in versions, without disturbing their readers.

A table is kept in slices (days, for instance)::

    <root>/<table>/version=<v>/slice=<s>/*.parquet
    <root>/log/*.parquet                              which version wrote or emptied which slice

A :class:`Draft` writes new contents for some slices of some tables.  Nobody sees them until ``commit`` adds one row to
the log; from then on every reader finds all of them.  Files are never changed or removed, so a query that is under way keeps
what it has planned, and a failed run leaves the version before it in place.  Files of replaced slices may be
removed by the storage's own lifecycle rules; :func:`replaced_slices` lists them.
"""

from __future__ import annotations

import threading
import time
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG = "log"
# A row without a table name marks its version as complete.
LOG_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("slice", T.StringType()),
    T.StructField("filled", T.BooleanType()),
])
PLACE = [T.StructField("version", T.LongType()), T.StructField("slice", T.StringType())]


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The Parquet files under ``path``; no rows where there is no such folder yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _heads(log: DataFrame, table: str, draft: int | None = None) -> DataFrame:
    """``slice, version, filled`` of the newest complete version of each slice; ``draft`` counts as complete."""
    complete = log.where(F.col("table_name").isNull() | (F.col("version") == F.lit(draft))).select("version").distinct()
    return (log.where(F.col("table_name") == table).join(complete, "version", "left_semi")
            .groupBy("slice").agg(F.max("version").alias("version"), F.max_by("filled", "version").alias("filled")))


def read_version(spark: SparkSession, root: str, table: str, schema: T.StructType, draft: int | None = None,
                 upto: int | None = None, with_files: bool = False) -> DataFrame:
    """The current rows of ``table`` with their ``slice``; an unknown table has none.

    ``upto`` asks for the rows as they were in that version; ``with_files`` adds each row's ``file_path``.
    """
    files = _read(spark, f"{root}/{table}", T.StructType([*schema.fields, *PLACE]))
    path = []
    if with_files:
        path = ["file_path"]
        files = files.withColumn("file_path", F.input_file_name())
    log = _read(spark, f"{root}/{LOG}", LOG_SCHEMA)
    heads = _heads(log if upto is None else log.where(F.col("version") <= upto), table, draft).where("filled")
    return files.join(heads, ["version", "slice"], "left_semi").select(*schema.names, "slice", *path)


def replaced_slices(spark: SparkSession, root: str) -> DataFrame:
    """``table_name, version, slice`` of stored contents that no new query reads any more."""
    log = _read(spark, f"{root}/{LOG}", LOG_SCHEMA)
    complete = log.where("table_name is null").select("version")
    known = log.where("table_name is not null").join(complete, "version", "left_semi")
    newest = known.groupBy("table_name", "slice").agg(F.max("version").alias("newest"))
    return (known.where("filled").join(newest, ["table_name", "slice"])
            .join(known.where("not filled").select("table_name", "slice", F.col("version").alias("newest")).withColumn("gone", F.lit(True)),
                  ["table_name", "slice", "newest"], "left")
            .where("version < newest or gone").select("table_name", "version", "slice"))


class Draft:
    """A new version of some slices of the tables under ``root``, visible to others once committed."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        newest = _read(spark, f"{self.root}/{LOG}", LOG_SCHEMA).agg(F.max("version")).first()[0]
        self.first = newest is None
        self.version = max(time.time_ns(), (newest or 0) + 1)
        self._lock = threading.Lock()

    def read(self, table: str, schema: T.StructType) -> DataFrame:
        """The rows of ``table`` as they will be after the commit."""
        return read_version(self.spark, self.root, table, schema, self.version)

    def replace(self, table: str, rows: DataFrame, emptied: DataFrame | None = None, arranged: bool = False) -> None:
        """Write ``rows`` as the whole new content of the slices in their column ``slice``, a few files for each.

        Slices in ``emptied`` (``slice``) that no row belongs to have none afterwards.  Rows that are ``arranged``, each slice
        in few partitions, are written as they lie.  Call it once per table.
        """
        path = f"{self.root}/{table}/version={self.version}"
        (rows if arranged else rows.hint("rebalance", "slice")).write.partitionBy("slice").parquet(path)
        schema = T.StructType([T.StructField("slice", T.StringType())])
        touched = self.spark.read.schema(schema).parquet(path).distinct().withColumn("filled", F.lit(True))
        if emptied is not None:
            touched = touched.unionByName(emptied.select("slice", F.lit(False).alias("filled")))
        self._log(touched.groupBy("slice").agg(F.max("filled").alias("filled")).withColumn("table_name", F.lit(table)))

    def commit(self) -> None:
        """Make all replaced slices visible at once."""
        self._log(self.spark.range(1).select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in LOG_SCHEMA.fields[1:])))

    def _log(self, rows: DataFrame) -> None:
        with self._lock:  # writers of one folder must take turns
            (rows.withColumn("version", F.lit(self.version)).select(*LOG_SCHEMA.names).coalesce(1)
             .write.mode("append").parquet(f"{self.root}/{LOG}"))


def name_tables(spark: SparkSession, root: str, schemas: Mapping[str, tuple[str, T.StructType]]) -> None:
    """Make tables under ``root`` readable in SQL: ``schemas`` maps a name to a stored table and its schema.

    The names are lasting views in the session's catalog.  They always show the newest version, so a commit changes what all
    of them return at once.  With a catalog that ends with the application, call this again in the next one.
    """
    log = _read(spark, f"{root}/{LOG}", LOG_SCHEMA)
    written = {r[0] for r in log.where("filled").select("table_name").distinct().collect()}
    for name, (table, schema) in schemas.items():
        if table not in written:  # there is no file to read yet
            nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema.fields)
            spark.sql(f"CREATE OR REPLACE VIEW `{name}` AS SELECT {nothing} WHERE false")
            continue
        columns = ", ".join(f"f.`{c}`" for c in schema.names)
        spark.sql(f"""
            CREATE OR REPLACE VIEW `{name}` AS
            SELECT {columns} FROM parquet.`{root}/{table}` f
            LEFT SEMI JOIN (
                SELECT slice, max(version) AS version, max_by(filled, version) AS filled
                FROM parquet.`{root}/{LOG}`
                WHERE table_name = '{table}'
                  AND version IN (SELECT version FROM parquet.`{root}/{LOG}` WHERE table_name IS NULL)
                GROUP BY slice) h
            ON h.filled AND h.version = f.version AND h.slice = cast(f.slice AS string)""")
