"""Scans of the feed tables and the region lookup with declared schemas.

Declaring the schema avoids per-file type inference (types could otherwise
drift between batches) and lets Catalyst prune columns and push filters into
the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newswire.sources.schemas import COUNTRY_REGIONS, SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan table ``name`` stored as ``<root>/<name>.parquet`` (file or folder)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_stored_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan a feed table that ingest wrote as ``<root>/<name>/batch_ts=.../``.

    ``batch_ts`` is a partition column there, so filters on it prune whole
    batches before any file is opened.
    """
    path = f"{root.rstrip('/')}/{name}"
    return spark.read.schema(SCHEMAS[name]).option("basePath", path).parquet(path)


def read_regions(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """The country-to-region lookup, from Parquet or from a CSV with a header.

    A CSV header of ``country_code,region_mundo`` is accepted: columns bind by
    position to ``country_code, region``.
    """
    fmt = fmt or ("csv" if path.lower().endswith(".csv") else "parquet")
    if fmt == "csv":
        return spark.read.csv(path, schema=COUNTRY_REGIONS, header=True, enforceSchema=True)
    return spark.read.schema(COUNTRY_REGIONS).parquet(path)
