"""The feed's update list: one ``<size> <md5> <url>`` line per published archive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def route_manifest(manifest: DataFrame) -> DataFrame:
    """Parse update-list lines and route each archive to its table.

    Fields are split on runs of white space, ends ignored; lines without
    exactly three fields are dropped.  On the lower-cased URL, ``.export.``
    means ``events`` (translation exports included); otherwise the first of
    ``events``, ``gkg``, ``mentions`` the URL contains; otherwise the line is
    dropped.  Repeated lines stay repeated.
    """
    fields = F.split(F.regexp_replace(F.col("line"), r"^\s+|\s+$", ""), r"\s+", -1)
    url = F.lower(F.get(fields, 2))
    table = (F.when(url.contains(".export."), F.lit("events"))
              .when(url.contains("events"), F.lit("events"))
              .when(url.contains("gkg"), F.lit("gkg"))
              .when(url.contains("mentions"), F.lit("mentions")))
    parsed = manifest.select(
        "polled_at",
        F.size(fields).alias("_n"),
        F.get(fields, 0).try_cast("bigint").alias("size"),
        F.get(fields, 1).alias("checksum"),
        F.get(fields, 2).alias("url"),
        table.alias("target_table"),
    )
    return (parsed.where((F.col("_n") == 3) & F.col("target_table").isNotNull())
                  .select("polled_at", "size", "checksum", "url", "target_table"))


def listed_archives(archives: DataFrame, routed: DataFrame) -> DataFrame:
    """The landed archives that some routed update-list row names, for loading.

    A row names an archive when the last ``/`` segment of its URL equals the
    archive name exactly.  A semi-join: an archive listed twice is kept once,
    and its bytes never meet the (small) list in a shuffle of their own.
    """
    names = routed.select(F.substring_index("url", "/", -1).alias("_name"))
    return archives.join(names, archives["archive_name"] == names["_name"], "left_semi")
