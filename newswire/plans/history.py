"""Keeps the history of the feed and the daily country record that is drawn from it."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newswire.operators.record import daily_country_record
from newswire.sources.history import HISTORY_SCHEMAS, add_to_history
from newswire.sources.versions import Draft, name_tables, read_version

RECORD = "news_history"
RECORD_SCHEMA = (T.StructType().add("day", "date").add("country", "string").add("events", "long").add("conflicts", "long")
                 .add("avg_tone", "double").add("mentions", "long").add("outlets", "long").add("documents", "long"))


def update_history(spark: SparkSession, tables: Mapping[str, DataFrame], archives: DataFrame, root: str) -> DataFrame:
    """Add stored ``tables`` and landed ``archives`` to the history under ``root``; return the daily country record.

    Events, mentions, documents, quarantined lines and the record change together or not at all.  A run that brings nothing new
    leaves every stored file as it is.  Afterwards any session can query ``news_history``, and the records behind it as
    ``history_news_events``, ``history_mentions`` and ``history_gkg``.
    """
    draft = Draft(spark, root)
    if add_to_history(draft, tables, archives):
        merged = {name: draft.read(name, schema) for name, schema in HISTORY_SCHEMAS.items()}
        record = daily_country_record(merged["news_events"], merged["mentions"], merged["gkg"])
        month = F.concat(F.lit("month-"), F.date_format("day", "yyyyMM"))
        earlier = read_version(spark, root, RECORD, RECORD_SCHEMA).select("slice").distinct()
        draft.replace(RECORD, record.withColumn("slice", month), emptied=earlier)
        draft.commit()
    name_tables(spark, root, {RECORD: (RECORD, RECORD_SCHEMA),
                              **{f"history_{name}": (name, schema) for name, schema in HISTORY_SCHEMAS.items()}})
    return read_version(spark, root, RECORD, RECORD_SCHEMA).drop("slice")
