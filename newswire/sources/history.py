"""One lasting history of the feed, built from stored tables and landed archives, each record once.

Events count by id, documents by record id and mentions by all their feed columns.  Where rows of one id differ, the newest
batch wins, then a row of the stored tables over one from an archive, then the last archive by name and its last line.  The
rule is kept with every row, so runs may bring batches in any order, and a run that brings nothing new writes nothing.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newswire.sources.archives import (
    REJECT_SCHEMA,
    REJECTS,
    archive_lines,
    bind_fields,
    classify_lines,
    each_archive_once,
    rejected_lines,
)
from newswire.sources.merge import MENTION_KEY, key_day
from newswire.sources.schemas import BATCH_TS, SCHEMAS
from newswire.sources.versions import Draft

# What identifies a record, and the column that is never null in a valid one.
KEYS = {"news_events": ["globaleventid"], "mentions": MENTION_KEY, "gkg": ["gkgrecordid"]}
IDS = {"news_events": "globaleventid", "mentions": "globaleventid", "gkg": "gkgrecordid"}
ORIGIN = [T.StructField("archive_name", T.StringType()), T.StructField("line_number", T.LongType())]
HISTORY_SCHEMAS = {name: T.StructType([*SCHEMAS[name].fields, *ORIGIN]) for name in KEYS}
REJECTED = T.StructType([f for f in REJECT_SCHEMA.fields if f.name != "load_id"])
# Event ids rise with time, so a run touches the last few slices of this many ids.
EVENTS_PER_SLICE = 1_000_000
# Rows that one task merges into one file, and copies of a record above which they are reduced before they get there.
ROWS_PER_FILE = 100_000
MANY_COPIES = 1_000
NO_SLICE = "none"


def slice_of(table: str) -> Column:
    """The slice that holds all copies of a record."""
    if table == "news_events":
        return F.concat(F.lit("ids-"), F.floor(F.col("globaleventid") / EVENTS_PER_SLICE).cast("string"))
    return F.coalesce(F.concat(F.lit("day-"), key_day(table)), F.lit(NO_SLICE))


def precedence(table: str) -> Column:
    """The copy of a record with the largest value counts.  Mentions cannot differ; their first landing is kept."""
    batch = -F.col(BATCH_TS) if table == "mentions" else F.col(BATCH_TS)
    return F.struct(batch.alias("batch"), F.col("archive_name").isNull().alias("stored"), "archive_name", "line_number")


def one_per_record(rows: DataFrame, table: str, *more: Column, by: tuple[str, ...] = ()) -> DataFrame:
    """The row that counts for each record, and the aggregates ``more``.  Copies have the columns ``by`` in common."""
    keys = KEYS[table]
    rest = [c for c in HISTORY_SCHEMAS[table].names if c not in keys]
    return (rows.groupBy("slice", *by, *keys).agg(F.max_by(F.struct(*rest), precedence(table)).alias("_rest"), *more)
            .drop(*by).select("*", "_rest.*").drop("_rest"))


def spread(rows: DataFrame, stored: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """``rows`` without the bulk of records that come in very many copies, and ``slice, parts``: how to cut each slice.

    ``parts`` allows for what is ``stored`` in the slices of ``rows``.
    """
    record = F.xxhash64(*KEYS[table])
    slices = (rows.groupBy("slice", record.alias("record")).agg(F.count("*").alias("n")).groupBy("slice")
              .agg(F.sum("n").alias("n"), F.collect_list(F.when(F.col("n") > MANY_COPIES, F.col("record"))).alias("often"))
              .persist(StorageLevel.MEMORY_AND_DISK))
    often = slices.select(F.explode("often").alias("_record")).distinct()
    if not often.isEmpty():
        copied = record == F.col("_record")
        # Copies meet in partial aggregates here, however many there are.
        rows = (rows.join(often, copied, "left_anti")
                .unionByName(one_per_record(rows.join(often, copied, "left_semi"), table)))
    held = stored.groupBy("slice").agg(F.count("*").alias("held"))
    return rows, slices.join(held, "slice", "left").select(
        "slice", F.ceil((F.col("n") + F.coalesce("held", F.lit(0))) / ROWS_PER_FILE).alias("parts"))


def merge_records(draft: Draft, table: str, incoming: DataFrame) -> bool:
    """Merge ``incoming`` rows into the drafted version of ``table``; false, and nothing written, if none of them is news.

    Whole rows are shuffled once: the part of a slice in which copies of a record meet is also what one task writes.
    """
    stored = draft.read(table, HISTORY_SCHEMAS[table])
    rows, slices = spread(incoming.where(F.col(IDS[table]).isNotNull()).withColumn("slice", slice_of(table)), stored, table)
    given = stored.withColumn("_old", F.lit(True)).unionByName(rows.withColumn("_old", F.lit(False)))
    parted = (given.join(F.broadcast(slices), "slice")
              .withColumn("part", F.pmod(F.xxhash64(*KEYS[table]), F.col("parts"))).repartition("slice", "part"))
    old, new = (F.max(F.when(F.col("_old") == side, precedence(table))) for side in (True, False))
    merged = one_per_record(parted, table, F.coalesce(new > old, new.isNotNull()).alias("_news"), by=("part",))
    merged = merged.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        news = merged.where("_news").select("slice").distinct().persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if news.isEmpty():
                return False
            draft.replace(table, merged.join(F.broadcast(news), "slice", "left_semi").select(*HISTORY_SCHEMAS[table].names, "slice"),
                          arranged=True)
        finally:
            news.unpersist()
    finally:
        merged.unpersist()
    return True


def quarantine(draft: Draft, lines: DataFrame) -> bool:
    """Keep the rejected lines of the archives in ``lines`` in place of their earlier ones; false if nothing changes."""
    day = F.coalesce(F.concat(F.lit("day-"), F.substring(F.col(BATCH_TS).cast("string"), 1, 8)), F.lit(NO_SLICE))
    names = lines.select("archive_name", day.alias("slice")).distinct()
    stored = draft.read(REJECTS, REJECTED)
    new = rejected_lines(lines).select(*REJECTED.names, day.alias("slice"))
    old = stored.join(names, ["archive_name", "slice"], "left_semi").select(*REJECTED.names, "slice")
    changed = new.exceptAll(old).union(old.exceptAll(new)).select("slice").distinct().persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if changed.isEmpty():
            return False
        others = stored.join(names, ["archive_name", "slice"], "left_anti").select(*REJECTED.names, "slice")
        draft.replace(REJECTS, others.union(new).join(changed, "slice", "left_semi").select(*REJECTED.names, "slice"), emptied=changed)
    finally:
        changed.unpersist()
    return True


def add_to_history(draft: Draft, tables: Mapping[str, DataFrame], archives: DataFrame) -> bool:
    """Merge stored ``tables`` and the accepted lines of ``archives`` into the draft; false if it stays as it was.

    Lines of the wrong width, and archives that cannot be read (as line 0), go to the quarantine table.
    """
    lines = classify_lines(archive_lines(each_archive_once(archives))).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        changed = quarantine(draft, lines)
        for name in KEYS:
            given = tables[name].select(*SCHEMAS[name].names, *(F.lit(None).cast(f.dataType).alias(f.name) for f in ORIGIN))
            changed |= merge_records(draft, name, given.unionByName(bind_fields(lines, name, with_lines=True)))
    finally:
        lines.unpersist()
    return changed


def unreadable_archives(spark: SparkSession, root: str) -> DataFrame:
    """``archive_name`` of the archives that could not be read when they landed last."""
    return Draft(spark, root).read(REJECTS, REJECTED).where("line_number = 0").select("archive_name")
