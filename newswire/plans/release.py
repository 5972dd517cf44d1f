"""Releases all published outputs together, as lasting tables, and says what a release changed."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newswire.plans.inputs import Inputs
from newswire.plans.publish import OUTPUTS, Shared
from newswire.sources.retention import latest_batch
from newswire.sources.versions import Draft, name_tables, read_version

# The columns that identify a row of each output; those without any have a single row.
OUTPUT_KEYS = {
    "conflict_heatmap": ["day", "country"],
    "top_countries_by_day": ["day", "country"],
    "tone_source_correlation": [],
    "event_types_by_region": ["region", "root_code"],
    "actor_interaction_matrix": ["source_type", "target_type"],
    "media_coverage": ["country"],
    "daily_country_tone": ["day", "country"],
    "conflict_pairs": ["country_a", "country_b"],
    "mention_escalation": ["event_id", "hour"],
    "religion_conflicts_by_region": ["region", "religion"],
    "top_themes_by_region_year": ["region", "year", "theme"],
    "top_organizations_by_day": ["day", "organization"],
    "daily_tone_conflict": ["day"],
    "tone_conflict_correlation": [],
    "interaction_graph": ["source", "target", "relation"],
    "source_diversity": ["country"],
    "ethnic_conflicts": ["ethnicity"],
    "first_mention_hour": ["event_id"],
    "cooperation_conflict_split": ["event_class"],
    "least_covered_countries": ["country"],
}
WHOLE = "all"


def release(spark: SparkSession, inputs: Inputs, root: str, parallelism: int = 4) -> tuple[int, dict[str, T.StructType]]:
    """Compute all outputs and make them the current version at once; return its number and the outputs' schemas.

    Until the last output is stored, and after a failure, the version before stays current.  The outputs are independent
    jobs, of which up to ``parallelism`` run side by side.  Any session can then query each output by its name.
    """
    draft = Draft(spark, root)
    shared = Shared(inputs)
    whole = spark.range(1).select(F.lit(WHOLE).alias("slice"))

    def store(name: str) -> tuple[str, T.StructType]:
        df = OUTPUTS[name](shared)
        draft.replace(name, df.withColumn("slice", F.lit(WHOLE)), emptied=whole)
        return name, df.schema

    try:
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            schemas = dict(pool.map(store, OUTPUTS))
    finally:
        shared.release()
    draft.commit()
    name_tables(spark, root, {name: (name, schema) for name, schema in schemas.items()})
    return draft.version, schemas


def before_last_day(inputs: Inputs) -> Inputs:
    """``inputs`` without the feed batches of the last day that any of the three feed tables has."""
    feed = {name: df for name, df in inputs.as_dict().items() if name != "country_regions"}
    last = latest_batch(feed)
    if last is None:
        return inputs
    return replace(inputs, **{name: df.where(F.col("batch_ts") < last // 1_000_000 * 1_000_000) for name, df in feed.items()})


def _differs(old: Column, new: Column, kind: T.DataType) -> Column:
    """Whether two values differ, floats by more than a billionth."""
    if not isinstance(kind, (T.DoubleType, T.FloatType)):
        return ~old.eqNullSafe(new)
    close = F.abs(old - new) <= 1e-9 * F.greatest(F.lit(1.0), F.abs(old), F.abs(new))
    return ~(old.eqNullSafe(new) | F.coalesce(close, F.lit(False)))


def changes(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """One row: ``old_rows, rows, added, removed, changed`` between two versions of a table, whose rows match by ``keys``.

    Both versions meet in one aggregation by key, in which null equals null.
    """
    values = [f for f in new.schema.fields if f.name not in keys]
    both = old.select(*keys, F.struct(*(f.name for f in values)).alias("old"), F.lit(None).alias("new")).unionByName(
        new.select(*keys, F.lit(None).alias("old"), F.struct(*(f.name for f in values)).alias("new")))
    by_key = both.groupBy(*keys).agg(F.first("old", ignorenulls=True).alias("old"), F.first("new", ignorenulls=True).alias("new"))
    differ = reduce(lambda a, b: a | b, (_differs(F.col(f"old.{f.name}"), F.col(f"new.{f.name}"), f.dataType) for f in values), F.lit(False))
    was, is_now = F.col("old").isNotNull(), F.col("new").isNotNull()
    return by_key.agg(F.count_if(was).alias("old_rows"), F.count_if(is_now).alias("rows"), F.count_if(is_now & ~was).alias("added"),
                      F.count_if(was & ~is_now).alias("removed"), F.count_if(was & is_now & differ).alias("changed"))


def release_changes(spark: SparkSession, root: str, old: int, new: int, schemas: dict[str, T.StructType]) -> DataFrame:
    """``output_name`` and what :func:`changes` tells between two released versions, a row for each output."""
    return reduce(DataFrame.unionByName, (
        changes(*(read_version(spark, root, name, schemas[name], upto=version).drop("slice") for version in (old, new)), keys)
        .select(F.lit(name).alias("output_name"), "*") for name, keys in OUTPUT_KEYS.items()))


def release_results(spark: SparkSession, inputs: Inputs, root: str) -> DataFrame:
    """Release the outputs as they were before the last day, then as they are now, and report the difference."""
    old, _ = release(spark, before_last_day(inputs), root)
    new, schemas = release(spark, inputs, root)
    return release_changes(spark, root, old, new, schemas)
