"""Mix sources to target weights by weighted sampling without replacement.

Every document draws an exponential key scaled by its quality weight; the
smallest keys of a source form its sample (Efraimidis and Spirakis).  A source whose
target exceeds its size gives complete epochs first and samples the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newswire.llm.quality_rules import RULES, with_counts
from newswire.llm.store import stored

# Ranges that a source's keys are cut into.  Only the range in which the budget ends is sorted.
KEY_RANGES = 4096
# What tells junk from prose without a label.  A short text may be as good as a long one.
LOW_QUALITY = " or ".join(f"({fails})" for name, fails in RULES.items() if name != "few_words")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
                   max_epochs: float = 2.0) -> DataFrame:
    """``source, source_size, target`` from per-source sizes (``source, source_size``).

    Sources in code point order, null last, take ``weights`` in turn and divide
    ``share`` times the size of all.  No target exceeds ``max_epochs`` times its source's
    size; what that cuts off goes to the others by weight.  Computed in closed form:
    targets are ``min(cap, level * weight)``, and the level is the highest one found when the
    first 0, 1, 2, ... sources in the order of reaching their caps are held at them.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1).cast("int"))
    by_fill = Window.orderBy("fill", F.col("source").asc_nulls_last())
    whole = Window.partitionBy()
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    after = by_fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = ((share * F.sum("source_size").over(whole) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
             / F.sum("weight").over(after))
    return (sizes.withColumn("weight", weight)
            .withColumn("cap", max_epochs * F.col("source_size"))
            .withColumn("fill", F.col("cap") / F.col("weight"))
            .withColumn("level", level)
            .withColumn("level", F.max("level").over(whole))
            .select("source", "source_size",
                    F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))).alias("target")))


def sampling_key(doc_id: Column, weight: Column, seed: int) -> Column:
    """An exponential variate divided by ``weight``, fixed by the id and the seed."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id), 11) + 0.5) / float(1 << 53)
    return -F.log(uniform) / weight


def mix_sources(docs: DataFrame, quality: DataFrame | None = None, weights: tuple[float, ...] = (3, 1, 2),
                share: float = 1.5, max_epochs: float = 2.0, low_quality_weight: float = 0.25,
                seed: int = 17) -> DataFrame:
    """How often the mix takes each document.

    Returns ``doc_id, size, source, source_size, target, copies, taken``, a row per row of
    ``docs``; sizes and ``taken`` are in words.  Documents of low quality have the
    sampling weight ``low_quality_weight``, all others 1.  ``quality`` (``doc_id, quality`` 0 or 1) says which are low; those
    it does not cover are judged by the quality rules, whatever their length.  Null text has size 0
    and null sources form one source.  A source's last sampled document is the one that
    brings it nearest to its target.
    """
    sized = (with_counts(docs.select("doc_id", "source", "text"))
             .select("doc_id", "source", F.col("n_words").alias("size"), F.expr(LOW_QUALITY).alias("low")))
    if quality is not None:
        labelled = (quality.where("quality in (0, 1)").groupBy(F.col("doc_id").alias("_id"))
                    .agg((F.min("quality") == 0).alias("_low")))
        sized = (sized.join(labelled, F.col("doc_id") == F.col("_id"), "left")
                 .withColumn("low", F.coalesce("_low", "low")))
    weight = F.when(F.col("low"), low_quality_weight).otherwise(1.0)
    key = sampling_key(F.col("doc_id"), weight, seed)
    keyed = stored(
        sized.select("doc_id", "source", "size", key.alias("key"))
        .withColumn("key_range", F.least(F.lit(KEY_RANGES - 1), F.floor(KEY_RANGES * (1 - F.exp(-F.col("key")))))
                    .cast("int")), "mix-keys")
    ranges = keyed.groupBy("source", "key_range").agg(F.sum("size").alias("range_size"))
    targets = source_targets(ranges.groupBy("source").agg(F.sum("range_size").alias("source_size")),
                             weights, share, max_epochs)
    plan = (targets.withColumn("epochs", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)))
            .withColumn("budget", F.col("target") - F.col("epochs") * F.col("source_size")))
    running = Window.partitionBy("source").orderBy("key_range")
    over = F.col("upto") > F.col("budget")
    ends = (_by_source(ranges.withColumn("upto", F.sum("range_size").over(running)), plan).groupBy("source")
            .agg(F.min(F.when(over, F.col("key_range"))).alias("split_range"),
                 F.max(F.when(~over, F.col("upto"))).alias("full_size")))
    plan = _by_source(plan, ends).fillna({"split_range": KEY_RANGES, "full_size": 0})
    placed = _by_source(keyed, plan)
    in_split = F.col("key_range") == F.col("split_range")
    upto = F.sum("size").over(Window.partitionBy("source").orderBy("key", "doc_id")
                              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    sampled = (placed.where(in_split)
               .withColumn("picked", F.col("full_size") + upto - F.col("size") / 2 < F.col("budget"))
               .unionByName(placed.where(~in_split)
                            .withColumn("picked", F.col("key_range") < F.col("split_range"))))
    copies = (F.col("epochs") + F.col("picked").cast("int")).cast("long")
    return sampled.select("doc_id", "size", "source", "source_size", "target", copies.alias("copies"),
                          (copies * F.col("size")).alias("taken"))


def repeat_by_mix(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """``docs`` with every row repeated as often as ``mix`` takes its document."""
    copies = mix.groupBy(F.col("doc_id").alias("_id")).agg(F.max("copies").alias("_copies")).where("_copies > 0")
    return (docs.join(copies, F.col("doc_id").eqNullSafe(F.col("_id")))
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))))
            .select(*docs.columns))


def _by_source(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join on ``source``, where null equals null."""
    right = right.withColumnRenamed("source", "_source")
    return left.join(right, F.col("source").eqNullSafe(F.col("_source")), how).drop("_source")
