"""How outlets compare: who reports first, and how much of a country's coverage depends on a few of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newswire.functions import time_of
from newswire.operators.media import COUNTRY, EVENT, SOURCE, diversity_pairs

# Outlets of one event that meet in one task; the reports of larger events are dealt into blocks of about this size.
BLOCK = 500


def first_reports(mentions: DataFrame) -> DataFrame:
    """``globaleventid, outlet, second``: when each outlet first reported each event (epoch seconds)."""
    return (mentions.select(EVENT, F.col(SOURCE).alias("outlet"), F.unix_seconds(time_of("mentiontimedate")).alias("second"))
            .where(F.col(EVENT).isNotNull() & F.col("outlet").isNotNull() & F.col("second").isNotNull())
            .groupBy(EVENT, "outlet").agg(F.min("second").alias("second")))


def outlet_lead_lag(mentions: DataFrame, block: int = BLOCK) -> DataFrame:
    """Per ordered pair of outlets, how often and by how many hours the leader reported an event before the follower.

    Two outlets meet once per event that both reported.  An event covered by many outlets is cut into blocks of them, and
    each pair of blocks is a join key of its own, so its pairs spread over tasks; they are counted where they arise.
    """
    reports = first_reports(mentions)
    sizes = (reports.groupBy(EVENT).agg(F.count("*").alias("n")).where("n > 1")
             .select(EVENT, F.ceil(F.col("n") / block).cast("int").alias("blocks")))
    dealt = reports.join(sizes, EVENT).withColumn("own", F.pmod(F.xxhash64("outlet"), F.col("blocks")).cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    left = dealt.select(EVENT, F.col("own").alias("i"), every.alias("j"), F.col("outlet").alias("a"), F.col("second").alias("a_at"))
    right = dealt.select(EVENT, every.alias("i"), F.col("own").alias("j"), F.col("outlet").alias("b"), F.col("second").alias("b_at"))
    ahead = F.col("b_at") - F.col("a_at")
    pairs = (left.join(right, [EVENT, "i", "j"]).where("a < b").groupBy("a", "b")
             .agg(F.count("*").alias("shared"), F.count_if(ahead > 0).alias("a_led"), F.count_if(ahead < 0).alias("b_led"),
                  F.sum(F.greatest(ahead, F.lit(0))).alias("a_ahead"), F.sum(F.greatest(-ahead, F.lit(0))).alias("b_ahead")))
    both = F.array(F.struct(F.col("a").alias("leader"), F.col("b").alias("follower"), F.col("a_led").alias("led"), F.col("a_ahead").alias("ahead")),
                   F.struct(F.col("b").alias("leader"), F.col("a").alias("follower"), F.col("b_led").alias("led"), F.col("b_ahead").alias("ahead")))
    return (pairs.select("shared", F.explode(both).alias("p")).where("p.led > 0")
            .select("p.leader", "p.follower", F.col("p.led").alias("led_events"), F.col("shared").alias("shared_events"),
                    (F.col("p.ahead") / 3600 / F.col("p.led")).alias("mean_lead_hours")))


def outlet_concentration(mentions: DataFrame, ev: DataFrame, k: int = 10) -> DataFrame:
    """Per action country, how many of its mentions come from the ``k`` outlets that mention it most."""
    per_outlet = (diversity_pairs(mentions, ev).groupBy("country", SOURCE)
                  .agg(F.sum(F.col("_m") * F.col("_copies")).alias("n")))
    rank = F.row_number().over(Window.partitionBy("country").orderBy(F.desc("n"), SOURCE))
    top = (per_outlet.withColumn("rank", rank).where(F.col("rank") <= k)
           .groupBy("country").agg(F.sum("n").alias("top_mentions")))
    whole = per_outlet.groupBy("country").agg(F.sum("n").alias("mentions"), F.count("*").alias("outlets"))
    return (whole.join(top, "country").withColumn("top_share", F.col("top_mentions") / F.col("mentions"))
            .select("country", "mentions", "outlets", "top_mentions", "top_share"))
