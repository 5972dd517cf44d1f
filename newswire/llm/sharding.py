"""Deal documents into shards by rendezvous hashing.

Every shard draws an exponential variate for a record's key, divided by the shard's weight, and the smallest one gets the
record.  A record thus stays where it is when shards are added, unless a new shard draws less than all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Each shard is numbered in this many parts, so that no task holds a whole shard.
PARTS = 4096


def draw(key: Column, shard: Column, weight: Column, seed: int) -> Column:
    """What ``shard`` draws for ``key``; the mean is one over the shard's weight."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), key, shard), 11) + 0.5) / float(1 << 53)
    return -F.log(uniform) / weight


def winner(key: Column, weights: list[float], seed: int) -> Column:
    """``draw, shard`` of the shard that gets the record; equal draws go to the smaller shard."""
    weight = F.array(*[F.lit(float(w)) for w in weights])
    return F.array_min(F.transform(F.sequence(F.lit(0), F.lit(len(weights) - 1)), lambda shard: F.struct(
        draw(key, shard, F.get(weight, shard), seed).alias("draw"), shard.alias("shard"))))


def assign_shards(docs: DataFrame, weights: list[float], key: str = "doc_id", added: tuple[float, ...] = (),
                  seed: int = 29) -> DataFrame:
    """``docs`` with ``shard``, ``slot`` (0, 1, 2, ... within the shard) and ``grown_shard``, its shard once ``added`` ones follow.

    Only the key, the number of shards and their weights decide.  Rows of equal keys, or without a key, share a
    shard and have slots of their own.  Columns of these names are replaced; all others stay, whatever they are called.
    Slots follow from counts per part of a shard: the parts before a row's own, and its place in that.
    """
    best = winner(F.col(key), weights, seed)
    grown = F.least(F.col("_won"), *(F.struct(draw(F.col(key), F.lit(len(weights) + k), F.lit(float(w)), seed).alias("draw"),
                                              F.lit(len(weights) + k).alias("shard")) for k, w in enumerate(added))) if added else F.col("_won")
    kept = [c for c in docs.columns if c not in ("shard", "slot", "grown_shard")]
    dealt = (docs.select(*kept).withColumn("_won", best)
             .withColumns({"_shard": F.col("_won.shard"), "_grown": grown["shard"],
                           "_part": F.pmod(F.xxhash64(F.lit(seed + 1), *kept), F.lit(PARTS)).cast("int")}))
    in_shard = Window.partitionBy("_shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = (dealt.groupBy("_shard", "_part").agg(F.count("*").alias("_n"))
              .select(F.col("_shard").alias("_s"), F.col("_part").alias("_p"), F.coalesce(F.sum("_n").over(in_shard), F.lit(0)).alias("_before")))
    place = F.row_number().over(Window.partitionBy("_shard", "_part").orderBy(key)) - 1
    return (dealt.withColumn("_place", place)
            .join(before, (F.col("_shard") == F.col("_s")) & (F.col("_part") == F.col("_p")))
            .select(*kept, F.col("_shard").alias("shard"), (F.col("_before") + F.col("_place")).alias("slot"), F.col("_grown").alias("grown_shard")))
