"""Near-duplicate vectors by exact cosine, compared tile by tile in PCA order.

Leading principal coordinates come first.  What the remaining ones can add to a dot
product is at most the product of the two suffixes' norms, so a pair is dropped as soon as that cannot reach
the threshold.  A tile pair returns counts and the joined groups of its vectors, never its pairs.

Tiles travel as blocks of numbers, one row each.  Every tile meets the others in its own and the next range of the first
coordinate, so the comparisons grow with the square of the number of different vectors; the bounds lower their cost to a few
leading coordinates each.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from newswire.llm.components import connected_components
from newswire.llm.store import stored

# Vectors of a tile, and numbers in it where vectors are long.
TILE = 8192
TILE_VALUES = 4_000_000
LEADING = (24, 40)
SAMPLE = 20_000
ROWS_AT_ONCE = 256
PLACE = ["dims", "range", "tile"]


def principal_axes(vectors: DataFrame, dims: int, sample: int = SAMPLE) -> np.ndarray:
    """Principal axes (columns, by falling variance) of at most ``sample`` vectors; they steer speed, not results."""
    rows = vectors.where(F.size("vector") == dims).orderBy(F.xxhash64("rep")).limit(sample).select("vector").toPandas()
    x = unit(np.stack(rows["vector"]))
    return np.linalg.eigh(x.T @ x)[1][:, ::-1]


def unit(vectors: np.ndarray) -> np.ndarray:
    """``vectors`` in double precision, scaled to length one; first by their largest component, so that squares neither overflow nor vanish."""
    x = vectors.astype(np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def with_suffix_norm(x: np.ndarray, k: int) -> np.ndarray:
    """The first ``k`` coordinates and the norm of the rest: dot products of such rows bound those of whole rows from above."""
    return np.hstack([x[:, :k], np.linalg.norm(x[:, k:], axis=1, keepdims=True)])


def linked(x: np.ndarray, y: np.ndarray, axes: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs (i, j) with cosine of ``x[i]`` and ``y[j]`` at or above ``threshold``."""
    px, py = x @ axes, y @ axes
    steps = [k for k in LEADING if k < x.shape[1]] or [x.shape[1]]
    # Single precision is exact enough for a bound with some slack, and twice as fast.
    first_x, first_y = (with_suffix_norm(p, steps[0]).astype(np.float32) for p in (px, py))
    found_i, found_j = [], []
    for at in range(0, len(x), ROWS_AT_ONCE):
        i, j = np.nonzero(first_x[at:at + ROWS_AT_ONCE] @ first_y.T >= np.float32(threshold - 1e-5))
        i += at
        for k in steps[1:]:
            near = np.einsum("nk,nk->n", with_suffix_norm(px, k)[i], with_suffix_norm(py, k)[j]) >= threshold - 1e-9
            i, j = i[near], j[near]
        for part in range(0, len(i), 100_000):
            a, b = i[part:part + 100_000], j[part:part + 100_000]
            near = np.einsum("nk,nk->n", x[a], y[b]) >= threshold
            found_i.append(a[near])
            found_j.append(b[near])
    return np.concatenate([np.zeros(0, int), *found_i]), np.concatenate([np.zeros(0, int), *found_j])


def spread_smallest(ids: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of ``ids``, the smallest id reachable over the links ``i``-``j`` (indexes)."""
    root = ids.copy()
    while len(i):
        least = root.copy()
        np.minimum.at(least, i, root[j])
        np.minimum.at(least, j, root[i])
        if (least == root).all():
            break
        root = least
    return root


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.9, tile: int = TILE) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors`` (``vec_id, embedding``).

    Two vectors of equal length link at a cosine of at least ``threshold``; ``n_links`` counts a vector's links,
    ``component_id`` is the smallest id reachable over them, and the vector having it is kept.  Vectors that are
    null, empty, zero or hold null or non-finite components link with nothing, nor do rows without an id, which are kept and
have no component.  Equal vectors are compared once; rows that repeat an id count as links like any others.
    """
    size = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + F.abs(x.cast("double")))
    usable = F.coalesce((size > 0) & (size < F.lit(math.inf)) & ~F.isnan(size), F.lit(False))
    every = vectors.select("vec_id", F.when(usable & F.col("vec_id").isNotNull(), F.col("embedding")).alias("vector"))
    copies = stored(every.where("vector is not null").groupBy("vector")
                    .agg(F.min("vec_id").alias("rep"), F.count("*").alias("n")), "vectors")
    dims = [r["dims"] for r in copies.select(F.size("vector").alias("dims")).distinct().collect()]
    axes = {d: principal_axes(copies, d) for d in dims}
    width = math.sqrt(2 - 2 * threshold) + 1e-9 if threshold < 1 else 1e-6

    @F.pandas_udf("int")
    def first_range(vector: pd.Series) -> pd.Series:
        found = pd.Series(0, index=vector.index, dtype="int32")
        for d, same in vector.groupby(vector.map(len)):
            found[same.index] = np.floor(unit(np.stack(same)) @ axes[d][:, 0] / width).astype(np.int32)
        return found

    ranged = stored(copies.withColumns({"dims": F.size("vector"), "range": first_range("vector")}), "vector-ranges")
    # One row per length of vectors and range of a coordinate between -1 and 1.
    rows_of_tile = F.greatest(F.lit(1), F.least(F.lit(tile), F.floor(F.lit(TILE_VALUES) / F.col("dims"))))
    ranges = (ranged.groupBy("dims", "range").agg(F.ceil(F.count("*") / rows_of_tile).cast("int").alias("tiles")))
    order = Window.partitionBy("dims").orderBy("range")

    def beside(near: Column, step: int) -> Column:
        return F.when(near["range"] == F.col("range") + step, near["tiles"]).otherwise(0)

    near = F.struct("range", "tiles")
    ranges = ranges.select("dims", "range", "tiles", beside(F.lag(near).over(order), -1).alias("before"),
                           beside(F.lead(near).over(order), 1).alias("after"))
    number = np.float32 if vectors.schema["embedding"].dataType.elementType == FloatType() else np.float64

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        block = np.stack(rows["vector"]).astype(number)
        return pd.DataFrame({**{c: rows[c].iloc[:1] for c in PLACE}, "reps": [rows["rep"].to_numpy(np.int64).tobytes()],
                             "counts": [rows["n"].to_numpy(np.int64).tobytes()], "block": [block.tobytes()]})

    tiled = (ranged.join(F.broadcast(ranges), ["dims", "range"])
             .withColumn("tile", F.pmod(F.xxhash64("rep"), F.col("tiles")).cast("int"))
             .groupBy(*PLACE).applyInPandas(pack, ", ".join(f"{c} int" for c in PLACE) + ", reps binary, counts binary, block binary"))

    def others(count: str, step: int) -> Column:
        """The tiles of a range, each as a pair with the row's own tile."""
        every = F.filter(F.sequence(F.lit(0), F.col(count)), lambda t: t < F.col(count))

        def pair(t: Column) -> Column:
            own, other = F.struct("range", "tile"), F.struct((F.col("range") + step).alias("range"), t.alias("tile"))
            return F.struct(F.least(own, other).alias("a"), F.greatest(own, other).alias("b"))
        return F.transform(every, pair)

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        reps, counts = ([np.frombuffer(part, np.int64) for part in rows[c]] for c in ("reps", "counts"))
        x = [unit(np.frombuffer(block, number).reshape(len(r), -1)) for block, r in zip(rows["block"], reps)]
        pair = rows["pair"].iloc[0]
        if len(x) == 1 and pair["a"] != pair["b"]:  # the other tile has no vectors
            return pd.DataFrame({"rep": [], "links": [], "root": []})
        i, j = linked(x[0], x[-1], axes[x[0].shape[1]], threshold)
        if len(x) == 1:
            i, j = i[i < j], j[i < j]
        else:
            j = j + len(x[0])
        rep, n = np.concatenate(reps), np.concatenate(counts)
        links = (np.bincount(i, n[j], len(n)) + np.bincount(j, n[i], len(n))).astype(np.int64)
        return pd.DataFrame({"rep": rep, "links": links, "root": spread_smallest(rep, i, j)})[links > 0]

    pairs = (tiled.join(F.broadcast(ranges), ["dims", "range"])
             .withColumn("pair", F.explode(F.concat(others("tiles", 0), others("before", -1), others("after", 1))))
             .select("dims", "pair", "reps", "counts", "block"))
    found = stored(pairs.groupBy("dims", "pair").applyInPandas(compare, "rep long, links long, root long"), "vector-links")
    groups = connected_components(found.select(F.col("rep").alias("a"), F.col("root").alias("b")))
    summary = (copies.join(found.groupBy("rep").agg(F.sum("links").alias("links")), "rep", "left")
               .join(groups, F.col("rep") == F.col("node"), "left")
               .select(F.col("vector").alias("_vector"), (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("links"),
                       F.coalesce("component", "rep").alias("component")))
    component = F.coalesce("component", "vec_id")
    return (every.join(summary, F.col("vector") == F.col("_vector"), "left")
            .select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                    F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept")))
