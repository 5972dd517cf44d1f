"""Near-duplicate texts by the Jaccard similarity of their word shingles, exact and without all pairs.

Texts are similar only if they share some of the first quarter of their shingles in any common
order.  The order puts shingles found in many texts last, so texts meet over rare ones.  Groups of copies are settled
first, each text by one comparison.  Texts that still meet others are gathered in tiles of similar size, where hashed
bitmaps bound the overlap from above before sorted arrays are intersected.  A tile returns which of its texts belong
together, never its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newswire.llm.components import connected_components
from newswire.llm.shingles import shingle_sets
from newswire.llm.store import stored, stored_until

PERCENT = 75
WIDTH = 5
BITMAP_BITS = 1024
# Size of the list of common shingles that every task gets (8 bytes each); it steers the order, not the result.
COMMON = 200_000
COUNTED_AT_ONCE = 4_000_000
TEXTS_AT_ONCE = 2_000
# Texts that meet over one shingle, and shingles of the texts of a size band, that one side of a tile takes.
TILE_TEXTS = 4_096
TILE_SHINGLES = 2_000_000
ROWS_AT_ONCE = 50_000
# Bits of the bitmaps that a text is compared with at once; each comparison makes several copies of them.
COMPARED_BITS = 1 << 24
# Size of the bitmap of hashed ids that tells which texts may be needed, and of the chunks it travels in.
ID_BITS = 1 << 26
CHUNK_BITS = 1 << 15


def found_often(shingles: np.ndarray) -> pd.DataFrame:
    """``shingle, n`` for those found more than three times in ``shingles``, which are sorted in place.

    Only repeats are copied: most shingles occur once, and there are millions of them.
    """
    shingles.sort()
    often, n = np.unique(shingles[3:][shingles[3:] == shingles[:-3]], return_counts=True)
    return pd.DataFrame({"shingle": often.view(np.int64), "n": n + 3})


def common_shingles(docs: DataFrame, width: int) -> np.ndarray:
    """Shingles that many texts hold, counted over all of them; a task reports what is common among its own texts."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sets: list[np.ndarray] = []
        size = 0
        for batch in batches:
            for found in shingle_sets(batch["text"].tolist(), width):
                sets.append(found)
                size += len(found)
                if size >= COUNTED_AT_ONCE:
                    every, sets, size = np.concatenate(sets), [], 0
                    yield found_often(every)
        if sets:
            every, sets = np.concatenate(sets), []
            yield found_often(every)

    top = (docs.select("text").mapInPandas(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
           .orderBy(F.desc("n"), "shingle").limit(COMMON).select("shingle").toPandas())
    return np.sort(top["shingle"].to_numpy(np.int64).view(np.uint64))


def bitmap(shingles: np.ndarray, n_bits: int = BITMAP_BITS) -> np.ndarray:
    """A bitmap of ``n_bits``, a power of two, with one bit set per shingle."""
    bits = np.zeros(n_bits, dtype=bool)
    bits[shingles & np.uint64(n_bits - 1)] = True
    return np.packbits(bits).view(np.uint64)


def can_be_similar(a_size: np.ndarray, a: np.ndarray, b_size: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Whether sizes and bitmaps (one row each) leave room for the similarity.

    A bit set for ``a`` alone stands for at least one shingle that ``b`` lacks, so the overlap is at
    most ``a_size`` less such bits, and the same from ``b``'s side.
    """
    most = np.minimum(a_size - np.bitwise_count(a & ~b).sum(axis=-1, dtype=np.int64),
                      b_size - np.bitwise_count(b & ~a).sum(axis=-1, dtype=np.int64))
    return 100 * most >= percent * (a_size + b_size - most)


def are_similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted shingle arrays have the similarity."""
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= percent * (len(a) + len(b) - both)


def shingle_keys(docs: DataFrame, common: np.ndarray, width: int, percent: int) -> DataFrame:
    """``doc_id, size, digest, bits, rare, often``: a bitmap and the shingles over which a text can meet a similar one.

    ``often`` has those of them that are in ``common``.  Texts without words have size 0 and no shingle.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for k in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.iloc[k:k + TEXTS_AT_ONCE]
                rows = []
                for doc_id, s in zip(part["doc_id"], shingle_sets(part["text"].tolist(), width)):
                    at = np.minimum(np.searchsorted(common, s), max(len(common) - 1, 0))
                    late = common[at] == s if len(common) else np.zeros(len(s), dtype=bool)
                    n = len(s) - -(-percent * len(s) // 100) + 1
                    digest = int(np.bitwise_xor.reduce(s * s + (s >> np.uint64(7)), initial=0).view(np.int64)) if len(s) else 0
                    rare = s[~late][:n]
                    rows.append((doc_id, len(s), digest, bitmap(s).tobytes(),
                                 rare.view(np.int64), s[late][:n - len(rare)].view(np.int64)))
                yield pd.DataFrame(rows, columns=["doc_id", "size", "digest", "bits", "rare", "often"])

    return (docs.where(F.col("doc_id").isNotNull()).select("doc_id", "text")
            .mapInPandas(run, "doc_id long, size long, digest long, bits binary, rare array<long>, often array<long>"))


def equal_sets(keyed: DataFrame) -> DataFrame:
    """``a, b`` for each text ``b`` whose set equals that of a smaller id, ``a`` being the smallest.

    Copies are dealt over parts, so that no task gets a whole group of them.
    """
    rows = keyed.where("size > 0").select("doc_id", "size", "digest", F.pmod(F.xxhash64("doc_id"), F.lit(64)).alias("part"))
    smallest = (rows.groupBy("size", "digest").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("z"),
                                                   F.collect_set("part").alias("parts"))
                .where("a <> z").select("size", "digest", "a", F.explode("parts").alias("part")))
    return (rows.join(smallest, ["size", "digest", "part"]).where("doc_id <> a")
            .select("a", F.col("doc_id").alias("b")).distinct())


def shared_shingles(texts: DataFrame) -> DataFrame:
    """``shingle, doc_id, size`` for the shingles of ``texts`` that several of them may hold.

    Most shingles occur in one text only; they go in a single shuffle.  Common ones, which could fill a task, stay out of it.
    """
    holders = Window.partitionBy("shingle")
    rare = (texts.select(F.explode("rare").alias("shingle"), "doc_id", "size")
            .withColumns({"a": F.min("doc_id").over(holders), "z": F.max("doc_id").over(holders)}).where("a <> z").drop("a", "z"))
    return rare.union(texts.select(F.explode("often").alias("shingle"), "doc_id", "size"))


def likely_texts(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``doc_id, text`` for the ids in ``ids`` (``_id``) and hardly any other, without a shuffle of texts.

    Every task gets a bitmap of hashed ids, whose size does not grow with their number.
    """
    def place(key: str) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(ID_BITS))

    chunks = (ids.select(place("_id").alias("at")).groupBy(F.floor(F.col("at") / CHUNK_BITS).alias("chunk"))
              .agg(F.bitmap_construct_agg(F.col("at") % CHUNK_BITS).alias("bitmap")))
    at = place("doc_id")
    bit = at % CHUNK_BITS
    byte = F.conv(F.hex(F.substring(F.col("bitmap"), F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    likely = (F.floor(at / CHUNK_BITS) == F.col("chunk")) & (F.getbit(byte, (bit % 8).cast("int")) == 1)
    return docs.select("doc_id", "text").join(F.broadcast(chunks), likely, "left_semi")


def texts_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``doc_id, text`` for the ids in ``ids`` (``_id``), one row each."""
    return likely_texts(docs, ids).join(ids, F.col("doc_id") == F.col("_id"), "left_semi").dropDuplicates(["doc_id"])


def shared_by_similar(a: Column, b: Column, percent: int) -> Column:
    """Similar texts of sizes ``a`` and ``b`` meet over more shingles than this.

    Of the shingles over which a text can meet others, a similar one lacks no more than the similarity allows.
    """
    return F.lit(percent / (100 + percent)) * (a + b) - F.lit(percent / 100) * F.greatest(a, b) - 1e-6


def still_apart(keys: DataFrame, groups: DataFrame | None, percent: int) -> DataFrame:
    """The rows of ``keys`` (``shingle, doc_id, size``) where texts of several groups meet that may be similar.

    Adds ``group``, ``met`` (shingles over which the text meets other groups), ``n`` (texts that hold the shingle) and
    ``first``, a text of the first group there.  Without ``groups`` each text is one of its own.
    """
    rows = keys.select("shingle", "doc_id", "size")
    if groups is None:
        rows = rows.withColumn("group", F.col("doc_id"))
    else:
        rows = (rows.join(groups, F.col("doc_id") == F.col("node"), "left")
                .select(*rows.columns, F.coalesce("component", "doc_id").alias("group")))
    mixed = (rows.groupBy("shingle").agg(F.min("group").alias("main"), F.max("group").alias("other"), F.count("*").alias("n"),
                                         F.min("size").alias("least"), F.max("size").alias("most"),
                                         F.min_by("doc_id", F.struct("group", "doc_id")).alias("first"))
             .where("main <> other").drop("other"))
    size, part = F.col("size"), percent / 100
    # The bound is lowest for the partners whose sizes differ most.
    reach = F.least(*[shared_by_similar(size, other, percent) for other in (
        F.greatest("least", size * part), F.least("most", size / part))])
    return stored(rows.join(mixed, "shingle").withColumn("met", F.count("*").over(Window.partitionBy("doc_id")))
                  .where(F.col("met") > reach).drop("least", "most"), "apart")


def linked_to_first(docs: DataFrame, texts: DataFrame, apart: DataFrame, width: int, percent: int) -> DataFrame:
    """Links ``a, b`` between each text and the one text of another group that it meets most often as the first.

    Whole texts are read only where the bitmaps of ``texts`` leave room.
    """
    @F.pandas_udf("boolean")
    def room(a_size: pd.Series, a: pd.Series, b_size: pd.Series, b: pd.Series) -> pd.Series:
        x, y = (np.frombuffer(b"".join(bits), np.uint64).reshape(len(bits), BITMAP_BITS // 64) for bits in (a, b))
        return pd.Series(can_be_similar(a_size.to_numpy(), x, b_size.to_numpy(), y, percent))

    def side(name: str) -> DataFrame:
        return texts.select(F.col("doc_id").alias(name), F.col("size").alias(f"{name}_size"), F.col("bits").alias(f"{name}_bits"))

    tried = (apart.where("group <> main").groupBy("doc_id", "first").agg(F.count("*").alias("n"))
             .groupBy(F.col("doc_id").alias("b")).agg(F.max_by("first", F.struct("n", -F.col("first"))).alias("a")))
    pairs = stored(tried.join(side("a"), "a").join(side("b"), "b")
                   .where(room("a_size", "a_bits", "b_size", "b_bits")).select("a", "b"), "pairs")

    @F.pandas_udf("boolean")
    def similar(a: pd.Series, b: pd.Series) -> pd.Series:
        sets = zip(shingle_sets(a.tolist(), width), shingle_sets(b.tolist(), width))
        return pd.Series([are_similar(x, y, percent) for x, y in sets], dtype=bool)

    needed = pairs.select(F.col("a").alias("_id")).union(pairs.select("b")).distinct()
    found = stored(texts_of(docs, needed), "pair-texts")
    return stored(pairs.join(found.select(F.col("doc_id").alias("a"), F.col("text").alias("x")), "a")
                  .join(found.select(F.col("doc_id").alias("b"), F.col("text").alias("y")), "b")
                  .where(similar("x", "y")).select("a", "b"), "links")


def join_roots(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """``root``, which maps each row to the first of its group, after joining the groups of rows ``i`` and ``j``."""
    for a, b in zip(root[i].tolist(), root[j].tolist()):
        while root[a] != a:
            a = root[a]
        while root[b] != b:
            b = root[b]
        root[max(a, b)] = min(a, b)
    while (root[root] != root).any():
        root = root[root]
    return root


def possible_links(apart: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """``a, b`` that connect all texts of different groups which meet over a shingle and whose bitmaps leave room.

    A shingle held by very many texts is spread over several tiles.  Within one, texts are sorted by size
    and each is compared with the following ones until they are too long for it.
    """
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        size, met, group, ids = (rows[c].to_numpy() for c in ("size", "met", "group", "doc_id"))
        bits = np.frombuffer(b"".join(rows["bits"]), np.uint64).reshape(len(rows), -1)
        run = rows["run"].to_numpy()
        end = np.searchsorted(run, run, side="right")
        root, i, step = np.arange(len(rows)), np.arange(len(rows)), 0
        while len(i):
            step += 1
            i = i[i + step < end[i]]
            i = i[100 * size[i] >= percent * size[i + step]]
            a, b = i, i + step
            enough = np.minimum(met[a], met[b]) > percent / (100 + percent) * (size[a] + size[b]) - percent / 100 * size[b] - 1e-6
            new = enough & (group[a] != group[b]) & (root[a] != root[b])
            a, b = a[new], b[new]
            room = can_be_similar(size[a], bits[a], size[b], bits[b], percent)
            if room.any():
                root = join_roots(root, a[room], b[room])
        moved = root != np.arange(len(rows))
        return pd.DataFrame({"a": ids[root[moved]], "b": ids[moved]}).drop_duplicates()

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) < ROWS_AT_ONCE:
                continue
            rows = number_runs(pd.concat(held, ignore_index=True))
            last = rows["run"].searchsorted(rows["run"].iloc[-1])
            held = [rows.iloc[last:].drop(columns="run")]
            if last:
                yield compare(rows.iloc[:last])
        if held:
            yield compare(number_runs(pd.concat(held, ignore_index=True)))

    def number_runs(rows: pd.DataFrame) -> pd.DataFrame:
        tile = rows[["shingle", "p", "q"]].to_numpy()
        return rows.assign(run=np.cumsum((tile != np.roll(tile, 1, axis=0)).any(axis=1)))

    blocks = F.ceil(F.col("n") / TILE_TEXTS)
    own = F.pmod(F.xxhash64("doc_id"), blocks)
    tiles = F.transform(F.sequence(F.lit(0).cast("long"), blocks - 1),
                        lambda other: F.struct(F.least(own, other).alias("p"), F.greatest(own, other).alias("q")))
    return (apart.join(texts.select("doc_id", "bits"), "doc_id")
            .select("shingle", "doc_id", "size", "met", "group", "bits", F.explode(tiles).alias("tile"))
            .select("shingle", "tile.p", "tile.q", "size", "met", "group", "doc_id", "bits")
            .repartition("shingle", "p", "q").sortWithinPartitions("shingle", "p", "q", "size")
            .mapInPandas(walk, "a long, b long"))


def linked_in_tiles(docs: DataFrame, members: DataFrame, width: int, percent: int) -> DataFrame:
    """``a, b`` that connect all similar texts of different groups within each cluster.

    ``members`` holds ``doc_id, size, group, cluster``.  A cluster's texts are cut into bands of size, and those into blocks of
    bounded size; a tile takes two blocks of one band or of neighbouring ones, or the only block there is.
    """
    band = F.floor(F.log("size") / F.log(F.lit(100 / percent)) + 1e-9) if percent < 100 else F.col("size")
    members = members.withColumn("band", band.cast("long"))
    order = Window.partitionBy("cluster").orderBy("band")

    def beside(blocks: Column, other: Column, step: int) -> Column:
        return F.when(other == F.col("band") + step, blocks).otherwise(0)

    bands = (members.groupBy("cluster", "band").agg(F.ceil(F.sum("size") / TILE_SHINGLES).alias("blocks"))
             .select("cluster", "band", "blocks",
                     beside(F.lag("blocks").over(order), F.lag("band").over(order), -1).alias("before"),
                     beside(F.lead("blocks").over(order), F.lead("band").over(order), 1).alias("after")))
    own = F.struct("band", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).alias("block"))

    def others(count: str, step: int) -> Column:
        """The blocks of a band, as tiles with the text's own."""
        every = F.filter(F.sequence(F.lit(0).cast("long"), F.col(count)), lambda k: k < F.col(count))
        def tile(k: Column) -> Column:
            other = F.struct((F.col("band") + step).alias("band"), k.alias("block"))
            return F.struct(F.least("own", other).alias("p"), F.greatest("own", other).alias("q"))
        return F.transform(every, tile)

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        if rows["group"].nunique() < 2:
            return pd.DataFrame({"a": [], "b": []})
        ids, (_, group) = rows["doc_id"].to_numpy(), np.unique(rows["group"], return_inverse=True)
        sets = list(shingle_sets(rows["text"].tolist(), width))
        size = np.array([len(s) for s in sets])
        # Eight bits or more per shingle of the largest text, within a bound for the whole tile.
        n_bits = max(64, min(8 << int(size.max()).bit_length(), 1 << 29 - len(sets).bit_length()))
        bits = np.empty((len(sets), n_bits // 64), dtype=np.uint64)
        for row, s in zip(bits, sets):
            row[:] = bitmap(s, n_bits)
        a, b = [], []
        for i in range(len(sets) - 1):
            rest = np.flatnonzero(group[i + 1:] != group[i]) + i + 1
            rest = rest[100 * np.minimum(size[rest], size[i]) >= percent * np.maximum(size[rest], size[i])]
            for part in np.array_split(rest, len(rest) * n_bits // COMPARED_BITS + 1):
                for j in part[can_be_similar(size[i], bits[i], size[part], bits[part], percent)]:
                    if group[i] != group[j] and are_similar(sets[i], sets[j], percent):
                        group[group == group[j]] = group[i]
                        a.append(ids[i])
                        b.append(ids[j])
        return pd.DataFrame({"a": a, "b": b})

    tiles = F.concat(others("blocks", 0), others("before", -1), others("after", 1))
    # A tile compares all its texts, so a block needs none of its own beside one that it shares.
    tiles = F.when(F.size(tiles) > 1, F.filter(tiles, lambda t: t["p"] != t["q"])).otherwise(tiles)
    tiled = (members.join(bands, ["cluster", "band"]).withColumn("own", own)
             .select("doc_id", "group", "cluster", F.explode(tiles).alias("tile")))
    found = texts_of(docs, members.select(F.col("doc_id").alias("_id")).distinct()).withColumnRenamed("doc_id", "_id")
    return (tiled.join(found, F.col("doc_id") == F.col("_id")).select("doc_id", "group", "cluster", "tile", "text")
            .groupBy("cluster", "tile").applyInPandas(compare, "a long, b long"))


def near_duplicates(docs: DataFrame, percent: int = PERCENT, width: int = WIDTH) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``.

    Documents link when their sets of ``width``-word shingles have at least ``percent`` % in common; a component's
    id is its smallest document.  Texts without words link with nothing.  Rows repeating an id are copies;
    rows without an id keep a null component.

    Texts with equal sets are represented by one.  Each of these is first compared with one other, twice,
    which joins groups of copies in as many pairs as there are texts.  All that meet texts of other groups after that are
    compared in tiles.
    """
    keyed, remove = stored_until(shingle_keys(docs, common_shingles(docs, width), width, percent), "shingle-keys")
    sizes = stored(keyed.select("doc_id", F.col("size").alias("n_shingles")), "sizes")
    links = stored(equal_sets(keyed), "copies")
    different = keyed.join(links, F.col("doc_id") == F.col("b"), "left_anti")
    texts = stored(different.select("doc_id", "size", "bits").dropDuplicates(["doc_id"]), "texts")
    shared = stored(shared_shingles(different), "shared-shingles")
    remove()
    apart = still_apart(shared, None, percent)
    for _ in range(2):
        links = links.union(linked_to_first(docs, texts, apart, width, percent))
        groups = stored(connected_components(links), "groups")
        apart = still_apart(apart, groups, percent)
    clusters = connected_components(stored(possible_links(apart, texts, percent), "possible-links"))
    members = stored(apart.select("doc_id", "size", "group").distinct().join(clusters, F.col("doc_id") == F.col("node"))
                     .select("doc_id", "size", "group", F.col("component").alias("cluster")), "clusters")
    more = stored(linked_in_tiles(docs, members, width, percent), "links")
    if not more.isEmpty():
        groups = connected_components(links.union(more))
    return (sizes.unionByName(docs.where("doc_id is null").select("doc_id", F.lit(None).cast("long").alias("n_shingles")))
            .join(groups, F.col("doc_id") == F.col("node"), "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


def drop_near_duplicates(docs: DataFrame, percent: int = PERCENT, width: int = WIDTH) -> DataFrame:
    """``docs`` with one document of each group, the one with the smallest id, in a single row; rows without an id stay."""
    extra = near_duplicates(docs, percent, width).where("doc_id <> component_id").select(F.col("doc_id").alias("_id"))
    kept = docs.join(extra, F.col("doc_id") == F.col("_id"), "left_anti")
    # Only rows whose id repeats are shuffled with their text.
    repeated = stored(docs.where("doc_id is not null").groupBy(F.col("doc_id").alias("_id")).agg(F.count("*").alias("n"))
                      .where("n > 1").select("_id"), "repeated-ids")
    if repeated.isEmpty():
        return kept
    again = F.col("doc_id") == F.col("_id")
    return kept.join(repeated, again, "left_anti").unionByName(kept.join(repeated, again, "left_semi").dropDuplicates(["doc_id"]))
