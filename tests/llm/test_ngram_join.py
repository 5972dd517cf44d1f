"""Near-duplicate groups against a comparison of all pairs, around the threshold and with tiles cut small."""

import random
import tracemalloc
from collections import Counter

import numpy as np
import pytest

from newswire.llm import ngram_join


def test_only_needed_texts_are_shuffled(spark):
    docs = spark.range(-10_000, 10_000).selectExpr("id AS doc_id", "concat('text ', id) AS text")
    docs = docs.union(docs.where("doc_id = 0")).union(spark.sql("SELECT CAST(NULL AS BIGINT), 'no id'"))
    ids = spark.range(-9_800, 9_800, 49).withColumnRenamed("id", "_id")
    assert 401 <= ngram_join.likely_texts(docs, ids).count() <= 410
    found = ngram_join.texts_of(docs, ids).collect()
    assert sorted(map(tuple, found)) == [(k, f"text {k}") for k in range(-9_800, 9_800, 49)]


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[k:k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()


def all_pairs(rows):
    """``{doc_id: (n_shingles, component_id)}`` by comparing every document with every other."""
    sets = {k: shingles(text) for k, text in rows}
    group = {k: k for k in sets}
    for a in sorted(sets):
        for b in sets:
            if group[a] != group[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {k: (len(sets[k]), group[k]) for k in sets}


def edited_copies(seed, families=6, copies=40):
    """Texts made up for the test: families of copies with some words changed or the end cut off, most near the threshold."""
    draw = random.Random(seed)
    texts = [None, "", " \n", "one", "one", "a b c d"]
    for _ in range(families):
        base = [f"w{draw.randrange(3000)}" for _ in range(draw.choice([6, 25, 80, 200]))]
        for _ in range(copies):
            words = list(base)
            for _ in range(draw.randrange(max(2, len(words) // 20))):
                words[draw.randrange(len(words))] = f"x{draw.randrange(10**6)}"
            texts.append(" ".join(words[:int(len(words) * draw.choice([1, 1, draw.uniform(0.7, 1)]))]))
    ids = draw.sample(range(10_000), len(texts))
    return list(zip(ids, texts))


@pytest.mark.parametrize("small_tiles", [False, True])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, small_tiles):
    if small_tiles:
        monkeypatch.setattr(ngram_join, "TILE_TEXTS", 8)
        monkeypatch.setattr(ngram_join, "TILE_SHINGLES", 600)
        # Without the comparisons that settle groups of copies, the tiles must find every link.
        monkeypatch.setattr(ngram_join, "linked_to_first",
                            lambda docs, *_: spark.createDataFrame([], "a long, b long"))
    rows = edited_copies(seed=5)
    found = ngram_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == all_pairs(rows)


def test_common_shingles_are_counted_in_little_memory():
    shingles = np.random.default_rng(5).integers(0, 2**63, 1_000_000, dtype=np.uint64)
    shingles[:60] = np.repeat(np.arange(10, dtype=np.uint64), [1, 2, 3, 4, 5, 6, 7, 8, 9, 15])
    expected = {k: n for k, n in Counter(shingles.tolist()).items() if n > 3}
    tracemalloc.start()
    found = ngram_join.found_often(shingles)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert dict(zip(found["shingle"], found["n"])) == expected
    assert peak < shingles.nbytes / 2
