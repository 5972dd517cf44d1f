"""Sharding, spelling variants and token alignment against plain versions, on small rows made up here."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from newswire.llm import bpe, queries, sharding, spelling, token_alignment

ODD_TEXTS = [None, "", " ", "plain words, plain words", "plain words, plain words", "  two  blanks\n\n\tand tabs ", "naïve café 日本語 😀 x",
             "▁ is kept by one side only", "<s> is text </s> <|endoftext|>", "ab" * 3000, "é" * 500, "long " * 45_000 + "end", "0123456789 " * 30]


def test_records_move_only_to_new_shards(spark):
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.lit("s").alias("_shard"), F.lit(9).alias("slot"))
    got = sharding.assign_shards(docs, [1, 1, 2, 4], added=(2.0,)).toPandas()
    share = got.groupby("shard").size() / len(got)
    assert np.allclose(share, np.array([1, 1, 2, 4]) / 8, atol=0.03)
    assert (got.groupby("shard")["slot"].apply(lambda s: sorted(s) == list(range(len(s))))).all()
    moved = got[got["grown_shard"] != got["shard"]]
    assert set(moved["grown_shard"]) == {4} and len(moved) / len(got) == pytest.approx(0.2, abs=0.03)
    again = sharding.assign_shards(docs, [1, 1, 2, 4, 2]).toPandas().set_index("doc_id")["shard"]
    assert (again.loc[got["doc_id"]].to_numpy() == got["grown_shard"].to_numpy()).all()
    repeated = sharding.assign_shards(spark.createDataFrame([(1, "a"), (1, "a"), (None, None)], "doc_id long, text string"), [1.0]).toPandas()
    assert sorted(repeated["slot"]) == [0, 1, 2]
    assert sharding.assign_shards(docs.limit(0), [1.0, 1.0]).count() == 0


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    long, short = sorted((a, b), key=len, reverse=True)
    return len(long) == len(short) + 1 and any(long[:k] + long[k + 1:] == short for k in range(len(long)))


def plain_variants(occurrences: list[str]) -> dict:
    n = {w: c for w, c in Counter(occurrences).items() if len(w) >= 5 and c >= 3}
    near = {w: [v for v in n if one_edit(v, w)] for w in n}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 2 * n[w] else None
    out = {}
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        out[w] = (form[w], root, n[w], len(near[w]), n.get(form[w]))
    return out


@pytest.mark.parametrize("cell_words", [20_000, 40])
def test_variants_equal_all_pairs(spark, monkeypatch, cell_words):
    monkeypatch.setattr(spelling, "CELL_WORDS", cell_words)
    rng = np.random.default_rng(5)
    words = {"".join(rng.choice(list("abeé"), rng.integers(4, 9))) for _ in range(900)} | {"z" * 300, "z" * 301, "aaaaaÿ", "aaaaa"}
    occurrences = [w for w in sorted(words) for _ in range(int(rng.zipf(1.5)) % 50 + 2)]
    rows = spark.createDataFrame([(w,) for w in [*occurrences, None]], "word string")
    got = {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in spelling.spelling_variants(rows).collect()}
    want = plain_variants(occurrences)
    assert got == want and sum(v[3] for v in want.values()) > 1000
    assert spelling.spelling_variants(rows.limit(0)).count() == 0


def test_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "It's ÀB,éx1y"), (2, None), (3, "")], "doc_id long, text string")
    assert [r["run"] for r in spelling.letter_runs(docs).collect()] == ["it", "s", "Àb", "éx", "y"]


def plain_alignment(texts: list[str | None], folder: str) -> list[tuple]:
    import sentencepiece

    with open(f"{folder}/{queries.BYTE_RANKS}", "rb") as f:
        a_side: tiktoken.Encoding = bpe.encoding(f.read())
    b_side = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/{queries.PIECE_MODEL}")

    def piece(k: int) -> bytes:
        return bytes([int(b_side.id_to_piece(k)[3:5], 16)]) if b_side.is_byte(k) else b_side.id_to_piece(k).replace("▁", " ").encode()

    aligned, held = [], Counter()
    for text in texts:
        a = a_side.encode_ordinary(f" {text}") if text else []
        b = b_side.encode(text) if text else []
        if b"".join(map(piece, b)) != (f" {text}" if text else "").encode():
            a = b = []
        ends_a = np.cumsum([len(a_side.decode_single_token_bytes(k)) for k in a]).astype(int)
        ends_b = np.cumsum([len(piece(k)) for k in b]).astype(int)
        common = sorted(set(ends_a) & set(ends_b))
        groups = [([], []) for _ in common]
        for side, (ids, ends) in enumerate(((a, ends_a), (b, ends_b))):
            for k, g in zip(ids, np.searchsorted(common, ends)):
                groups[g][side].append(k)
        links = Counter((x, y) for g in groups for x in g[0] for y in g[1])
        held.update(links.keys())
        aligned.append((a, b, groups, links))
    highest = defaultdict(int)
    for (x, _), n in held.items():
        highest[x] = max(highest[x], n)
    out = []
    for a, b, groups, links in aligned:
        printed = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        out.append((len(a), len(b), len(groups), links.total(), sum(m for (x, y), m in links.items() if held[x, y] == highest[x]),
                    sum(m * held[p] for p, m in links.items()), hashlib.sha256(printed.encode()).hexdigest() if printed else ""))
    return out


@pytest.mark.parametrize("limits", [{}, {"parts": 3, "run_records": 50, "fan_in": 2}])
def test_alignment_equals_a_plain_version(spark, monkeypatch, limits):
    if limits:
        monkeypatch.setattr(token_alignment, "BLOCK_TOKENS", 200)
    folder = os.environ["TOKENIZER_DIR"]
    texts = [*ODD_TEXTS, *(" ".join(f"word{k * j % 41} and" for j in range(30)) for k in range(40))]
    docs = spark.createDataFrame([(k, t, 0) for k, t in enumerate(texts)], "doc_id long, text string, run int").repartition(5)
    files = f"{folder}/{queries.BYTE_RANKS}", f"{folder}/{queries.PIECE_MODEL}"
    got = sorted(tuple(r) for r in token_alignment.align_tokens(docs, *files, **limits).collect())
    for k, want in enumerate(plain_alignment(texts, folder)):
        assert got[k] == (k, *want), texts[k] and texts[k][:50]
    assert token_alignment.align_tokens(docs.limit(0), *files).count() == 0
