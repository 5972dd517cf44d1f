"""Align the tokens of two tokenizers, and count over the corpus which of them stand for the same text.

Where tokens of both sides end at the same byte, a group ends; each pair of tokens in a group is linked.  Counting in how many
documents a pair is linked takes an external merge: tasks pack their pair-document records into sorted runs, cut into parts by the
first side's id; runs of a part are merged by a heap, some at a time, until one count of each pair is left.  As all pairs of
a first-side token follow each other there, its highest count is known when the last of them has passed.  The counts then
take the same way back to the runs, where each document adds up its own.
"""

from __future__ import annotations

import hashlib
import heapq
import re
from array import array
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newswire.llm.bpe import encoding
from newswire.llm.store import stored

PARTS = 128
RUN_RECORDS = 2_000_000
BLOCK_TOKENS = 500_000
# Runs that are merged at once.
FAN_IN = 64
DOC_BITS = 20
CHUNK_CHARS = 100_000
# No token of either side goes on past a visible character with a blank behind it.
SAFE_CUT = re.compile(r"(?<=\S) ")

RUN = "run long, part int"
ALIGNED = "n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
SPILLED = pa.schema([("run", pa.int64()), ("part", pa.int32()), ("pairs", pa.binary()), ("records", pa.binary()), ("row", pa.int32()),
                     ("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("n_links", pa.int64()),
                     ("groups_sha256", pa.string())])
SPILLED_DDL = f"{RUN}, pairs binary, records binary, row int, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"


def pack(*columns: np.ndarray) -> bytes:
    """Integer columns of one length, compressed."""
    return zstandard.compress(np.concatenate([np.asarray(c, "<i8") for c in columns]).tobytes(), 3)


def unpack(blob: bytes, columns: int) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(blob), "<i8").reshape(columns, -1)


class Tokenizers:
    """Both tokenizers, and the bytes and printed ids of their tokens."""

    def __init__(self, ranks: bytes, pieces: bytes):
        import sentencepiece

        self.a = encoding(ranks)
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.a_size, self.b_size = self.a.n_vocab, self.b.get_piece_size()
        self.a_bytes = np.array([len(self.a.decode_single_token_bytes(k)) for k in range(self.a_size)])
        names = [self.b.id_to_piece(k) for k in range(self.b_size)]
        self.b_text = [bytes([int(name[3:5], 16)]) if self.b.is_byte(k) else name.replace("▁", " ").encode()
                       for k, name in enumerate(names)]
        self.b_bytes = np.array([len(t) for t in self.b_text])
        self.printed = {end: np.array([f"{k}{end}" for k in range(max(self.a_size, self.b_size))], dtype=object) for end in ",|;"}

    def encode(self, text: str) -> tuple[list[int], list[int]]:
        """Ids of both sides for a blank and ``text``; none where the second side doesn't keep every byte."""
        text = " " + text
        a, b, start = [], [], 0
        while start < len(text):
            cut = SAFE_CUT.search(text, start + CHUNK_CHARS)
            end = cut.start() if cut else len(text)
            a += self.a.encode_ordinary(text[start:end])
            b += self.b.encode(text[start + 1:end])  # this side adds the first blank itself
            start = end
        kept = b"".join([self.b_text[k] for k in b]) == text.encode()
        return (a, b) if kept else ([], [])


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for each start, ``count`` numbers of it."""
    return np.arange(counts.sum()) + np.repeat(starts - (np.cumsum(counts) - counts), counts)


def align_block(tok: Tokenizers, docs: list[tuple[list[int], list[int]]], parts: int) -> tuple[dict[str, list], np.ndarray, np.ndarray]:
    """Counts of each document, and the linked pairs: sorted keys of part, pair and document, and how many links each has.

    The documents are handled as one text, since both sides end where a document does.
    """
    n_a, n_b = (np.array([len(d[side]) for d in docs]) for side in (0, 1))
    a, b = (np.array([k for d in docs for k in d[side]], dtype=np.int64) for side in (0, 1))
    a_end, b_end = np.cumsum(tok.a_bytes[a]), np.cumsum(tok.b_bytes[b])
    ends = np.intersect1d(a_end, b_end, assume_unique=True)
    a_group, b_group = np.searchsorted(ends, a_end), np.searchsorted(ends, b_end)
    a_in, b_in = (np.bincount(g, minlength=len(ends)) for g in (a_group, b_group))
    first = np.append(0, np.cumsum(n_a))  # first-side tokens before each document
    group_at = np.append(a_group, len(ends))[first]
    links = np.append(0, np.cumsum(a_in * b_in))

    printed = np.empty(len(a) + len(b), dtype=object)
    a_last, b_last = (np.diff(g, append=-1) != 0 for g in (a_group, b_group))
    printed[np.arange(len(a)) + (np.cumsum(b_in) - b_in)[a_group]] = np.where(a_last, tok.printed["|"][a], tok.printed[","][a])
    printed[np.arange(len(b)) + np.cumsum(a_in)[b_group]] = np.where(b_last, tok.printed[";"][b], tok.printed[","][b])
    at = np.append(0, np.cumsum(n_a + n_b))
    digests = [hashlib.sha256("".join(printed[i:j])[:-1].encode()).hexdigest() if j > i else "" for i, j in zip(at, at[1:])]

    # Equal tokens of a group are counted first, so that a long stretch without a common end stays small.
    a_key, a_times = np.unique(a_group * tok.a_size + a, return_counts=True)
    b_key, b_times = np.unique(b_group * tok.b_size + b, return_counts=True)
    group, a = np.divmod(a_key, tok.a_size)
    other, b = np.divmod(b_key, tok.b_size)
    partners = np.bincount(other, minlength=len(ends))
    i = np.repeat(np.arange(len(a)), partners[group])
    j = ranges((np.cumsum(partners) - partners)[group], partners[group])
    document = np.searchsorted(group_at, group[i], side="right") - 1
    order = (a % parts) * (tok.a_size // parts + 1) + a // parts
    keys = ((order[i] * tok.b_size + b[j]) << DOC_BITS) | document
    sort = np.argsort(keys, kind="stable")
    counts = {"n_a": n_a.tolist(), "n_b": n_b.tolist(), "n_groups": np.diff(group_at).tolist(),
              "n_links": np.diff(links[group_at]).tolist(), "groups_sha256": digests}
    return counts, *merge_equal(keys[sort], (a_times[i] * b_times[j])[sort])


def merge_equal(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted ``keys`` once each, with the sums of their values."""
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[first], np.add.reduceat(values, first) if len(first) else values


def spill(run: int, blocks: list[tuple[np.ndarray, np.ndarray]], width: int) -> pa.RecordBatch:
    """The records of a run, a row for each part: its sorted pairs with their numbers of documents, and the records themselves."""
    keys, links = (np.concatenate(c) for c in zip(*blocks))
    sort = np.argsort(keys, kind="stable")
    keys, links = keys[sort], links[sort]
    pairs = keys >> DOC_BITS
    rows = []
    cuts = np.flatnonzero(np.diff(pairs // width, prepend=-1, append=-1)) if len(keys) else []
    for i, j in zip(cuts, cuts[1:]):
        first = np.flatnonzero(np.diff(pairs[i:j], prepend=-1))
        rows.append({"run": run, "part": int(pairs[i] // width),
                     "pairs": pack(pairs[i:j][first], np.diff(first, append=j - i)), "records": pack(keys[i:j] & ((1 << DOC_BITS) - 1), links[i:j])})
    return pa.RecordBatch.from_pylist(rows, schema=SPILLED)


def align(ranks: bytes, pieces: bytes, parts: int, run_records: int):
    """A function that aligns documents, and returns a row for each and the runs with their pairs."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        tok = Tokenizers(ranks, pieces)
        width = (tok.a_size // parts + 1) * tok.b_size
        run = TaskContext.get().partitionId() << 32
        blocks, rows, records = [], 0, 0
        ids, docs, size = [], [], 0

        def flush() -> pa.RecordBatch:
            nonlocal rows, records, ids, docs, size
            counts, keys, links = align_block(tok, docs, parts)
            out = {"doc_id": ids, "run": [run] * len(ids), "row": list(range(rows, rows + len(ids))), **counts}
            blocks.append((keys + rows, links))
            rows, records = rows + len(ids), records + len(keys)
            batch = pa.RecordBatch.from_pydict({f.name: out.get(f.name, [None] * len(ids)) for f in SPILLED}, schema=SPILLED)
            ids, docs, size = [], [], 0
            return batch

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
                ids.append(doc_id.as_py())
                docs.append(tok.encode(t) if (t := text.as_py()) else ([], []))
                size += len(docs[-1][0]) + len(docs[-1][1])
                if size >= BLOCK_TOKENS or len(ids) >= 10_000:
                    yield flush()
                    if records >= run_records or rows >= 1 << (DOC_BITS - 1):
                        yield spill(run, blocks, width)
                        run, blocks, rows, records = run + 1, [], 0, 0
        if ids:
            yield flush()
        if blocks:
            yield spill(run, blocks, width)

    return work


def _stream(blob: bytes, source: int) -> Iterator[tuple[int, int, int]]:
    pairs, counts = unpack(blob, 2)
    for at in range(0, len(pairs), 8192):
        yield from zip(pairs[at:at + 8192].tolist(), [source] * 8192, counts[at:at + 8192].tolist())


def merged(blobs: pd.Series) -> Iterator[tuple[int, list[int], int]]:
    """Each pair of some sorted runs in order: the runs that hold it and its documents in all of them."""
    for pair, found in groupby(heapq.merge(*(_stream(blob, k) for k, blob in enumerate(blobs))), key=lambda entry: entry[0]):
        found = list(found)
        yield pair, [k for _, k, _ in found], sum(n for *_, n in found)


def merge_runs(group: pd.DataFrame) -> pd.DataFrame:
    """Some runs of a part as one."""
    pairs, counts = array("q"), array("q")
    for pair, _, n in merged(group["pairs"]):
        pairs.append(pair)
        counts.append(n)
    return pd.DataFrame({"run": group["above"].iloc[:1], "part": group["part"].iloc[:1], "pairs": [pack(pairs, counts)]})


def count_pairs(b_size: int):
    """A function that merges the last runs of a part and returns to each the totals of its pairs, the highest of a first-side token negated."""
    def count(group: pd.DataFrame) -> pd.DataFrame:
        totals = [array("q") for _ in range(len(group))]
        for _, of_token in groupby(merged(group["pairs"]), key=lambda entry: entry[0] // b_size):
            of_token = list(of_token)
            highest = max(n for *_, n in of_token)
            for _, holders, n in of_token:
                for k in holders:
                    totals[k].append(-n if n == highest else n)
        return pd.DataFrame({"run": group["run"], "part": group["part"], "totals": [pack(t) for t in totals]})
    return count


def hand_down(group: pd.DataFrame) -> pd.DataFrame:
    """Totals of a merged run for the runs that went into it."""
    whole = group[group["totals"].notna()].iloc[0]
    below = group[group["totals"].isna()]
    pairs, totals = unpack(whole["pairs"], 2)[0], unpack(whole["totals"], 1)[0]
    return pd.DataFrame({"run": below["run"], "part": below["part"],
                         "totals": [pack(totals[np.searchsorted(pairs, unpack(blob, 2)[0])]) for blob in below["pairs"]]})


def pair_totals(runs: DataFrame, b_size: int, fan_in: int) -> DataFrame:
    """``run, part, totals`` for ``run, part, pairs``, merging about ``fan_in`` runs at a time."""
    n = runs.select("run").distinct().count()
    levels = []
    while n > fan_in:
        n = -(-n // fan_in)
        below = runs.withColumn("above", F.pmod(F.xxhash64(F.lit(n), "run"), F.lit(n)))
        runs = stored(below.groupBy("part", "above").applyInPandas(merge_runs, f"{RUN}, pairs binary"), "merged-runs")
        levels.append((below, runs))
    totals = runs.groupBy("part").applyInPandas(count_pairs(b_size), f"{RUN}, totals binary")
    for below, above in reversed(levels):
        whole = above.join(totals, ["run", "part"]).withColumn("above", F.col("run"))
        totals = (below.withColumn("totals", F.lit(None).cast("binary")).unionByName(whole)
                  .groupBy("part", "above").applyInPandas(hand_down, f"{RUN}, totals binary"))
    return totals


def add_up(group: pd.DataFrame) -> pd.DataFrame:
    """The documents of a run with the counts of their links."""
    docs = group[group["row"].notna()].sort_values("row")
    n_best, count_sum = np.zeros(len(docs), np.int64), np.zeros(len(docs), np.int64)
    totals = group[group["totals"].notna()].set_index("part")["totals"]
    for _, part in group[group["records"].notna()].iterrows():
        total = np.repeat(unpack(totals[part["part"]], 1)[0], unpack(part["pairs"], 2)[1])
        document, links = unpack(part["records"], 2)
        np.add.at(count_sum, document, links * np.abs(total))
        np.add.at(n_best, document, links * (total < 0))
    return docs.assign(n_best=n_best, count_sum=count_sum)[["doc_id", *(c.split()[0] for c in ALIGNED.split(", "))]]


def align_tokens(docs: DataFrame, rank_file: str, piece_file: str, parts: int = PARTS, run_records: int = RUN_RECORDS,
                 fan_in: int = FAN_IN) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, the tokens of both sides, groups, links, and what the corpus says of the links.

    The first side is a byte-level BPE (``rank_file``), the second a piece model with byte fallback (``piece_file``).  A pair of ids
    counts once for every row that links it.  ``n_best`` is the number of links whose pair has the highest count among
    those of its first id, ``count_sum`` the sum of the counts over all links, and ``groups_sha256`` a digest of the groups written as
    ``a1,a2|b1;a3|b2,b3``.  Null and empty texts, and texts that the second side alters, have no tokens and an empty digest.
    """
    with open(rank_file, "rb") as ranks, open(piece_file, "rb") as pieces:  # under 2 MB together, sent with the tasks
        files = ranks.read(), pieces.read()
    spilled = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
                     .mapInArrow(align(*files, parts, run_records), SPILLED_DDL), "token-runs")
    runs = spilled.where("part is not null").select("run", "part", "pairs")
    totals = pair_totals(runs, Tokenizers(*files).b_size, fan_in)
    return (spilled.withColumn("totals", F.lit(None).cast("binary")).unionByName(totals, allowMissingColumns=True)
            .groupBy("run").applyInPandas(add_up, f"doc_id long, {ALIGNED}"))
