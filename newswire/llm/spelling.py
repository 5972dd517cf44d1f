"""Group spelling variants: words one edit apart, found with k-d trees over letter counts.

One inserted, deleted or replaced letter changes the letter counts by one or two in total.  A word's counts are held as
bits ("at least one e", "at least two e", ...), so that the distance of two count vectors is the number of bits in which they differ,
and a k-d tree splits at one bit per node.  The upper levels of the trees deal the words to tasks; within a task a tree goes on
until few words are left, which are compared with all searches that can reach them.  Letters are then compared in order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newswire.llm.store import stored
from newswire.llm.text import ascii_lower

LETTERS = r"[A-Za-zÀ-ÿ]+"
# Letters are counted in this many groups, up to LEVELS each; a to z have groups of their own.
GROUPS = 42
LEVELS = 3
CELL_WORDS = 20_000
LEAF_WORDS = 48
SEARCH = "indexed boolean, word string, n long"
FOUND = "word string, n_near long, form string, form_n long"


def letter_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, run``: every maximal run of letters with A-Z lower-cased.  Null text has none."""
    runs = F.regexp_extract_all(ascii_lower(F.col("text")), F.lit(LETTERS), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("run"))


def count_bits(word: Column) -> list[Column]:
    """Whether each letter group occurs at least 1, 2, 3 times, as columns in the order of :func:`letter_bits`."""
    chars = F.length(word)
    groups = {g: [c for c in map(chr, range(256)) if group_of(np.array([ord(c)]))[0] == g] for g in range(GROUPS)}
    counts = [chars - F.length(F.translate(word, "".join(groups[g]), "")) for g in range(GROUPS)]
    return [(count >= level).cast("int") for level in range(1, LEVELS + 1) for count in counts]


def group_of(code: np.ndarray) -> np.ndarray:
    """Letter group of a code point."""
    return np.where((code >= 97) & (code < 123), code - 97, 26 + code % (GROUPS - 26))


def letters(words: np.ndarray, length: int) -> np.ndarray:
    """Code points of words of one length, a row each."""
    return np.asarray(words, dtype=f"U{length}").view(np.uint32).reshape(len(words), length)


def letter_bits(codes: np.ndarray) -> np.ndarray:
    """A row of ``LEVELS * GROUPS`` bits per row of ``codes``."""
    n = len(codes)
    flat = group_of(codes) + np.arange(n)[:, None] * GROUPS
    counts = np.bincount(flat.ravel(), minlength=n * GROUPS).reshape(n, GROUPS)
    return np.hstack([counts >= level for level in range(1, LEVELS + 1)])


def pack(bits: np.ndarray) -> np.ndarray:
    """Rows of bits as pairs of 64-bit numbers."""
    wide = np.zeros((len(bits), 128), dtype=bool)
    wide[:, :bits.shape[1]] = bits
    return np.packbits(wide, axis=1).view(np.uint64)


def search(tree: np.ndarray, asked: np.ndarray, drops: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows of ``tree`` and ``asked`` whose bits differ by at most one gained and ``drops`` lost.

    At each node the searches on the other side of the split follow only if they have such a change left, which
    prunes all boxes out of reach.
    """
    tree_codes, asked_codes = pack(tree), pack(asked)
    todo = [(np.arange(len(tree)), np.arange(len(asked)), np.ones(len(asked), np.int8), np.full(len(asked), drops, np.int8))]
    while todo:
        rows, who, gain, drop = todo.pop()
        if not len(who):
            continue
        share = tree[rows].mean(axis=0) if len(rows) > LEAF_WORDS else np.zeros(1)
        split = int(np.abs(share - 0.5).argmin())
        if not 0 < share[split] < 1:
            for at in range(0, len(who), 4096):
                some = who[at:at + 4096]
                apart = np.bitwise_count(asked_codes[some, None, 0] ^ tree_codes[None, rows, 0])
                apart += np.bitwise_count(asked_codes[some, None, 1] ^ tree_codes[None, rows, 1])
                a, b = np.nonzero(apart <= 1 + drops)
                yield rows[b], some[a]
            continue
        here, there = tree[rows, split], asked[who, split]
        stay = there | (gain > 0)
        todo.append((rows[here], who[stay], (gain - ~there)[stay], drop[stay]))
        stay = ~there | (drop > 0)
        todo.append((rows[~here], who[stay], gain[stay], (drop - there)[stay]))


def one_letter_more(long: np.ndarray, short: np.ndarray) -> np.ndarray:
    """Whether each row of ``long`` is that of ``short`` with one letter inserted."""
    same_start = np.logical_and.accumulate(long[:, :-1] == short, axis=1).sum(axis=1)
    same_end = np.logical_and.accumulate((long[:, 1:] == short)[:, ::-1], axis=1).sum(axis=1)
    return same_start + same_end >= short.shape[1]


def near_words(cell: pd.DataFrame) -> pd.DataFrame:
    """Near words within one cell: of its own words, and of words that search it from elsewhere, of equal length or a letter shorter."""
    tree_words = cell["word"][cell["indexed"]].to_numpy(dtype=object)
    if not len(tree_words):
        return pd.DataFrame()
    tree_n = cell["n"][cell["indexed"]].to_numpy()
    length = len(tree_words[0])
    tree = letters(tree_words, length)
    tree_bits = letter_bits(tree)
    searching = cell[~cell["indexed"]]
    sizes = searching["word"].str.len()
    found = []
    for drops, size in ((1, length), (0, length - 1)):
        words = searching["word"][sizes == size].to_numpy(dtype=object)
        if not len(words):
            continue
        n = searching["n"][sizes == size].to_numpy()
        asked = letters(words, size)
        for i, j in search(tree_bits, letter_bits(asked), drops):
            near = (tree[i] != asked[j]).sum(axis=1) == 1 if drops else one_letter_more(tree[i], asked[j])
            if not near.any():
                continue
            i, j = i[near], j[near]
            found.append((words[j], tree_words[i], tree_n[i]))
            if not drops:
                found.append((tree_words[i], words[j], n[j]))
    if not found:
        return pd.DataFrame()
    pairs = pd.DataFrame({k: np.concatenate(v) for k, v in zip(("word", "form", "form_n"), zip(*found))}).astype({"word": object, "form": object})
    pairs = pairs.sort_values(["word", "form_n", "form"], ascending=[True, False, True], ignore_index=True)
    best = pairs.drop_duplicates("word")
    return best.assign(n_near=pairs.groupby("word", sort=False).size().to_numpy())[["word", "n_near", "form", "form_n"]]


def upper_splits(words: DataFrame) -> dict[int, list[int]]:
    """Per word length, the bits that split its words into cells of about ``CELL_WORDS``, each shared by nearly half of them.

    The driver gets one row of counts for each word length.
    """
    shares = words.groupBy(F.length("word").alias("length")).agg(F.count("*").alias("n"), *(
        F.avg(bit).alias(f"b{k}") for k, bit in enumerate(count_bits(F.col("word")))))
    splits = {}
    for row in shares.collect():
        even = sorted(range(LEVELS * GROUPS), key=lambda k: abs(row[f"b{k}"] - 0.5))
        depth = max(0, int(np.ceil(np.log2(row["n"] / CELL_WORDS))))
        splits[row["length"]] = [k for k in even if 0.02 < row[f"b{k}"] < 0.98][:depth]
    return splits


def _cells(splits: dict[int, list[int]]):
    """A function that sends each word to its cell, and its searches to all cells that a near word may be in."""
    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["word"] = batch["word"].astype(object)
            out = []
            for length, part in batch.groupby(batch["word"].str.len()):
                bits = letter_bits(letters(part["word"].to_numpy(dtype=object), length))
                for target, drops in ((length, 1), (length + 1, 0)):
                    if target not in splits:
                        continue
                    own = bits[:, splits[target]]
                    worth = 1 << np.arange(own.shape[1], dtype=np.int64)
                    cell = own @ worth
                    reached = [(np.arange(len(part)), cell)]
                    gains = [(np.flatnonzero(~own[:, k]), w) for k, w in enumerate(worth)]
                    losses = [(np.flatnonzero(own[:, k]), w) for k, w in enumerate(worth)] if drops else []
                    reached += [(rows, cell[rows] + w) for rows, w in gains] + [(rows, cell[rows] - w) for rows, w in losses]
                    for up, w in gains:
                        for down, v in losses:
                            rows = np.intersect1d(up, down, assume_unique=True)
                            reached.append((rows, cell[rows] + w - v))
                    if drops:
                        out.append(part.assign(length=target, cell=cell, indexed=True))
                    out += [part.iloc[rows].assign(length=target, cell=to, indexed=False) for rows, to in reached]
            if out:
                yield pd.concat(out, ignore_index=True)[["length", "cell", "indexed", "word", "n"]]
    return send


def spelling_variants(occurrences: DataFrame, min_chars: int = 5, min_count: int = 3, ratio: int = 2) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every word of at least ``min_chars`` letters and ``min_count`` occurrences.

    ``occurrences`` has a row per occurrence with its ``word``, all of them in letters up to U+00FF.  Words are near if one
    letter inserted, deleted or replaced turns one into the other.  A word's form is its most frequent near word (ties: the
    smallest), if that is ``ratio`` times as frequent; its root is where following forms ends.  Null words are left out.
    """
    words = stored(occurrences.groupBy("word").agg(F.count("*").alias("n"))
                   .where((F.length("word") >= min_chars) & (F.col("n") >= min_count)), "words")
    sent = words.mapInPandas(_cells(upper_splits(words)), f"length int, cell long, {SEARCH}")
    near = sent.groupBy("length", "cell").applyInPandas(near_words, FOUND)
    best = F.struct((-F.col("form_n")).alias("rank"), "form")
    near = near.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(best).alias("best"))
    joined = (words.join(near, "word", "left").withColumn("frequent", -F.col("best.rank") >= ratio * F.col("n"))
              .select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                      F.when(F.col("frequent"), F.col("best.form")).alias("form"),
                      F.when(F.col("frequent"), -F.col("best.rank")).alias("form_n")))
    joined = stored(joined, "forms")
    roots = follow(joined.where("form is not null").select("word", F.col("form").alias("root")))
    return (joined.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))


def follow(steps: DataFrame) -> DataFrame:
    """``word, root``: where ``steps`` end that lead from each word.  The way covered doubles in each turn."""
    while True:
        steps = stored(steps, "steps")
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = steps.join(onward, "root")
        if moved.isEmpty():
            return steps
        steps = steps.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
