"""Rule-based quality filter as a short-circuit cascade.

Rules run in the order of rejections per second, both measured on a sample, so that most
bad documents fail a cheap rule before a costly one is tried.  The order changes the cost, never the verdict.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newswire.llm.text import count_chars, drop_chars, lines, strip, words, WHITESPACE

SYMBOLS = "#*$%&|<>"


def word_chars(text: Column) -> Column:
    """Code points other than white space."""
    return F.char_length(drop_chars(F.coalesce(text, F.lit("")), WHITESPACE)).cast("long")


def symbol_count(text: Column) -> Column:
    return count_chars(F.coalesce(text, F.lit("")), SYMBOLS)


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    full = F.filter(lines(text), lambda line: strip(line) != "")
    return _let(full, lambda found: F.size(found) - F.size(F.array_distinct(found))).cast("long")


def repeated_words(text: Column) -> Column:
    """Words inside three-word windows that occur twice or more in the text, the first occurrence included."""
    return _let(words(text), _repeated_words_in).cast("long")


def _repeated_words_in(word: Column) -> Column:
    """Sorts one 64-bit number per window: its hash in the high bits, its position in the lowest.

    Equal windows become neighbours.  The position takes as many bits as the text's
    length needs, so at least 44 bits of hash are left up to a million words.
    """
    n_bits = F.length(F.bin(F.size(word)))
    return _let(n_bits, lambda bits: _let(_mask(bits), lambda mask: _let(
        F.sort_array(F.slice(F.transform(word, lambda w, i: F.xxhash64(w, F.get(word, i + 1), F.get(word, i + 2))
                                         .bitwiseAND(mask).bitwiseOR(i.cast("long"))),
                             1, F.greatest(F.size(word) - 2, F.lit(0)))),
        lambda keys: _covered(keys, bits, mask))))


def _mask(bits: Column) -> Column:
    return F.call_function("shiftleft", F.lit(-1).cast("long"), bits)


def _covered(keys: Column, bits: Column, mask: Column) -> Column:
    """Positions inside windows whose hash occurs again, windows being three positions long."""
    def twin(key: Column, other: Column) -> Column:
        return F.call_function("shiftrightunsigned", key.bitwiseXOR(F.get(keys, other)), bits) == 0

    starts = F.sort_array(F.transform(
        F.filter(keys, lambda key, n: F.coalesce(twin(key, n - 1), F.lit(False)) | twin(key, n + 1)),
        lambda key: key.bitwiseAND(F.bitwise_not(mask))))
    length = _let(starts, lambda at: F.aggregate(
        F.transform(at, lambda p, n: F.least(F.lit(3), F.coalesce(F.get(at, n + 1) - p, F.lit(3)))),
        F.lit(0).cast("long"), lambda total, x: total + x))
    return F.when(F.array_contains(F.transform(keys, lambda key, n: twin(key, n - 1)), True), length).otherwise(0)


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, also where ``body`` uses it inside a lambda."""
    return F.get(F.transform(F.array(value), body), 0)


COUNTS = {"n_words": lambda text: F.size(words(text)).cast("long"), "word_chars": word_chars,
          "n_symbols": symbol_count, "n_dup_lines": repeated_lines, "n_repeat_words": repeated_words}

# A document fails a rule where its condition holds; the thresholds leave ordinary prose alone.
RULES = {
    "few_words": "n_words < 50",
    "symbols": "n_symbols > 0.3 * n_words",
    "word_length": "word_chars < 2 * n_words or word_chars > 20 * n_words",
    "repeated_lines": "n_dup_lines > 0.5 * (n_lines - n_dup_lines) + 5",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
}
BASE_RULES = ("few_words", "repeated_words")


def with_counts(docs: DataFrame) -> DataFrame:
    """``docs`` plus the columns that the rules read; Spark computes only those that are used."""
    text = F.col("text")
    return docs.withColumns({name: count(text) for name, count in COUNTS.items()}
                            | {"n_lines": F.size(lines(text)).cast("long")})


def order_rules(docs: DataFrame, rules: dict[str, str], sample_rows: int = 500, seed: int = 5) -> list[str]:
    """Rule names by rejections per second, both measured on at most ``sample_rows`` documents."""
    sample = docs.select("text").sample(0.05, seed=seed).limit(sample_rows).persist()
    try:
        n = sample.count()
        gain = {}
        for name, fails in rules.items():
            began = time.perf_counter()
            rejected = with_counts(sample).where(fails).count()
            gain[name] = (rejected + 0.5) / (n + 1) / (time.perf_counter() - began)
    finally:
        sample.unpersist()
    return sorted(rules, key=lambda name: -gain[name])


def keep_good_documents(docs: DataFrame, rules: dict[str, str] | None = None) -> DataFrame:
    """The rows of ``docs`` that pass every rule.

    The rules become one condition that stops at the first failure, so a costly count
    is taken only for documents that passed all rules before it.  Null text has no words and fails.
    """
    rules = rules or RULES
    kept = with_counts(docs.withColumn("_row", F.struct(*docs.columns)))
    passes = " and ".join(f"not ({rules[name]})" for name in order_rules(docs, rules))
    return kept.where(passes).select("_row.*")


def quality_report(docs: DataFrame) -> DataFrame:
    """``doc_id`` with the counts behind the rules, ``base_failed`` and the cascade's verdict ``kept``.

    ``base_failed`` holds for fewer than 50 words or more than half of them in repeated
    windows; the cascade tries its other rules on the rest only.  Null and empty text have no words and fail.
    """
    rest = {name: fails for name, fails in RULES.items() if name not in BASE_RULES}
    cascade = "case when base_failed then false " + " ".join(
        f"when {rest[name]} then false" for name in order_rules(docs, rest)) + " else true end"
    return (with_counts(docs.select("doc_id", "text"))
            .withColumn("base_failed", F.expr(" or ".join(f"({RULES[name]})" for name in BASE_RULES)))
            .withColumn("kept", F.expr(cascade))
            .select("doc_id", *COUNTS, "base_failed", "kept"))
