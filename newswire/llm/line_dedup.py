"""Remove lines that many documents share, keeping each in one document.

Line keys are range-partitioned by hash and document with a secondary sort by
position, so that a window streams over them and marks the first occurrence in
each document; a line shared by a large part of the corpus spans many ranges.
What leaves the operator is a bitmap of dropped lines per document, not text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newswire.llm.store import stored
from newswire.llm.text import ascii_lower, lines, strip

KEY = ["key_a", "key_b"]


def line_occurrences(docs: DataFrame, min_chars: int) -> DataFrame:
    """One row per line whose key has at least ``min_chars`` code points.

    A key is the line stripped of white space with A-Z lower-cased, held as 96
    bits of hash.  ``first_in_doc`` marks a key's first line in its document.
    """
    found = (docs.where(F.col("doc_id").isNotNull())
             .select("doc_id", F.posexplode(lines(F.col("text"))).alias("position", "line"))
             .where(F.char_length("line") >= min_chars)
             .select("doc_id", "position", ascii_lower(strip(F.col("line"))).alias("key"))
             .where(F.char_length("key") >= min_chars)
             .select(F.xxhash64("key").alias("key_a"), F.hash("key").alias("key_b"), "doc_id", "position"))
    in_doc = Window.partitionBy(*KEY, "doc_id").orderBy("position")
    return (found.repartitionByRange(*KEY, "doc_id")
            .withColumn("first_in_doc", (F.row_number().over(in_doc) == 1).cast("int")))


def shared_line_bitmaps(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Per document that loses lines: ``doc_id, n_dropped, dropped``.

    ``dropped`` is an array of 64-bit words; bit ``p % 64`` of word ``p / 64`` is set
    when line ``p`` goes, and words after the last dropped line are left out.  A line found in ``min_docs``
    documents goes from all but the largest ``doc_id`` holding it.  Documents
    without an id or text lose nothing.  Rows that repeat an id are taken as copies.
    """
    found = stored(line_occurrences(docs, min_chars), "line-keys")
    shared = (found.groupBy(*KEY)
              .agg(F.sum("first_in_doc").alias("n_docs"), F.max("doc_id").alias("keeper"))
              .where(F.col("n_docs") >= min_docs).drop("n_docs"))
    bits = (found.join(shared, KEY).where(F.col("doc_id") < F.col("keeper"))
            .groupBy("doc_id", F.expr("position div 64").alias("word"))
            .agg(F.expr("bit_or(shiftleft(1L, position % 64))").alias("bits")))
    return (bits.groupBy("doc_id")
            .agg(F.sum(F.bit_count("bits")).alias("n_dropped"), F.max("word").alias("last"),
                 F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("by_word"))
            .select("doc_id", "n_dropped",
                    F.expr("transform(sequence(0L, last), w -> coalesce(by_word[w], 0L))").alias("dropped")))


def drop_shared_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """``docs`` with the shared lines taken out of ``text``, and ``n_lines`` (before) and ``n_dropped``.

    Null text counts as one empty line and becomes empty text.  Other columns stay.
    """
    flags = shared_line_bitmaps(docs, min_chars, min_docs).select(
        F.col("doc_id").alias("_id"), F.col("n_dropped").alias("_n"), F.col("dropped").alias("_bits"))
    kept = F.filter(lines(F.col("text")), lambda line, p: F.coalesce(_bit_clear(p), F.lit(True)))
    text = F.coalesce(F.col("text"), F.lit(""))
    n_lines = F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n"), F.lit(""))) + 1
    return (docs.drop("n_lines", "n_dropped").join(flags, F.col("doc_id") == F.col("_id"), "left")
            .withColumns({"n_lines": n_lines.cast("long"), "n_dropped": F.coalesce("_n", F.lit(0)).cast("long"),
                          "text": F.when(F.col("_n").isNull(), text).otherwise(F.array_join(kept, "\n"))})
            .drop("_id", "_n", "_bits"))


def _bit_clear(position):
    """Whether the bitmap column ``_bits`` leaves line ``position`` in; null past its end."""
    word = F.get(F.col("_bits"), F.floor(position / 64).cast("int"))
    return F.getbit(word, F.pmod(position, F.lit(64))) == 0
