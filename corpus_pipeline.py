"""Prepares a text corpus for training: filter by quality, remove repetition, mix sources, encode.

Every stage takes ``(spark, docs, root)`` and returns a DataFrame.  ``root`` is the folder with the tables
``documents`` and ``labels``.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newswire.llm import bpe, line_dedup, mixing, ngram_join, quality_classifier
from newswire.llm.queries import RANK_FILE, read
from newswire.llm.store import stored
from newswire.llm.text import strip

# Whole texts that a Python worker gets at once.  Spark's default of 10,000 would hold tens of megabytes several times over.
TEXTS_PER_BATCH = 1_000
BATCH_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"


def limit_batches(spark: SparkSession) -> None:
    """Let the session hand at most ``TEXTS_PER_BATCH`` rows to Python at once; a smaller limit stays."""
    if not 0 < int(spark.conf.get(BATCH_CONF)) <= TEXTS_PER_BATCH:
        spark.conf.set(BATCH_CONF, TEXTS_PER_BATCH)


def keep_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    limit_batches(spark)
    return quality_classifier.keep_quality(docs, read(spark, root, "labels")).select(*docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the lines that many of them share; those left without a word go."""
    kept = line_dedup.drop_shared_lines(docs)
    changed = F.col("n_dropped") > 0
    return (kept.where(~changed | (strip(F.col("text")) != ""))
            .withColumn("n_chars", F.when(changed, F.char_length("text")).otherwise(F.col("n_chars"))
                        .cast(docs.schema["n_chars"].dataType))
            .select(*docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    limit_batches(spark)
    return ngram_join.drop_near_duplicates(docs).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.repeat_by_mix(docs, mixing.mix_sources(docs, read(spark, root, "labels")))


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as packed token ids (little-endian unsigned 32-bit integers)."""
    limit_batches(spark)
    tokens = bpe.tokenize(docs, f"{os.environ['TOKENIZER_DIR']}/{RANK_FILE}")
    return tokens.select("doc_id", "source", "lang", "n_tokens", "token_ids")


STAGES = [
    ("quality classifier", keep_quality),
    ("line dedup", drop_shared_lines),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply every stage to ``documents``, storing what each one returns for the next."""
    docs = read(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
