"""Each corpus operator applied to a whole table, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newswire.llm import (
    bpe,
    embedding_dedup,
    html_text,
    language,
    line_dedup,
    mixing,
    ngram_join,
    personal_data,
    quality_classifier,
    quality_rules,
    sharding,
    token_alignment,
)

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# The two sides of the alignment.
BYTE_RANKS = "byte_bpe_50k.tiktoken"
PIECE_MODEL = "piece_bpe_32k.model"


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def run_line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Per document, how many of its lines go because other documents hold them, and a digest of what stays."""
    kept = line_dedup.drop_shared_lines(read(spark, root, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def run_source_mixing(spark: SparkSession, root: str) -> DataFrame:
    """How many words the training mix takes from each document."""
    return mixing.mix_sources(read(spark, root, "documents"), read(spark, root, "labels"))


def run_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Counts behind the quality rules and the verdict, per document."""
    return quality_rules.quality_report(read(spark, root, "documents"))


def run_quality_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document from its own style and its source's record."""
    return quality_classifier.score_documents(read(spark, root, "documents"), read(spark, root, "labels"))


def run_language_id(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language per document; a quarter of the documents, by a hash of the id, is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = read(spark, root, "documents").select("doc_id", "text", "lang", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    model = language.train(docs.where(~F.col("held_out")))
    return language.identify(docs.drop("lang"), model).drop("text")


def run_byte_bpe(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of every document's ids and of the text decoded from them."""
    ranks = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{RANK_FILE}"
    coded = bpe.round_trip(read(spark, root, "documents"), ranks)
    return coded.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def run_ngram_join(spark: SparkSession, root: str) -> DataFrame:
    """Group of near-duplicates of every document."""
    return ngram_join.near_duplicates(read(spark, root, "documents"))


def run_embedding_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Links and group of near-duplicates of every vector."""
    return embedding_dedup.near_duplicate_vectors(read(spark, root, "embeddings"))


def run_html_text(spark: SparkSession, root: str) -> DataFrame:
    """Article text of every web page."""
    pages = html_text.extract_main_text(read(spark, root, "pages"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def run_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: seeds counted by kind, and all spans."""
    found = personal_data.find_personal_data(read(spark, root, "documents"))
    counts = [F.expr(f"cast(size(filter(seeds, s -> s.kind = {k})) as long)").alias(f"n_{kind}")
              for k, kind in enumerate(personal_data.KINDS)]
    return found.select("doc_id", *counts, F.sha2(personal_data.spans_text("seeds"), 256).alias("base_sha256"),
                        personal_data.spans_text("spans").alias("spans"))


def run_sharding(spark: SparkSession, root: str, shards: int = 40) -> DataFrame:
    """Shard and place of every document, and its shard once there is one more."""
    text = F.coalesce("text", F.lit(""))
    docs = read(spark, root, "documents").select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
                                                 F.crc32(text.cast("binary")).alias("text_crc32"))
    return sharding.assign_shards(docs, [1.0] * shards, added=(1.0,)).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def run_token_alignment(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers align in every document, and how usual its links are in the corpus."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return token_alignment.align_tokens(read(spark, root, "documents"), f"{folder}/{BYTE_RANKS}", f"{folder}/{PIECE_MODEL}")
