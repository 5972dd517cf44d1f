"""Byte-level BPE: text to token ids and back, with a local rank file."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Split pattern of the byte-level rank files: contractions, words, numbers, other signs, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

CHUNK_CHARS = 100_000
# A match never spans a visible character followed by a blank, so a text can be cut there.
SAFE_CUT = re.compile(r"(?<=\S)[ \n]")


def encoding(ranks: bytes, pattern: str = PATTERN) -> tiktoken.Encoding:
    """The encoding for the content of a rank file (base64 token and rank per line)."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("local", pat_str=pattern, special_tokens={},
                             mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})


def chunks(text: str, size: int = CHUNK_CHARS) -> Iterator[str]:
    """``text`` in pieces of about ``size`` characters that encode as the whole would."""
    start = 0
    while len(text) - start > size and (cut := SAFE_CUT.search(text, start + size)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def encode_text(codec: tiktoken.Encoding, text: str | None) -> bytes:
    """Token ids as little-endian unsigned 32-bit integers; null text has none."""
    return b"".join(np.array(codec.encode_ordinary(piece), dtype="<u4").tobytes()
                    for piece in chunks(text or ""))


def decode_ids(codec: tiktoken.Encoding, ids: bytes | None) -> bytes:
    """The raw bytes behind packed ids, which need not be valid UTF-8 for a part of a text."""
    return codec.decode_bytes(memoryview(ids or b"").cast("I").tolist())


def encode(text: Column, rank_file: str) -> Column:
    """Packed token ids of ``text``.  The rank file is read once here and sent with the tasks (under 1 MB)."""
    ranks = _read(rank_file)

    @F.pandas_udf("binary")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = encoding(ranks)
        for texts in batches:
            yield pd.Series([encode_text(codec, t) for t in texts], dtype=object)

    return run(text)


def decode(ids: Column, rank_file: str) -> Column:
    """Bytes of the text that packed ids stand for."""
    ranks = _read(rank_file)

    @F.pandas_udf("binary")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = encoding(ranks)
        for packed in batches:
            yield pd.Series([decode_ids(codec, p) for p in packed], dtype=object)

    return run(ids)


# Rows that a task hands on at once; texts, ids and bytes of more would pile up on both sides.
ROWS_AT_ONCE = 256


def round_trip(docs: DataFrame, rank_file: str) -> DataFrame:
    """``doc_id, token_ids, decoded`` for every row of ``docs``: packed ids, and the bytes decoded from them again.

    Both ways are gone in one pass, so a task holds one rank table and a few rows.  Null text has neither ids nor bytes; rows that
    repeat are coded each.
    """
    ranks = _read(rank_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = encoding(ranks)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                ids = [encode_text(codec, text.as_py()) for text in part.column("text")]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(ids, pa.binary()), pa.array([decode_ids(codec, i) for i in ids], pa.binary())],
                    names=["doc_id", "token_ids", "decoded"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, token_ids binary, decoded binary")


def tokenize(docs: DataFrame, rank_file: str) -> DataFrame:
    """``docs`` plus ``token_ids`` (packed, see :func:`encode_text`) and ``n_tokens``."""
    return (docs.drop("token_ids", "n_tokens").withColumn("token_ids", encode(F.col("text"), rank_file))
            .withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long")))


def _read(rank_file: str) -> bytes:
    with open(rank_file, "rb") as f:
        return f.read()
