"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 15
MAX_N = 3
SLICE_CHARS = 500_000
UNKNOWN = "und"


@dataclass
class Model:
    """Log probabilities per (bucket, language); ``BUCKETS`` rows, so its size is bounded by the languages."""

    languages: list[str]
    log_prob: np.ndarray
    log_prior: np.ndarray


def features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams (1 to ``MAX_N`` lower-cased characters) of all positions, and where each text's positions begin.

    Returns an array (positions, MAX_N) of buckets and the texts' bounds.  Two blanks
    after each text keep n-grams from running into the next.
    """
    pad = " " * (MAX_N - 1)
    lowered = [t.lower() + pad for t in texts]
    codes = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), dtype="<u4")
    hashed = np.empty((len(codes), MAX_N), dtype=np.uint16)
    rolling = np.zeros(len(codes), dtype=np.uint32)
    for n in range(MAX_N):
        rolling[:len(codes) - n] = rolling[:len(codes) - n] * np.uint32(0x01000193) + codes[n:] + np.uint32(n + 1)
        mixed = rolling * np.uint32(0x9E3779B1)
        hashed[:, n] = mixed >> np.uint32(17)
    return hashed, np.cumsum([0] + [len(t) for t in lowered])


def slices(texts: list[str]) -> Iterator[list[str]]:
    """Runs of texts holding about ``SLICE_CHARS`` characters; a longer text is a run of its own."""
    run: list[str] = []
    size = 0
    for text in texts:
        if run and size + len(text) > SLICE_CHARS:
            yield run
            run, size = [], 0
        run.append(text)
        size += len(text)
    if run:
        yield run


def train(docs: DataFrame, smoothing: float = 0.5) -> Model:
    """Learn from all rows of ``docs`` (``text, lang``) where both are given.

    Each task counts n-grams per language; Spark adds the counts up.  Empty input
    gives a model without languages, which answers ``und``.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        n_docs: dict[str, int] = {}
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                total = totals.setdefault(lang, np.zeros(BUCKETS, dtype=np.int64))
                n_docs[lang] = n_docs.get(lang, 0) + len(texts)
                for run in slices(list(texts)):
                    total += np.bincount(features(run)[0].ravel(), minlength=BUCKETS)
        for lang, total in totals.items():
            used = np.flatnonzero(total)
            yield pd.DataFrame({"lang": lang, "bucket": np.append(used, -1), "n": np.append(total[used], n_docs[lang])})

    counts = (docs.select("lang", "text").dropna().mapInPandas(count, "lang string, bucket int, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts["lang"].unique())
    table = np.full((BUCKETS, len(languages)), smoothing)
    n_docs = np.ones(len(languages))
    for k, lang in enumerate(languages):
        own = counts[counts["lang"] == lang]
        grams = own[own["bucket"] >= 0]
        table[grams["bucket"], k] += grams["n"]
        n_docs[k] = own.loc[own["bucket"] < 0, "n"].sum()
    return Model(languages, np.log(table / table.sum(axis=0)), np.log(n_docs / n_docs.sum()))


def predict(model: Model, texts: list[str]) -> tuple[list[str], np.ndarray]:
    """The most probable language of each text and its posterior probability."""
    if not model.languages or not texts:
        return [UNKNOWN] * len(texts), np.zeros(len(texts))
    names, scores = [], []
    for run in slices(texts):
        hashed, bounds = features(run)
        total = np.zeros((len(run), len(model.languages)))
        for n in range(MAX_N):
            total += np.add.reduceat(model.log_prob[hashed[:, n]], bounds[:-1], axis=0)
        total += model.log_prior
        best = total.argmax(axis=1)
        scores.append(1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1))
        names += [model.languages[k] for k in best]
    return names, np.concatenate(scores)


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` plus ``lang_pred`` and ``score``; text that is null or has no letter is ``und`` with score 0.

    Spark broadcasts the model with the function.
    """
    @F.pandas_udf("lang_pred string, score double")
    def run(texts: pd.Series) -> pd.DataFrame:
        written = np.array([t is not None and any(map(str.isalpha, t)) for t in texts], dtype=bool)
        out = pd.DataFrame({"lang_pred": UNKNOWN, "score": 0.0}, index=range(len(texts)))
        names, scores = predict(model, [t for t, ok in zip(texts, written) if ok])
        out.loc[written, "lang_pred"] = names
        out.loc[written, "score"] = scores
        return out

    return (docs.drop("lang_pred", "score").withColumn("_found", run(F.col("text")))
            .select("*", "_found.lang_pred", "_found.score").drop("_found"))
