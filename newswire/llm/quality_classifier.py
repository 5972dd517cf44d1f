"""Quality classifier: document evidence combined with priors learned for its site and section.

A logistic model over style measures judges each document alone.  Sites and the
sections below them get a posterior quality rate by hierarchical empirical Bayes: a site's
rate shrinks toward the corpus, a section's toward its site, the more so the fewer
documents it has and the less such rates vary.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newswire.llm.store import stored

STYLE = ["log_words", "word_length", "symbols", "pipes", "exclamations", "upper", "digits", "stops",
         "same_as_before", "distinct_words", "repeated_lines"]
MAX_LABELLED = 50_000
DISTINCT_SPAN = 200


def style(text: str | None) -> list[float]:
    """Shares that set prose apart from tables, shouting, symbol noise and repetition; zeros for no words."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.split()
    if not words:
        return [0.0] * len(STYLE)
    n, size = len(words), sum(map(len, words))

    def count(chars: bytes) -> int:
        return len(raw) - len(raw.translate(None, chars))

    lines = [line for line in raw.split(b"\n") if line.strip()]
    spans = [words[k:k + DISTINCT_SPAN] for k in range(0, n, DISTINCT_SPAN)]
    return [np.log(n), min(size / n, 30) / 10, min(count(b"#*$%&<>") / n, 3), min(count(b"|") / n, 1),
            min(count(b"!") / n, 2), count(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ") / size, count(b"0123456789") / size,
            min(count(b".,;:") / n, 1), sum(map(bytes.__eq__, words, words[1:])) / n,
            sum(len(set(s)) for s in spans) / n, 1 - len(set(lines)) / len(lines)]


def fit_evidence(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, steps: int = 30) -> np.ndarray:
    """Weights of a ridge-penalised logistic model (Newton steps), the last one the constant."""
    x = np.hstack([x, np.ones((len(x), 1))])
    w = np.zeros(x.shape[1])
    ridge = penalty * np.eye(len(w))
    ridge[-1, -1] = 1e-6
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + ridge, x.T @ (y - p) - ridge @ w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def site_rates(scored: DataFrame) -> DataFrame:
    """Shrunken quality rates ``site, section, rate`` and the corpus rate ``base`` on every row.

    ``scored`` has ``site, section, p``.  The weight of a parent's rate is a number of
    pseudo-documents, ``m (1 - m) / v - 1``, from mean ``m`` and variance ``v`` of the children's rates.
    """
    sections = scored.groupBy("site", "section").agg(F.count("p").alias("n"), F.sum("p").alias("good"))
    sites = sections.groupBy("site").agg(F.sum("n").alias("site_n"), F.sum("good").alias("site_good"))
    strength = lambda n, good: F.greatest(F.lit(1.0), F.coalesce(F.try_divide(
        F.avg(F.try_divide(good, n)) * (1 - F.avg(F.try_divide(good, n))), F.var_pop(F.try_divide(good, n))),
        F.lit(1e6)) - 1)
    top = sites.agg((F.sum("site_good") / F.sum("site_n")).alias("base"),
                    strength(F.col("site_n"), F.col("site_good")).alias("site_k"))
    low = sections.agg(strength(F.col("n"), F.col("good")).alias("section_k"))
    shrunk = (sites.join(F.broadcast(top)).join(F.broadcast(low))  # one row each
              .withColumn("site_rate", F.expr("(site_good + site_k * base) / (site_n + site_k)"))
              .withColumnRenamed("site", "_site"))
    return (sections.join(shrunk, F.col("site").eqNullSafe(F.col("_site")))
            .select("site", "section", "base",
                    F.expr("(good + section_k * site_rate) / (n + section_k)").alias("rate")))


def score_documents(docs: DataFrame, labels: DataFrame, site: str = "source", section: str = "lang",
                    max_labelled: int = MAX_LABELLED, threshold: float = 0.5) -> DataFrame:
    """``doc_id, evidence, site_rate, quality, kept`` for every row of ``docs``.

    The document model learns from at most ``max_labelled`` rows of ``labels`` (``doc_id, quality`` 0 or 1),
    those whose ids hash lowest; rates cover all documents.  ``quality`` is the probability after the site's prior
    replaced the corpus's.  Null and empty texts carry no words and are judged like any other; null sites and
    sections are groups of their own.  With labels of one class or none, every document is kept.
    """
    @F.pandas_udf("array<double>")
    def measure(texts: pd.Series) -> pd.Series:
        return pd.Series([style(t) for t in texts])

    measured = stored(docs.select("doc_id", F.col(site).alias("site"), F.col(section).alias("section"),
                                  measure(F.col("text")).alias("style")), "style")
    known = labels.where("quality in (0, 1)").select("doc_id", "quality").orderBy(F.xxhash64("doc_id")).limit(max_labelled)
    sample = measured.join(known, "doc_id").select("style", "quality").toPandas()
    if sample["quality"].nunique() < 2:
        w = np.append(np.zeros(len(STYLE)), 30.0)
    else:
        w = fit_evidence(np.array(sample["style"].tolist()), sample["quality"].to_numpy(float))
    evidence = F.lit(float(w[-1]))
    for k, weight in enumerate(w[:-1]):
        evidence = evidence + F.get("style", F.lit(k)) * float(weight)
    scored = measured.select("doc_id", "site", "section", evidence.alias("evidence")).withColumn(
        "p", F.expr("1 / (1 + exp(-evidence))"))
    rates = site_rates(scored).withColumnsRenamed({"site": "_site", "section": "_section"})
    logit = lambda p: F.log(F.greatest(p, F.lit(1e-6)) / F.greatest(1 - p, F.lit(1e-6)))
    return (scored.join(rates, F.col("site").eqNullSafe(F.col("_site")) & F.col("section").eqNullSafe(F.col("_section")))
            .withColumn("quality", 1 / (1 + F.exp(-(F.col("evidence") + logit(F.col("rate")) - logit(F.col("base"))))))
            .select("doc_id", "evidence", F.col("rate").alias("site_rate"), "quality",
                    (F.col("quality") >= threshold).alias("kept")))


def keep_quality(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """``docs`` without the documents that the classifier rejects; rows without an id stay."""
    rejected = score_documents(docs, labels, **options).where(~F.col("kept")).select(F.col("doc_id").alias("_id"))
    return docs.join(rejected, F.col("doc_id") == F.col("_id"), "left_anti")
