"""Personal data: fixed formats first, then identifiers found by the company they keep.

E-mail and IP addresses, card and phone numbers of known formats are the seeds.  The words before them
are lexical patterns.  Patterns and the values they introduce form a graph; Spark scores one side from the other in
turns, and patterns that nearly always introduce personal data mark further values as such.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newswire.llm.store import stored

KINDS = ["email", "ip", "card", "phone"]

LOCAL = re.compile(r"[A-Za-z0-9._%+-]+\Z")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A match begins where its first run of digits does, so that long runs are tried once.
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# A value that may be an identifier: it has a digit and, without punctuation at its ends, six characters.
VALUE = re.compile(r"(?<![A-Za-z0-9@._+/-])[A-Za-z@._+/-]*[0-9][A-Za-z0-9@._+/-]*")
MIN_CHARS = 6


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses left to right without overlap, looked for around each ``@``."""
    free = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and (text[start - 1].isascii() and (text[start - 1].isalnum() or text[start - 1] in "._%+-")):
            start -= 1
        found = DOMAIN.match(text, at) if start < at else None
        if found:
            free = found.end()
            yield start, free
        at = text.find("@", at + 1)


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit for the others."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[::-2]))) % 10 == 0


def known_formats(text: str) -> list[tuple[int, int, int]]:
    """``(kind, start, end)`` of the seeds, by kind and start; offsets count code points."""
    spans = [(0, a, b) for a, b in emails(text)]
    spans += [(1, m.start(), m.end()) for m in IP.finditer(text) if all(len(p) <= 3 and int(p or 0) <= 255 for p in (part.lstrip("0") for part in m[0].split(".")))]
    for m in CARD.finditer(text):
        digits = re.sub(r"[^0-9]", "", m[0]) if len(m[0]) < 40 else ""
        if 16 <= len(digits) <= 19 and luhn(digits):
            spans.append((2, m.start(), m.end()))
    spans += [(3, m.start(), m.end()) for m in PHONE.finditer(text) if 8 <= sum(map(str.isdigit, m[0])) <= 15]
    return spans


def context(text: str, free: int, start: int) -> str | None:
    """The two words between ``free`` and ``start`` next to ``start``, in lower case, digits left out; null if there are fewer."""
    near = max(free, start - 80)
    words = re.sub(r"[0-9]+", "", text[near:start].lower()).split()
    if near > free and len(words) < 3:  # the first word may be cut
        words = re.sub(r"[0-9]+", "", text[free:start].lower()).split()
    return " ".join(words[-2:]) if len(words) >= 2 else None


def other_values(text: str, spans: list[tuple[int, int, int]]) -> Iterator[tuple[int, int]]:
    """Values with a digit that no span touches."""
    taken = sorted((a, b) for _, a, b in spans)
    k = 0
    for m in VALUE.finditer(text):
        start = m.end() - len(m[0].lstrip("._/-"))
        end = start + len(text[start:m.end()].rstrip("@._+/-"))
        while k < len(taken) and taken[k][1] <= start:
            k += 1
        if end - start >= MIN_CHARS and (k == len(taken) or taken[k][0] >= end):
            yield start, end


def with_contexts(text: str) -> Iterator[tuple[int | None, int, int, str | None]]:
    """``(kind, start, end, pattern)`` of seeds and other values.  A pattern reaches back to the identifier before it at most."""
    spans = known_formats(text)
    free = 0
    for a, b, kind in sorted([(a, b, k) for k, a, b in spans] + [(a, b, len(KINDS)) for a, b in other_values(text, spans)]):
        yield (kind if kind < len(KINDS) else None), a, b, context(text, min(free, a), a)
        free = max(free, b)


def mentions(docs: DataFrame) -> DataFrame:
    """Per document, ``found``: every seed (``kind`` 0 to 3) and every other value (null ``kind``) with its place, pattern and value hash."""
    @F.pandas_udf("array<struct<kind:int,start:int,end:int,pattern:string,value:string>>")
    def find(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": k, "start": a, "end": b, "pattern": pattern, "value": text[a:b].lower()}
                           for k, a, b, pattern in with_contexts(text)] for text in texts.fillna("")], dtype=object)

    return docs.select("doc_id", find("text").alias("found")).select("doc_id", F.transform("found", lambda m: F.struct(
        m["kind"].alias("kind"), m["start"].alias("start"), m["end"].alias("end"), F.xxhash64(m["pattern"]).alias("pattern"),
        m["pattern"].isNotNull().alias("has_pattern"), F.xxhash64(m["value"]).alias("value"))).alias("found"))


def trusted_patterns(graph: DataFrame, turns: int, min_values: int, min_trust: float, min_known: float) -> DataFrame:
    """``pattern, pattern_kind, trust`` for the patterns that introduce personal data.

    ``graph`` has one row per pattern, value and seed kind.  Seeds have trust 1, and a value that is no seed that of its best
    pattern.  Values without trust speak against a pattern only if they are known to be harmless: they also follow a pattern that has
    ``min_values`` values and no seed among them.  The others are unknown and leave the pattern's trust as it is, but the
    trusted values must make up ``min_known`` of all.  The trust is the average over trusted and harmless values, counting
    one harmless value more.
    """
    plain = (graph.groupBy("pattern").agg(F.count("*").alias("n"), F.max("kind").alias("kind"))
             .where((F.col("n") >= min_values) & F.col("kind").isNull()).select("pattern"))
    harmless = graph.join(plain, "pattern", "left_semi").select("value").distinct().withColumn("harmless", F.lit(1))
    graph = stored(graph.join(harmless, "value", "left"), "judged-values")
    values = graph.groupBy("value").agg(F.max(F.when(F.col("kind").isNotNull(), 1.0).otherwise(0.0)).alias("trust"))
    for turn in range(turns):
        patterns = (graph.join(values, "value").groupBy("pattern")
                    .agg((F.sum("trust") / (F.count_if((F.col("trust") > 0) | F.col("harmless").isNotNull()) + 1)).alias("trust"),
                         F.sum("trust").alias("support"), F.count("*").alias("n"), F.mode("kind", True).alias("pattern_kind"))
                    .where((F.col("support") >= min_values) & (F.col("trust") >= min_trust)
                           & (F.col("support") >= min_known * F.col("n")) & F.col("pattern_kind").isNotNull())
                    .drop("support", "n"))
        patterns = stored(patterns, "patterns")
        if turn < turns - 1:
            best = (graph.join(patterns.withColumnRenamed("trust", "by"), "pattern", "left").groupBy("value")
                    .agg(F.greatest(F.max(F.when(F.col("kind").isNotNull(), 1.0).otherwise(0.0)),
                                    F.coalesce(F.max("by"), F.lit(0.0))).alias("trust")))
            values = stored(best, "values")
    return patterns


def find_personal_data(docs: DataFrame, turns: int = 3, min_values: int = 20, min_trust: float = 0.9,
                       min_known: float = 0.5) -> DataFrame:
    """``doc_id, seeds, spans`` for every row of ``docs``: arrays of ``kind, start, end`` (index in :data:`KINDS`, code points).

    ``spans`` holds the seeds and what trusted patterns added, both sorted by kind and start.  Null and empty
    text have neither.  Patterns need ``min_values`` distinct trusted values, a trust of ``min_trust``, and trusted
    values as ``min_known`` of all that they introduce.
    """
    found = stored(mentions(docs).withColumn("row", F.monotonically_increasing_id()), "mentions")
    each = found.select("row", F.explode("found").alias("m")).select("row", "m.*")
    graph = stored(each.where("has_pattern").groupBy("pattern", "value").agg(F.max("kind").alias("kind")), "pattern-values")
    patterns = trusted_patterns(graph, turns, min_values, min_trust, min_known)
    added = (each.where("kind is null and has_pattern").join(patterns, "pattern")
             .groupBy("row").agg(F.collect_list(F.struct(F.col("pattern_kind").alias("kind"), "start", "end")).alias("added")))
    seeds = F.transform(F.filter("found", lambda m: m["kind"].isNotNull()),
                        lambda m: F.struct(m["kind"].alias("kind"), m["start"].alias("start"), m["end"].alias("end")))
    none = F.expr("cast(array() as array<struct<kind:int,start:int,end:int>>)")
    return (found.join(added, "row", "left").select("doc_id", F.sort_array(seeds).alias("seeds"), "added")
            .select("doc_id", "seeds", F.sort_array(F.concat("seeds", F.coalesce("added", none))).alias("spans")))


def spans_text(spans: str) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")
