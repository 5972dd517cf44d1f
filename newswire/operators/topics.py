"""What documents talk about: themes and organizations of the annotations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newswire.functions import day_of_prefix, list_tokens, location_country, year_of_prefix
from newswire.operators.blocks import top_k_per_group, with_region


def _token_counts(gkg: DataFrame, column: str, out: str) -> DataFrame:
    return (gkg.select(F.explode(list_tokens(column)).alias(out))
               .groupBy(out).agg(F.count(F.lit(1)).alias("mentions")))


def top_organizations(gkg: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most listed organizations over all documents (ties by name)."""
    return (_token_counts(gkg, "organizations", "organization")
            .orderBy(F.col("mentions").desc(), F.col("organization").asc()).limit(k))


def top_themes(gkg: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most listed themes over all documents, one count per listed theme."""
    return (_token_counts(gkg, "themes", "theme")
            .orderBy(F.col("mentions").desc(), F.col("theme").asc()).limit(k))


def top_organizations_by_day(gkg: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most listed organizations per document day (null day kept as a group)."""
    counts = (gkg.where(F.col("organizations").isNotNull())
                 .select(day_of_prefix("date").alias("day"),
                         F.explode(list_tokens("organizations")).alias("organization"))
                 .groupBy("day", "organization").agg(F.count(F.lit(1)).alias("mentions")))
    return top_k_per_group(counts, ["day"], [F.col("mentions").desc(), F.col("organization").asc()],
                           k).select("day", "organization", "mentions", "rank")


def top_themes_by_region_year(gkg: DataFrame, regions: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent themes per (region, year), weighted by located places.

    Every (theme, location) pair of a document counts once.  Rather than
    materialising that product, each document's locations are first reduced to
    (country, number of locations) inside the row; themes are then exploded once
    per distinct country and weighted by that number.  The counts are the same.
    """
    countries = F.filter(F.transform(F.split(F.col("locations"), ";", -1), location_country),
                         lambda c: c != F.lit(""))
    located = (gkg.where(F.col("themes").isNotNull() & F.col("locations").isNotNull())
                  .select(year_of_prefix("date").alias("year"), list_tokens("themes").alias("_themes"),
                          countries.alias("_countries"))
                  .where(F.size("_themes") > 0))
    # Count each distinct country of the row by removing it from the array:
    # comparisons only, the location records are parsed once per row.
    per_country = F.transform(
        F.array_distinct("_countries"),
        lambda c: F.struct(c.alias("country"),
                           (F.size("_countries") - F.size(F.array_remove("_countries", c))).alias("n")))
    docs = (located.select("year", "_themes", F.explode(per_country).alias("_c"))
                   .select("year", "_themes", F.col("_c.country").alias("country"),
                           F.col("_c.n").alias("_n")))
    weighted = (with_region(docs, regions)
                .select("region", "year", F.explode("_themes").alias("theme"), "_n")
                .groupBy("region", "year", "theme").agg(F.sum("_n").alias("frequency")))
    return top_k_per_group(weighted, ["region", "year"],
                           [F.col("frequency").desc(), F.col("theme").asc()], k
                           ).select("region", "year", "theme", "frequency", "rank")


# Organizations are first counted together in this many buckets, of which the fullest are counted one by one.
BUCKETS = 65_536
FULLEST = 1_000


def top_organizations_approx(gkg: DataFrame, k: int = 10, buckets: int = BUCKETS, fullest: int = FULLEST) -> DataFrame:
    """The top ``k`` organizations, without counting every organization on its own.

    Names are hashed into ``buckets`` counters, and only the names in the ``fullest`` ones are then counted, exactly.  A
    name outside them is listed at most ``N / fullest`` times among ``N``, which is all that can be missed.  With no more than
    ``fullest`` counters in use the result is exact; otherwise at least ``fullest`` names remain, so ``k`` up to that gives ``k`` rows.
    """
    names = gkg.select(F.explode(list_tokens("organizations")).alias("organization"))
    bucket = F.pmod(F.xxhash64("organization"), F.lit(buckets))
    full = (names.groupBy(bucket.alias("_bucket")).agg(F.count("*").alias("_n"))
            .orderBy(F.desc("_n"), "_bucket").limit(fullest).select("_bucket"))
    return (names.join(F.broadcast(full), bucket == F.col("_bucket"), "left_semi")
            .groupBy("organization").agg(F.count("*").alias("mentions"))
            .orderBy(F.desc("mentions"), "organization").limit(k))
