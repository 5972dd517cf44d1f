"""The four analysis inputs, read lazily from a table folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from newswire.sources.tables import read_regions, read_table, table_path


@dataclass(frozen=True)
class Inputs:
    news_events: DataFrame
    mentions: DataFrame
    gkg: DataFrame
    country_regions: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, root: str, regions: str | None = None) -> Inputs:
        """The tables under ``root``; ``regions`` names another file for the lookup, Parquet or CSV with a header."""
        return cls(*(read_table(spark, root, n) for n in ("news_events", "mentions", "gkg")),
                   read_regions(spark, regions or table_path(root, "country_regions")))

    def as_dict(self) -> dict[str, DataFrame]:
        return {"news_events": self.news_events, "mentions": self.mentions, "gkg": self.gkg,
                "country_regions": self.country_regions}
