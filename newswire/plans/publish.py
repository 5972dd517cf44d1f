"""The twenty published outputs and the job that stores them all.

One registry drives publishing, so every output that is written is also
registered for SQL under the same name.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
import threading
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newswire.operators import actors, geography, media, tone, topics
from newswire.plans.inputs import Inputs
from newswire.sources.sinks import read_result, write_result

class Shared:
    """The inputs plus intermediates that several outputs reuse.

    Hourly mention counts, (day, country) cells, directed country edges and
    the daily tone table each feed two or three outputs; each is persisted (memory and disk, recomputed from lineage if an
    executor is lost) the first time it is needed, instead of scanning and
    aggregating the same input once per output.
    """

    def __init__(self, inputs: Inputs):
        self.inputs = inputs
        self.news_events = inputs.news_events
        self.mentions = inputs.mentions
        self.gkg = inputs.gkg
        self.country_regions = inputs.country_regions
        self._lock = threading.Lock()
        self._kept: dict[str, DataFrame] = {}

    def _shared(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        with self._lock:
            if name not in self._kept:
                self._kept[name] = build().persist(StorageLevel.MEMORY_AND_DISK)
            return self._kept[name]

    @property
    def hourly(self) -> DataFrame:
        return self._shared("hourly", lambda: media.hourly_counts(self.mentions))

    @property
    def edges(self) -> DataFrame:
        return self._shared("edges", lambda: actors.country_edge_cells(self.news_events))

    @property
    def daily(self) -> DataFrame:
        return self._shared("daily", lambda: tone.daily_tone_conflict(self.news_events))

    @property
    def cells(self) -> DataFrame:
        return self._shared("cells", lambda: geography.day_country_cells(self.news_events))

    def release(self) -> None:
        for df in self._kept.values():
            df.unpersist()


OUTPUTS: dict[str, Callable[[Shared], DataFrame]] = {
    "conflict_heatmap": lambda t: geography.heatmap_from_cells(t.cells),
    "top_countries_by_day": lambda t: geography.top_countries_from_cells(t.cells),
    "tone_source_correlation": lambda t: tone.tone_source_correlation(t.news_events),
    "event_types_by_region": lambda t: geography.event_types_by_region(t.news_events, t.country_regions),
    "actor_interaction_matrix": lambda t: actors.actor_interaction_matrix(t.news_events),
    "media_coverage": lambda t: media.media_coverage(t.news_events),
    "daily_country_tone": lambda t: tone.daily_country_tone_from_cells(t.cells),
    "conflict_pairs": lambda t: actors.pairs_from_cells(t.edges),
    "mention_escalation": lambda t: media.escalation_from_hourly(t.hourly),
    "religion_conflicts_by_region": lambda t: actors.religion_conflicts_by_region(
        t.news_events, t.country_regions),
    "top_themes_by_region_year": lambda t: topics.top_themes_by_region_year(t.gkg, t.country_regions),
    "top_organizations_by_day": lambda t: topics.top_organizations_by_day(t.gkg),
    "daily_tone_conflict": lambda t: t.daily,
    "tone_conflict_correlation": lambda t: tone.correlation_from_daily(t.daily),
    "interaction_graph": lambda t: actors.graph_from_cells(t.edges),
    "source_diversity": lambda t: media.source_diversity(t.mentions, t.news_events),
    "ethnic_conflicts": lambda t: actors.ethnic_conflicts(t.news_events),
    "first_mention_hour": lambda t: media.first_hour_from_hourly(t.hourly),
    "cooperation_conflict_split": lambda t: tone.cooperation_conflict_split(t.news_events),
    "least_covered_countries": lambda t: geography.least_covered_countries(t.news_events),
}


def publish_all(spark: SparkSession, inputs: Inputs, root: str, only: Iterable[str] | None = None,
                fmt: str = "parquet", options: Mapping[str, str] | None = None,
                parallelism: int = 4) -> DataFrame:
    """Compute, store and register the chosen outputs (all by default).

    Each output replaces its earlier content under ``<root>/<name>`` and becomes
    a SQL view of that name over the stored rows, so rerunning is harmless.
    The outputs are independent jobs; up to ``parallelism`` of them are
    submitted at once so that small jobs overlap instead of queueing.
    Returns ``output_name, rows`` counted from what was stored.
    """
    names = list(OUTPUTS) if only is None else list(only)
    unknown = [n for n in names if n not in OUTPUTS]
    if unknown:
        raise ValueError(f"unknown outputs: {unknown}")
    shared = Shared(inputs)

    def store(name: str) -> None:
        df = OUTPUTS[name](shared)
        write_result(df, root, name, fmt, options)
        read_result(spark, root, name, df.schema, fmt, options).createOrReplaceTempView(name)

    try:
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            for _ in pool.map(store, names):
                pass
    finally:
        shared.release()
    return published_counts(spark, names)


def published_counts(spark: SparkSession, names: Iterable[str]) -> DataFrame:
    """``output_name, rows`` of published outputs, counted through their SQL names."""
    counts = None
    for name in names:
        c = spark.table(name).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("output_name"), "rows")
        counts = c if counts is None else counts.unionByName(c)
    return counts
