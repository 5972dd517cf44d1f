"""One job per analysis: ``job(spark, root) -> DataFrame``.

``root`` is a folder holding the tables as ``<name>.parquet``.  Jobs that
store something (ingest, merges, published results) write under the
session's store (see :func:`newswire.session.store_root`), in a sub-folder
keyed by ``root`` so that runs over different table folders never mix.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newswire.operators import actors, explore, forecast, geography, media, network, outlets, tone, topics
from newswire.plans.history import update_history
from newswire.plans.inputs import Inputs
from newswire.plans.publish import publish_all
from newswire.plans.release import release_results
from newswire.session import store_root
from newswire.sources import archives as feed
from newswire.sources import checks, merge, retention
from newswire.sources.manifest import route_manifest
from newswire.sources.sinks import store_result
from newswire.sources.tables import read_regions, read_table, table_path
from newswire.sources.upkeep import keep_store


def job_store(spark: SparkSession, root: str, name: str) -> str:
    """Store folder of job ``name`` for the tables under ``root``."""
    tag = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]
    return f"{store_root(spark)}/{name}/{tag}"


def _ev(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "news_events")


def _mentions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "mentions")


def _gkg(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "gkg")


def _regions(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    return read_regions(spark, path or table_path(root, "country_regions"))


# Geography
def run_conflict_heatmap(spark: SparkSession, root: str) -> DataFrame:
    return geography.conflict_heatmap(_ev(spark, root))


def run_top_countries_by_day(spark: SparkSession, root: str) -> DataFrame:
    return geography.top_countries_by_day(_ev(spark, root))


def run_event_types_by_region(spark: SparkSession, root: str) -> DataFrame:
    return geography.event_types_by_region(_ev(spark, root), _regions(spark, root))


def run_least_covered_countries(spark: SparkSession, root: str) -> DataFrame:
    return geography.least_covered_countries(_ev(spark, root))


def run_least_covered_countries_ranked(spark: SparkSession, root: str) -> DataFrame:
    return geography.least_covered_countries_ranked(_ev(spark, root))


def run_events_by_first_region(spark: SparkSession, root: str) -> DataFrame:
    return geography.events_by_first_region(_ev(spark, root), _regions(spark, root))


def run_region_daily_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return geography.region_daily_conflicts(_ev(spark, root), _regions(spark, root))


def run_country_daily_brief(spark: SparkSession, root: str) -> DataFrame:
    return geography.country_daily_brief(_ev(spark, root))


def run_conflict_heatmap_weekly(spark: SparkSession, root: str) -> DataFrame:
    return geography.conflict_heatmap_weekly(_ev(spark, root))


# Actors
def run_actor_interaction_matrix(spark: SparkSession, root: str) -> DataFrame:
    return actors.actor_interaction_matrix(_ev(spark, root))


def run_actor_type_conflict_matrix(spark: SparkSession, root: str) -> DataFrame:
    return actors.actor_type_conflict_matrix(_ev(spark, root))


def run_conflict_pairs(spark: SparkSession, root: str) -> DataFrame:
    return actors.conflict_pairs(_ev(spark, root))


def run_conflict_pair_daily(spark: SparkSession, root: str) -> DataFrame:
    return actors.conflict_pair_daily(_ev(spark, root))


def run_interaction_graph(spark: SparkSession, root: str) -> DataFrame:
    return actors.interaction_graph(_ev(spark, root))


def run_religion_conflicts_by_region(spark: SparkSession, root: str) -> DataFrame:
    return actors.religion_conflicts_by_region(_ev(spark, root), _regions(spark, root))


def run_ethnic_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return actors.ethnic_conflicts(_ev(spark, root))


def run_actor_country_tone(spark: SparkSession, root: str) -> DataFrame:
    return actors.actor_country_tone(_ev(spark, root))


# Tone
def run_tone_source_correlation(spark: SparkSession, root: str) -> DataFrame:
    return tone.tone_source_correlation(_ev(spark, root))


def run_daily_country_tone(spark: SparkSession, root: str) -> DataFrame:
    return tone.daily_country_tone(_ev(spark, root))


def run_region_tone_trend(spark: SparkSession, root: str, regions: str | None = None) -> DataFrame:
    """``regions`` names another file for the country lookup, Parquet or CSV with a header."""
    return tone.region_tone_trend(_ev(spark, root), _regions(spark, root, regions))


def run_tone_moving_average(spark: SparkSession, root: str) -> DataFrame:
    return tone.tone_moving_average(_ev(spark, root))


def run_daily_tone_conflict(spark: SparkSession, root: str) -> DataFrame:
    return tone.daily_tone_conflict(_ev(spark, root))


def run_tone_conflict_correlation(spark: SparkSession, root: str) -> DataFrame:
    return tone.tone_conflict_correlation(_ev(spark, root))


def run_tone_next_day_conflict(spark: SparkSession, root: str) -> DataFrame:
    return tone.tone_next_day_conflict(_ev(spark, root))


def run_tone_lead_correlation(spark: SparkSession, root: str) -> DataFrame:
    return tone.tone_lead_correlation(_ev(spark, root))


def run_cooperation_conflict_split(spark: SparkSession, root: str) -> DataFrame:
    return tone.cooperation_conflict_split(_ev(spark, root))


# Media
def run_media_coverage(spark: SparkSession, root: str) -> DataFrame:
    return media.media_coverage(_ev(spark, root))


def run_hourly_mentions(spark: SparkSession, root: str) -> DataFrame:
    return media.hourly_mentions(_mentions(spark, root))


def run_mention_escalation(spark: SparkSession, root: str) -> DataFrame:
    return media.mention_escalation(_mentions(spark, root))


def run_mention_growth(spark: SparkSession, root: str) -> DataFrame:
    return media.mention_growth(_mentions(spark, root))


def run_first_mention_hour(spark: SparkSession, root: str) -> DataFrame:
    return media.first_mention_hour(_mentions(spark, root))


def run_breaking_news(spark: SparkSession, root: str) -> DataFrame:
    return media.breaking_news(_mentions(spark, root))


def run_breaking_news_details(spark: SparkSession, root: str) -> DataFrame:
    return media.breaking_news_details(_mentions(spark, root), _ev(spark, root))


def run_source_diversity(spark: SparkSession, root: str) -> DataFrame:
    return media.source_diversity(_mentions(spark, root), _ev(spark, root))


def run_source_diversity_approx(spark: SparkSession, root: str) -> DataFrame:
    return media.source_diversity_approx(_mentions(spark, root), _ev(spark, root))


def run_mentions_per_event(spark: SparkSession, root: str) -> DataFrame:
    return media.mentions_per_event(_ev(spark, root), _mentions(spark, root))


def run_event_coverage_detail(spark: SparkSession, root: str) -> DataFrame:
    return media.event_coverage_detail(_ev(spark, root), _mentions(spark, root))


def run_orphan_mentions(spark: SparkSession, root: str) -> DataFrame:
    return media.orphan_mentions(_mentions(spark, root), _ev(spark, root))


def run_outlet_reach(spark: SparkSession, root: str) -> DataFrame:
    return media.outlet_reach(_mentions(spark, root), _ev(spark, root))


def run_event_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    return media.event_lifecycle(_mentions(spark, root), _ev(spark, root))


# Topics
def run_top_themes_by_region_year(spark: SparkSession, root: str) -> DataFrame:
    return topics.top_themes_by_region_year(_gkg(spark, root), _regions(spark, root))


def run_top_organizations_by_day(spark: SparkSession, root: str) -> DataFrame:
    return topics.top_organizations_by_day(_gkg(spark, root))


def run_top_organizations(spark: SparkSession, root: str) -> DataFrame:
    return topics.top_organizations(_gkg(spark, root))


def run_top_themes(spark: SparkSession, root: str) -> DataFrame:
    return topics.top_themes(_gkg(spark, root))


def run_top_organizations_approx(spark: SparkSession, root: str) -> DataFrame:
    return topics.top_organizations_approx(_gkg(spark, root))


# Outlets and names compared
def run_outlet_lead_lag(spark: SparkSession, root: str) -> DataFrame:
    return outlets.outlet_lead_lag(_mentions(spark, root))


def run_outlet_concentration(spark: SparkSession, root: str) -> DataFrame:
    return outlets.outlet_concentration(_mentions(spark, root), _ev(spark, root))


def run_key_players(spark: SparkSession, root: str) -> DataFrame:
    return network.key_players(_gkg(spark, root))


# Forecasts
def run_conflict_forecast(spark: SparkSession, root: str) -> DataFrame:
    return forecast.conflict_forecast(_ev(spark, root))


def run_conflict_forecast_errors(spark: SparkSession, root: str) -> DataFrame:
    """Mean squared error of the forecasts over the last week, to see whether tone helps."""
    return forecast.forecast_errors(forecast.conflict_forecast(_ev(spark, root)))


# Exploration
def run_profile_tables(spark: SparkSession, root: str) -> DataFrame:
    names = ("news_events", "mentions", "gkg", "country_regions", "feed_manifest", "feed_archives")
    # As stored, not as declared: new and retyped columns show up here.
    return explore.profile_tables(spark, {n: spark.read.parquet(table_path(root, n)) for n in names})


def run_severe_events(spark: SparkSession, root: str) -> DataFrame:
    return explore.severe_events(_ev(spark, root))


def run_top_actor_countries(spark: SparkSession, root: str) -> DataFrame:
    return explore.top_actor_countries(_ev(spark, root))


def run_country_scorecard(spark: SparkSession, root: str) -> DataFrame:
    return explore.country_scorecard(_ev(spark, root))


def run_quad_class_distribution(spark: SparkSession, root: str) -> DataFrame:
    return explore.quad_class_distribution(_ev(spark, root))


def run_most_negative_events(spark: SparkSession, root: str) -> DataFrame:
    return explore.most_negative_events(_ev(spark, root))


def run_distinct_countries(spark: SparkSession, root: str) -> DataFrame:
    return explore.distinct_countries(_ev(spark, root))


# Raw feed: manifest, archives, lookup, retention, merges, sinks
def run_manifest_routing(spark: SparkSession, root: str) -> DataFrame:
    return route_manifest(read_table(spark, root, "feed_manifest"))


def run_archive_manifest_check(spark: SparkSession, root: str) -> DataFrame:
    routed = route_manifest(read_table(spark, root, "feed_manifest"))
    return checks.archive_manifest_check(read_table(spark, root, "feed_archives"), routed)


def run_feed_gaps(spark: SparkSession, root: str) -> DataFrame:
    tables = {name: read_table(spark, root, name) for name in ("news_events", "mentions", "gkg")}
    return checks.feed_gaps(tables, read_table(spark, root, "feed_archives"))


def run_region_lookup_check(spark: SparkSession, root: str) -> DataFrame:
    return checks.region_lookup_check(_regions(spark, root))


def run_archive_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Load the landed archives into the store and return the load report."""
    return feed.archive_ingest(spark, read_table(spark, root, "feed_archives"),
                               job_store(spark, root, "feed"))


def run_feed_line_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Load the archives, then return the quarantined lines of these archives."""
    out = job_store(spark, root, "feed")
    archives = read_table(spark, root, "feed_archives")
    feed.archive_ingest(spark, archives, out)
    names = archives.select("archive_name")
    return feed.read_rejects(spark, out).join(names, "archive_name", "left_semi")


def run_raw_retention(spark: SparkSession, root: str) -> DataFrame:
    """Expire batches older than one hour before the latest; report the kept ones."""
    tables = {n: read_table(spark, root, n) for n in ("news_events", "mentions", "gkg")}
    as_of = retention.latest_batch(tables)
    retention.expose_retained(spark, tables, as_of)
    return retention.raw_retention(tables, as_of)


def _merge_in_two(spark: SparkSession, batches: DataFrame, root: str, table: str) -> DataFrame:
    """Merge the feed batches of odd and of even hours one after the other into a store of this run."""
    store = f"{job_store(spark, root, 'merged')}/{table}-{uuid.uuid4().hex}"
    odd = F.coalesce(F.floor(F.col("batch_ts") / 10_000) % 2 == 1, F.lit(False))
    merge.merge_into(spark, batches.where(odd), store, table)
    return merge.merge_into(spark, batches.where(~odd), store, table)


def run_mention_batch_merge(spark: SparkSession, root: str) -> DataFrame:
    """Stored mentions after feed batches landed out of order."""
    return _merge_in_two(spark, _mentions(spark, root), root, "mentions")


def run_gkg_batch_merge(spark: SparkSession, root: str) -> DataFrame:
    """Stored annotations after feed batches landed out of order."""
    return _merge_in_two(spark, _gkg(spark, root), root, "gkg")


def run_news_history(spark: SparkSession, root: str) -> DataFrame:
    """Add the stored tables and landed archives to the lasting history; return its daily country record."""
    tables = {name: read_table(spark, root, name) for name in ("news_events", "mentions", "gkg")}
    return update_history(spark, tables, read_table(spark, root, "feed_archives"), job_store(spark, root, "history"))


def run_feed_store_upkeep(spark: SparkSession, root: str) -> DataFrame:
    """Take the landed archives into the raw store, drop batches older than a week; report what is stored per day."""
    given = {name: read_table(spark, root, name) for name in ("news_events", "mentions", "gkg")}
    return keep_store(spark, job_store(spark, root, "raw"), read_table(spark, root, "feed_archives"), given=given)


def run_result_write(spark: SparkSession, root: str) -> DataFrame:
    """Store the conflict heatmap as a Parquet result and return what was read back."""
    df = geography.conflict_heatmap(_ev(spark, root))
    return store_result(spark, df, job_store(spark, root, "results"), "conflict_heatmap")


def run_publish_all_results(spark: SparkSession, root: str) -> DataFrame:
    return publish_all(spark, Inputs.read(spark, root), job_store(spark, root, "published"))


def run_results_release(spark: SparkSession, root: str, regions: str | None = None) -> DataFrame:
    """Release the twenty outputs without and with the last day; ``regions`` names another file for the country lookup."""
    return release_results(spark, Inputs.read(spark, root, regions), job_store(spark, root, "released"))
