"""Media attention: mention volumes over time, escalation, breaking news, outlets.

Per-event hourly counts are the base of the time analyses.  They are keyed by
whole hours since the epoch (a long), which keeps window frames in clock hours
and makes "the hour before" a plain ``- 1``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newswire.functions import epoch_hour, hour_of_epoch, hour_of_prefix, hour_prefix, time_of

EVENT = "globaleventid"
SOURCE = "mentionsourcename"
COUNTRY = "actiongeo_countrycode"


def _events_by_id(df: DataFrame) -> DataFrame:
    """Hash-partition event rows by id once, for a dedupe followed by a join on id.

    Spark accepts the id partitioning for both the dedupe (keys that include
    the id) and the join, so the event side is shuffled once instead of twice.
    Copies are rare, so nothing is lost by skipping a partial dedupe.
    """
    return df.repartition(EVENT)


def media_coverage(ev: DataFrame) -> DataFrame:
    """Per action country: events, the feed's reported mentions, and their ratio."""
    return (ev.where(F.col(COUNTRY).isNotNull() & F.col("nummentions").isNotNull())
              .groupBy(F.col(COUNTRY).alias("country"))
              .agg(F.count(F.lit(1)).alias("events"), F.sum("nummentions").alias("mentions"))
              .withColumn("mentions_per_event", F.col("mentions") / F.col("events")))


def hourly_counts(mentions: DataFrame, **more: Column) -> DataFrame:
    """``event_id, hour_key, mentions``: mentions per event and epoch hour, and the aggregates ``more`` of their rows.

    Mentions with no valid time or no event id are dropped.  Rows are grouped
    on the raw ``yyyyMMddHH`` prefix of their time key (after cheap minute and
    second checks), and the date and hour are validated and turned into an
    epoch hour once per group; a valid prefix names exactly one hour, so no
    group merges with another.  Partial aggregation before the shuffle keeps a
    heavily mentioned event from landing whole in one task.
    """
    per_prefix = (mentions.where(F.col(EVENT).isNotNull())
                          .withColumns({"event_id": F.col(EVENT), "_prefix": hour_prefix("mentiontimedate")})
                          .where(F.col("_prefix").isNotNull())
                          .groupBy("event_id", "_prefix")
                          .agg(F.count(F.lit(1)).alias("mentions"), *[c.alias(name) for name, c in more.items()]))
    # Depending on the count keeps the null test, and with it the parsing, above the aggregation.
    hour = F.when(F.col("mentions") > 0, epoch_hour(hour_of_prefix("_prefix")))
    return per_prefix.select("event_id", hour.alias("hour_key"), "mentions", *more).where(F.col("hour_key").isNotNull())


def hourly_mentions(mentions: DataFrame) -> DataFrame:
    """Mentions of each event in each UTC clock hour that has any."""
    return hourly_counts(mentions).select("event_id", hour_of_epoch("hour_key").alias("hour"),
                                          "mentions")


def mention_escalation(mentions: DataFrame, rows: int = 24) -> DataFrame:
    """Hourly counts with the sum over this and the previous ``rows - 1`` observed hours.

    A ROWS frame: empty hours have no row, so the sum can reach back further
    than ``rows`` clock hours.  Each event's window holds one row per hour it
    was mentioned in, which stays bounded by the feed's time span.
    """
    return escalation_from_hourly(hourly_counts(mentions), rows)


def escalation_from_hourly(hourly: DataFrame, rows: int = 24) -> DataFrame:
    """:func:`mention_escalation` from precomputed :func:`hourly_counts`."""
    w = Window.partitionBy("event_id").orderBy("hour_key").rowsBetween(-(rows - 1), 0)
    return (hourly
            .withColumn("rolling_mentions", F.sum("mentions").over(w))
            .select("event_id", hour_of_epoch("hour_key").alias("hour"), "mentions",
                    "rolling_mentions"))


def mention_growth(mentions: DataFrame, hours: int = 24) -> DataFrame:
    """Mentions in the last ``hours`` clock hours against the ``hours`` before them.

    Two RANGE frames over epoch hours share one sort.  ``previous_24h`` is null
    when the earlier range has no mentions; ``increase`` counts that as zero
    and ``growth_factor`` stays null.
    """
    base = Window.partitionBy("event_id").orderBy("hour_key")
    recent = base.rangeBetween(-(hours - 1), 0)
    before = base.rangeBetween(-(2 * hours - 1), -hours)
    return (hourly_counts(mentions)
            .withColumns({"mentions_24h": F.sum("mentions").over(recent),
                          "previous_24h": F.sum("mentions").over(before)})
            .select("event_id", hour_of_epoch("hour_key").alias("hour"), "mentions",
                    "mentions_24h", "previous_24h",
                    (F.col("mentions_24h") - F.coalesce(F.col("previous_24h"), F.lit(0)))
                    .alias("increase"),
                    F.try_divide(F.col("mentions_24h").cast("double"), F.col("previous_24h"))
                    .alias("growth_factor")))


def first_mention_hour(mentions: DataFrame, min_mentions: int = 1) -> DataFrame:
    """Each event's first observed mention hour, kept when it has ``min_mentions``.

    An hour whose previous observed hour had no mentions can only be the
    first one (stored hours never count zero), so this is a per-event
    minimum: a hash aggregation instead of a sort-based window.
    """
    return first_hour_from_hourly(hourly_counts(mentions), min_mentions)


def first_hour_from_hourly(hourly: DataFrame, min_mentions: int = 1) -> DataFrame:
    """:func:`first_mention_hour` from precomputed :func:`hourly_counts`."""
    first = (hourly
             .groupBy("event_id")
             .agg(F.min("hour_key").alias("hour_key"),
                  F.min_by("mentions", "hour_key").alias("mentions")))
    return (first.where(F.col("mentions") >= min_mentions)
                 .select("event_id", hour_of_epoch("hour_key").alias("hour"), "mentions",
                         F.lit(0).cast("bigint").alias("previous_mentions")))


def breaking_news_hours(hourly: DataFrame, threshold: int = 100) -> DataFrame:
    """From hourly counts, hours reaching ``threshold`` whose previous clock hour has none.

    The previous observed hour comes from ``lag`` over each event's hours: one
    scan of the mentions and one sort of the hourly counts (a self anti-join
    would scan and aggregate the mentions twice).  An event's window holds one
    row per hour it was mentioned in, bounded by the feed's time span.
    """
    w = Window.partitionBy("event_id").orderBy("hour_key")
    prev = F.lag("hour_key").over(w)
    return (hourly.withColumn("_prev_hour", prev)
                  .where((F.col("mentions") >= threshold)
                         & (F.col("_prev_hour").isNull() | (F.col("_prev_hour") != F.col("hour_key") - 1)))
                  .select("event_id", "hour_key", "mentions",
                          F.lit(0).cast("bigint").alias("previous_mentions")))


def breaking_news(mentions: DataFrame, threshold: int = 100) -> DataFrame:
    """Event hours with at least ``threshold`` mentions after a clock hour with none."""
    return (breaking_news_hours(hourly_counts(mentions), threshold)
            .select("event_id", hour_of_epoch("hour_key").alias("hour"), "mentions",
                    "previous_mentions"))


def breaking_news_details(mentions: DataFrame, ev: DataFrame, threshold: int = 100) -> DataFrame:
    """Breaking-news hours with the event's country, root code, tone and score.

    Events are first narrowed to the alerting ids with a semi-join, then one
    stored copy per id is kept (copies are equal, so a hash ``distinct`` over
    the selected columns does it without sorting); alerts without an event row
    keep nulls.
    """
    alerts = breaking_news(mentions, threshold)
    ids = alerts.select(F.col("event_id").alias("_id")).distinct()
    facts = (ev.select(EVENT, F.col(COUNTRY).alias("country"), F.col("eventrootcode").alias("root_code"),
                       "avgtone", "goldsteinscale")
               .join(ids, F.col(EVENT) == ids["_id"], "left_semi")
               .distinct())
    joined = alerts.join(facts, alerts["event_id"] == facts[EVENT], "left")
    return joined.select("event_id", "hour", "mentions", "country", "root_code", "avgtone",
                         "goldsteinscale")


def diversity_pairs(mentions: DataFrame, ev: DataFrame) -> DataFrame:
    """(event, outlet, mention count, country, stored copies) for mentioned events.

    Mentions are counted per (event, outlet) and events per (event, country)
    before the join, so a heavily mentioned event meets the join as one row per
    outlet rather than one per mention.
    """
    per_outlet = (mentions.where(F.col(EVENT).isNotNull() & F.col(SOURCE).isNotNull())
                          .groupBy(EVENT, SOURCE).agg(F.count(F.lit(1)).alias("_m")))
    copies = (_events_by_id(ev.where(F.col(COUNTRY).isNotNull()).select(EVENT, COUNTRY))
                .groupBy(EVENT, F.col(COUNTRY).alias("country"))
                .agg(F.count(F.lit(1)).alias("_copies")))
    return per_outlet.join(copies, EVENT)


def source_diversity(mentions: DataFrame, ev: DataFrame) -> DataFrame:
    """Per action country: distinct outlets, mention pairs, distinct events, outlets per event.

    A mention counts once per stored copy of its event.  Distinct counts are exact.
    """
    pairs = diversity_pairs(mentions, ev)
    return (pairs.groupBy("country")
                 .agg(F.countDistinct(SOURCE).alias("outlets"),
                      F.sum(F.col("_m") * F.col("_copies")).alias("mentions"),
                      F.countDistinct(EVENT).alias("events"))
                 .withColumn("diversity_index", F.col("outlets") / F.col("events")))


def source_diversity_approx(mentions: DataFrame, ev: DataFrame, rsd: float = 0.02) -> DataFrame:
    """:func:`source_diversity` with HyperLogLog++ distinct counts (relative error ``rsd``).

    Fixed-size sketches per country replace the exact distinct sets, for feeds
    where those no longer fit.
    """
    pairs = diversity_pairs(mentions, ev)
    return (pairs.groupBy("country")
                 .agg(F.approx_count_distinct(SOURCE, rsd).alias("outlets"),
                      F.sum(F.col("_m") * F.col("_copies")).alias("mentions"),
                      F.approx_count_distinct(EVENT, rsd).alias("events"))
                 .withColumn("diversity_index", F.col("outlets") / F.col("events")))


def mentions_per_event(ev: DataFrame, mentions: DataFrame) -> DataFrame:
    """Mention rows per event with its two actor countries; zero when never mentioned.

    Mentions are counted per event before the join (one row per id), so the
    join never meets a hot key.
    """
    counts = mentions.groupBy(F.col(EVENT).alias("_id")).agg(F.count(F.lit(1)).alias("_n"))
    keys = _events_by_id(ev.select(EVENT, "actor1countrycode", "actor2countrycode")).distinct()
    joined = keys.join(counts, keys[EVENT] == counts["_id"], "left")
    return joined.select(EVENT, "actor1countrycode", "actor2countrycode",
                         F.coalesce(F.col("_n"), F.lit(0).cast("bigint")).alias("mentions"))


def event_coverage_detail(ev: DataFrame, mentions: DataFrame) -> DataFrame:
    """Per event: country, mentions, distinct outlets, first and last valid mention time.

    Stored copies of an event are equal, so (id, country) pairs are deduplicated
    by a hash aggregation rather than a sort of the event table.
    """
    ts = time_of("mentiontimedate")
    per = (mentions.groupBy(F.col(EVENT).alias("_id"))
                   .agg(F.count(F.lit(1)).alias("_n"),
                        F.countDistinct(SOURCE).alias("_outlets"),
                        F.min(ts).alias("first_mention"),
                        F.max(ts).alias("last_mention")))
    events = _events_by_id(ev.select(EVENT, F.col(COUNTRY).alias("country"))).distinct()
    joined = events.join(per, events[EVENT] == per["_id"], "left")
    return joined.select(EVENT, "country",
                         F.coalesce(F.col("_n"), F.lit(0).cast("bigint")).alias("mentions"),
                         F.coalesce(F.col("_outlets"), F.lit(0).cast("bigint")).alias("outlets"),
                         "first_mention", "last_mention")


def orphan_mentions(mentions: DataFrame, ev: DataFrame) -> DataFrame:
    """Event ids that mentions name but the event table lacks, with volume and first time."""
    per = (mentions.where(F.col(EVENT).isNotNull())
                   .groupBy(F.col(EVENT).alias("event_id"))
                   .agg(F.count(F.lit(1)).alias("mentions"),
                        F.min(time_of("mentiontimedate")).alias("first_mention"),
                        F.countDistinct("batch_ts").alias("batches")))
    known = ev.select(F.col(EVENT).alias("_id"))
    return per.join(known, per["event_id"] == known["_id"], "left_anti")


def outlet_reach(mentions: DataFrame, ev: DataFrame) -> DataFrame:
    """Per outlet: mentions, distinct events and action countries covered, share of all mentions.

    Mentions are counted per (outlet, event) first, so a dominant outlet meets
    the event join as one row per event it covered.  Stored copies of an event
    are equal, so each event brings at most one country; mentions of events
    missing from the table count towards volume and share but add no country.
    The share divides by one scalar: the number of mentions naming an outlet.
    """
    named = mentions.where(F.col(SOURCE).isNotNull() & F.col(EVENT).isNotNull())
    per_event = named.groupBy(SOURCE, EVENT).agg(F.count(F.lit(1)).alias("_m"))
    countries = _events_by_id(ev.where(F.col(COUNTRY).isNotNull())
                              .select(EVENT, F.col(COUNTRY).alias("_country"))).distinct()
    total = named.count()
    return (per_event.join(countries, EVENT, "left")
                     .groupBy(F.col(SOURCE).alias("outlet"))
                     .agg(F.sum("_m").alias("mentions"),
                          F.countDistinct(EVENT).alias("events"),
                          F.countDistinct("_country").alias("countries"))
                     .withColumn("share", F.col("mentions") / F.lit(float(total) if total else None)))


def event_lifecycle(mentions: DataFrame, ev: DataFrame) -> DataFrame:
    """Per mentioned event: how fast coverage started, when it peaked, how front-loaded it was.

    ``latency_hours`` runs from the event's feed batch time (``dateadded``) to
    its first mention; ``peak_hour`` is the hour with the most
    mentions (earliest on ties); ``first_day_share`` is the share of its timed
    mentions within 24 hours of the first hour.  Built on the hourly counts, so
    each event contributes one row per hour it was mentioned in.
    """
    hourly = hourly_counts(mentions, _earliest=F.min("mentiontimedate"))
    per_event = Window.partitionBy("event_id")
    with_first = hourly.withColumn("_first", F.min("hour_key").over(per_event))
    stats = (with_first.groupBy("event_id")
                       .agg(F.min("_first").alias("_first"), F.min("_earliest").alias("_earliest"),
                            F.max_by("hour_key", F.struct(F.col("mentions"), -F.col("hour_key"))).alias("_peak"),
                            F.max("mentions").alias("peak_mentions"),
                            F.sum("mentions").alias("mentions"),
                            F.sum(F.when(F.col("hour_key") < F.col("_first") + 24, F.col("mentions")))
                             .alias("_first_day")))
    added = (_events_by_id(ev.select(EVENT, "dateadded")).distinct()
             .select(F.col(EVENT).alias("_id"), F.unix_seconds(time_of("dateadded")).alias("_added")))
    joined = stats.join(added, stats["event_id"] == added["_id"], "left")
    return joined.select(
        "event_id",
        hour_of_epoch("_first").alias("first_hour"),
        ((F.unix_seconds(time_of("_earliest")) - F.col("_added")) / 3600.0).alias("latency_hours"),
        hour_of_epoch("_peak").alias("peak_hour"),
        "peak_mentions", "mentions",
        (F.col("_first_day") / F.col("mentions")).alias("first_day_share"))
