"""Hand-worked cases: each input is built in the test and the result stated exactly."""

from __future__ import annotations

import datetime as dt

from newswire.operators import explore, media, topics
from tests import rows as R

D1 = 20260301


def by(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_theme_weighting(spark):
    doc = {"date": 20260301000000, "themes": "T1;T2;",
           "locations": "1#Place#AX#AX01#0#0#0;1#Place#AX#AX02#0#0#0;0#Nowhere###0#0#0"}
    g = R.gkg(spark, [doc])
    regions = R.regions(spark, [("AX", "Europe")])
    assert by(topics.top_themes_by_region_year(g, regions), "region", "year", "theme", "frequency") == [
        ("Europe", 2026, "T1", 2), ("Europe", 2026, "T2", 2)]
    assert by(topics.top_themes(g), "theme", "mentions") == [("T1", 1), ("T2", 1)]


def _burst(spark, hours_counts, event=7):
    rows = []
    for hour, n in hours_counts:
        day, h = divmod(hour, 24)
        t = (D1 + day) * 1000000 + h * 10000
        rows += [{"globaleventid": event, "mentiontimedate": t + (i % 60)} for i in range(n)]
    return R.mentions(spark, rows)


def test_gap_in_hours(spark):
    ms = _burst(spark, [(0, 2), (30, 150)])
    assert by(media.mention_escalation(ms), "mentions", "rolling_mentions") == [(2, 2), (150, 152)]
    growth = {r["mentions"]: r for r in media.mention_growth(ms).collect()}
    assert (growth[150]["mentions_24h"], growth[150]["previous_24h"], growth[150]["increase"],
            growth[150]["growth_factor"]) == (150, 2, 148, 75.0)
    assert (growth[2]["previous_24h"], growth[2]["increase"], growth[2]["growth_factor"]) == (None, 2, None)
    assert by(media.first_mention_hour(ms), "hour", "mentions") == [(dt.datetime(2026, 3, 1, 0), 2)]
    assert by(media.breaking_news(ms), "hour", "mentions", "previous_mentions") == [
        (dt.datetime(2026, 3, 2, 6), 150, 0)]


def test_no_quiet_hour_no_alert(spark):
    assert media.breaking_news(_burst(spark, [(0, 1), (1, 150)])).count() == 0


def test_invalid_mention_times_dropped(spark):
    ms = R.mentions(spark, [{"globaleventid": 1, "mentiontimedate": t} for t in (
        20260301240000, 2026030112, 20261301000000, 20260230000000, 20260301235960, None,
        20260301235959)])
    assert by(media.hourly_mentions(ms), "hour", "mentions") == [(dt.datetime(2026, 3, 1, 23), 1)]


def test_orphans(spark):
    ev = R.events(spark, [{"actiongeo_countrycode": "AX"}, {"actiongeo_countrycode": "BX"}])
    ms = R.mentions(spark, [
        {"globaleventid": 1, "mentionsourcename": "a.example", "mentiontimedate": 20260301000000},
        {"globaleventid": 99, "mentionsourcename": "b.example", "mentiontimedate": 20260301000000}])
    assert by(media.source_diversity(ms, ev), "country", "outlets", "mentions", "events") == [("AX", 1, 1, 1)]
    assert by(media.mentions_per_event(ev, ms), "globaleventid", "mentions") == [(1, 1), (2, 0)]
    assert by(media.orphan_mentions(ms, ev), "event_id", "mentions", "batches") == [(99, 1, 1)]


def test_null_tone_ranks_first(spark):
    ev = R.events(spark, [{"actiongeo_countrycode": "AX", "avgtone": t} for t in (None, -5.0, -5.0)])
    assert by(explore.most_negative_events(ev), "globaleventid", "avgtone") == [(1, None)]
    assert by(explore.most_negative_events(ev, skip_null_tone=True), "globaleventid", "avgtone") == [
        (2, -5.0), (3, -5.0)]


def test_top_actor_countries_null_last(spark):
    ev = R.events(spark, [{"actor1countrycode": c} for c in ("BBB", None, "AAA", None, "CCC")])
    assert [tuple(r) for r in explore.top_actor_countries(ev, k=3).collect()] == [
        (None, 2), ("AAA", 1), ("BBB", 1)]


def test_classify_region_first_group_wins(spark):
    from newswire.functions import classify_region

    df = spark.createDataFrame([("AAA",), ("BBB",), ("ZZZ",), (None,)], "code string")
    groups = [("North", ["AAA", "BBB"]), ("South", ["BBB"])]
    got = sorted((r["code"] or "", r["g"]) for r in df.select("code", classify_region("code", groups, "Other").alias("g")).collect())
    assert got == [("", "Other"), ("AAA", "North"), ("BBB", "North"), ("ZZZ", "Other")]


def test_outlet_reach_counts_orphans_without_country(spark):
    ev = R.events(spark, [{"actiongeo_countrycode": "AX"}, {"actiongeo_countrycode": "BX"}])
    ms = R.mentions(spark, [{"globaleventid": e, "mentionsourcename": s} for e, s in
                            ((1, "a"), (1, "a"), (2, "a"), (99, "a"), (2, "b"))])
    got = {r["outlet"]: (r["mentions"], r["events"], r["countries"], r["share"])
           for r in media.outlet_reach(ms, ev).collect()}
    assert got == {"a": (4, 3, 2, 0.8), "b": (1, 1, 1, 0.2)}


def test_approximate_top_organizations_on_empty_and_small_input(spark):
    empty = R.gkg(spark, [{"organizations": None}, {"organizations": ";;"}])
    assert topics.top_organizations_approx(empty).count() == 0
    few = R.gkg(spark, [{"organizations": "a;b;a"}, {"organizations": "b;a"}])
    assert by(topics.top_organizations_approx(few), "organization", "mentions") == [("a", 3), ("b", 2)]
