"""The raw store under upkeep, and outputs released as a whole."""

from __future__ import annotations

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from newswire.plans import release as releases
from newswire.plans.inputs import Inputs
from newswire.plans.publish import OUTPUTS
from newswire.sources.history import unreadable_archives
from newswire.sources.upkeep import ROWS, keep_store, stored_days
from newswire.sources.versions import read_version
from tests import rows
from tests.compare import assert_same_rows
from tests.conftest import data_dir
from tests.test_history import archive, event

ARCHIVES = "archive_name string, content binary"


def stored(spark, root, table="news_events"):
    return read_version(spark, root, table, ROWS[table])


def test_upkeep_drops_expired_batches_and_folds_files(spark, scratch):
    root = f"{scratch}/raw-a"
    batches = [20260301000000, 20260301001500, 20260302000000, 20260302000000, 20260309000000, 20261301000000]
    given = {"news_events": rows.events(spark, [event(k, batch_ts=b) for k, b in enumerate(batches)]).repartition(6),
             "mentions": rows.mentions(spark, []), "gkg": rows.gkg(spark, [{}])}
    first = spark.createDataFrame([("20260309000000.export.CSV.zip", archive("news_events", event(50), event(50))),
                                   ("20260308234500.export.CSV.zip", b"no archive at all")], ARCHIVES)
    report = {(r["table_name"], str(r["day"])): tuple(r)[2:] for r in keep_store(spark, root, first, given=given).collect()}
    # The batch exactly a week before the newest one stays, and so does the one that is no valid time.
    assert report == {("news_events", "2026-03-02"): (1, 2, 1), ("news_events", "2026-03-09"): (1, 3, 1), ("news_events", "None"): (1, 1, 1)}
    assert [r[0] for r in unreadable_archives(spark, root).collect()] == ["20260308234500.export.CSV.zip"]
    before = sorted(stored(spark, root).collect(), key=str)
    reader = stored(spark, root)
    assert sorted((tuple(r) for r in keep_store(spark, root, first).collect()), key=str) == sorted(
        ((t, None if d == "None" else r["day"], *v) for (t, d), v in report.items() for r in stored_days(spark, root).collect()
         if str(r["day"]) == d), key=str)
    assert sorted(stored(spark, root).collect(), key=str) == before
    # The first archive lands again with one row, beside a new one that lets two days expire.
    later = spark.createDataFrame([("20260309000000.export.CSV.zip", archive("news_events", event(51))),
                                   ("20260312001500.export.CSV.zip", archive("news_events", event(60)))], ARCHIVES)
    keep_store(spark.newSession(), root, later, keep=timedelta(days=4))
    assert sorted(r["globaleventid"] for r in stored(spark.newSession(), root).collect()) == [4, 5, 51, 60]
    assert sorted(reader.collect(), key=str) == before


def test_empty_store(spark, scratch):
    none = {"news_events": rows.events(spark, []), "mentions": rows.mentions(spark, []), "gkg": rows.gkg(spark, [])}
    assert keep_store(spark, f"{scratch}/raw-b", spark.createDataFrame([], ARCHIVES), given=none).count() == 0


def test_releases_last_and_fail_as_a_whole(spark, scratch, monkeypatch):
    root = f"{scratch}/released"
    inputs = Inputs.read(spark, f"{data_dir()}/sf0.001")
    report = {r["output_name"]: r for r in releases.release_results(spark, inputs, root).collect()}
    assert report.keys() == OUTPUTS.keys() == releases.OUTPUT_KEYS.keys()
    assert all(r["rows"] == r["old_rows"] + r["added"] - r["removed"] for r in report.values())

    def heatmap():
        return spark.newSession().table("conflict_heatmap")

    want = OUTPUTS["conflict_heatmap"](releases.Shared(inputs)).collect()
    assert_same_rows(heatmap().collect(), want)
    monkeypatch.setitem(OUTPUTS, "least_covered_countries", lambda _: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        releases.release(spark, releases.before_last_day(inputs), root)
    assert_same_rows(heatmap().collect(), want)


def test_changes_between_versions(spark):
    schema = "k int, s string, x double, n long"
    old = spark.createDataFrame([(1, "a", 1.0, 1), (2, "a", 1.0, 1), (3, None, 1e12, 1), (None, "b", None, 1), (5, "b", None, 1)], schema)
    new = spark.createDataFrame([(1, "a", 1.0 + 1e-12, 1), (2, "a", 1.1, 1), (3, None, 1e12 + 1, 1), (None, "b", 0.0, 1), (6, "b", None, 1)], schema)
    assert tuple(releases.changes(old, new, ["k", "s"]).first()) == (5, 5, 1, 1, 2)
    assert tuple(releases.changes(old.limit(0), new.limit(1).select("x"), []).first()) == (0, 1, 1, 0, 0)


def test_lookup_as_csv_with_a_header(spark, scratch):
    source = f"{data_dir()}/sf0.001"
    regions = Inputs.read(spark, source).country_regions
    regions.withColumnRenamed("region", "region_mundo").coalesce(1).write.option("header", True).csv(f"{scratch}/regions-with-header.csv")
    from newswire.plans import jobs

    assert_same_rows(jobs.run_region_tone_trend(spark, source, f"{scratch}/regions-with-header.csv").collect(), jobs.run_region_tone_trend(spark, source).collect())
    assert Inputs.read(spark, source, f"{scratch}/regions-with-header.csv").country_regions.where(F.col("region") == "region_mundo").count() == 0
