"""The lasting history: one row per record whatever the order of arrival, committed as a whole."""

from __future__ import annotations

import io
import zipfile
from datetime import date

import pytest

from newswire.plans.history import update_history
from newswire.sources import history as history_source
from newswire.sources.history import unreadable_archives
from newswire.sources.schemas import FEED_FIELDS
from newswire.sources.versions import Draft, replaced_slices
from tests import rows

BATCH = 20260301000000


def archive(table: str, *records: dict) -> bytes:
    lines = ["\t".join(str(r.get(name, "")) for name, _ in FEED_FIELDS[table]) for r in records]
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("feed.csv", "\n".join([*lines, "too\tshort"]) + "\n")
    return out.getvalue()


def event(key, country="US", score=-1.0, **more):
    return {"globaleventid": key, "sqldate": 20260228, "actiongeo_countrycode": country, "goldsteinscale": score, "avgtone": 2.0, **more}


@pytest.fixture()
def feed(spark):
    tables = {"news_events": rows.events(spark, [event(1), event(1), event(2, "FR", 1.0), event(3, None)]),
              "mentions": rows.mentions(spark, [{"globaleventid": 1, "mentionsourcename": "a"}, {"globaleventid": 1, "mentionsourcename": "a"},
                                                {"globaleventid": 1, "mentionsourcename": None}, {"globaleventid": 9}]),
              "gkg": rows.gkg(spark, [{"date": BATCH, "locations": "1#x#US#a;1#y#US#b;1#z#DE#c"}, {"date": BATCH}])}
    archives = {
        # The same batch as the stored row of event 1, which therefore stays; a later one, which replaces event 2.
        "20260301000000.export.CSV.zip": archive("news_events", event(1, "XX"), event(4, "US")),
        "20260301001500.export.CSV.zip": archive("news_events", event(2, "IT"), event(2, "ES")),
        "20260301000000.mentions.CSV.zip": archive("mentions", {"globaleventid": 4, "mentionsourcename": "b"}),
        "20260301003000.export.CSV.zip": b"no archive at all",
        "20260301004500.export.CSV.zip": archive("news_events", event(7))[:-60],
    }
    return tables, spark.createDataFrame(list(archives.items()), "archive_name string, content binary")


def files(spark, root):
    return sorted(spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root).select("path").toPandas()["path"])


def test_history_of_tables_and_archives(spark, scratch, feed):
    root = f"{scratch}/history-a"
    tables, archives = feed
    got = {tuple(r)[:2]: tuple(r)[2:] for r in update_history(spark, tables, archives, root).collect()}
    day, seen = date(2026, 2, 28), date(2026, 3, 1)
    assert got == {(day, "US"): (2, 2, 2.0, 3, 2, 0), (day, "ES"): (1, 1, 2.0, 0, 0, 0),
                   (seen, "US"): (0, 0, None, 0, 0, 1), (seen, "DE"): (0, 0, None, 0, 0, 1)}
    assert sorted(r[0][8:14] for r in unreadable_archives(spark, root).collect()) == ["003000", "004500"]
    other = spark.newSession()
    assert {tuple(r)[:2]: tuple(r)[2:] for r in other.table("news_history").collect()} == got
    before = files(spark, root)
    update_history(spark, tables, archives, root)
    assert files(spark, root) == before


def test_order_of_arrival_does_not_matter(spark, scratch, feed):
    tables, archives = feed
    none = {name: df.limit(0) for name, df in tables.items()}
    whole = update_history(spark, tables, archives, f"{scratch}/history-b").collect()
    root = f"{scratch}/history-c"
    update_history(spark, none, archives.where("archive_name > '202603010010'"), root)
    update_history(spark, none, archives.where("archive_name < '202603010010'"), root)
    reader = spark.table("news_history")
    assert sorted(update_history(spark, tables, archives.limit(0), root).collect()) == sorted(whole)
    assert sorted(reader.collect()) != [] and replaced_slices(spark, root).count() > 0


def test_whole_rows_are_written_as_they_were_merged(spark, scratch, feed, monkeypatch):
    written, replace = {}, Draft.replace

    def watched(draft, table, rows, *args, **kw):
        written[table] = rows._jdf.queryExecution().executedPlan().toString()
        replace(draft, table, rows, *args, **kw)

    monkeypatch.setattr(Draft, "replace", watched)
    tables, archives = feed
    update_history(spark, tables, archives, f"{scratch}/history-f")
    for table in ("news_events", "mentions", "gkg"):
        assert "Exchange hashpartitioning" not in written[table].split("InMemoryTableScan")[0]


def test_records_in_many_copies_and_slices_in_many_parts(spark, scratch, feed, monkeypatch):
    tables, archives = feed
    whole = update_history(spark, tables, archives, f"{scratch}/history-g").collect()
    monkeypatch.setattr(history_source, "MANY_COPIES", 1)
    monkeypatch.setattr(history_source, "ROWS_PER_FILE", 2)
    root = f"{scratch}/history-h"
    update_history(spark, tables, archives.limit(0), root)
    again = {name: df.union(df) for name, df in tables.items()}
    assert sorted(update_history(spark, again, archives, root).collect()) == sorted(whole)


def test_a_failed_run_changes_nothing(spark, scratch, feed, monkeypatch):
    from newswire.plans import history

    tables, archives = feed
    root = f"{scratch}/history-d"
    before = update_history(spark, tables, archives.limit(0), root).collect()
    monkeypatch.setattr(history, "daily_country_record", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        update_history(spark, tables, archives, root)
    assert sorted(spark.newSession().table("news_history").collect()) == sorted(before)


def test_empty_feed(spark, scratch, feed):
    tables, archives = feed
    none = {name: df.limit(0) for name, df in tables.items()}
    assert update_history(spark, none, archives.limit(0), f"{scratch}/history-e").count() == 0
