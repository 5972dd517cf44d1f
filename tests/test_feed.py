"""Raw feed handling: archives, update list, retention, merges and sinks."""

from __future__ import annotations

import datetime as dt
import io
import zipfile
from datetime import timedelta

from newswire.sources import archives, checks, merge, retention
from newswire.sources.manifest import route_manifest
from newswire.sources.schemas import FEED_MANIFEST
from tests import rows as R


def _zip(name: str, text: bytes) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr(name, text)
    return buf.getvalue()


def _mention_line(*fields: str) -> str:
    cells = list(fields) + [""] * (16 - len(fields))
    return "\t".join(cells)


def test_archive_binding_and_quarantine(spark, scratch):
    # Made-up feed lines: odd values, an invalid UTF-8 byte, a short and a wide row.
    good = _mention_line("5", "20260301000000", "20260301000500", "1", "NA", '"', "", "x12")
    odd_bytes = _mention_line("6", "20260301000000", "20260301000600", "1", "caf\udce9").encode(
        "utf-8", "surrogateescape")
    short = "7\t20260301000000"
    wide = _mention_line("8") + "\textra"
    content = (good.encode() + b"\r\n" + odd_bytes + b"\n" + short.encode() + b"\n" + wide.encode() + b"\n")
    name = "20260301001500.mentions.CSV.zip"
    arch = spark.createDataFrame([(name, _zip("20260301001500.mentions.CSV", content))],
                                 "archive_name string, content binary")
    out = f"{scratch}/feed_test"
    report = archives.archive_ingest(spark, arch, out).collect()
    assert [(r["target_table"], r["batch_ts"], r["lines"], r["accepted"], r["rejected"]) for r in report] == [
        ("mentions", 20260301001500, 4, 2, 2)]
    stored = archives.read_loaded(spark, out, "mentions").orderBy("globaleventid").collect()
    first = stored[0]
    assert (first["globaleventid"], first["mentionsourcename"], first["mentionidentifier"],
            first["sentenceid"], first["actor1charoffset"], first["batch_ts"]) == (5, "NA", '"', None, None,
                                                                                  20260301001500)
    assert stored[1]["mentionsourcename"] == "caf�"
    rejects = sorted((r["line_number"], r["field_count"]) for r in archives.read_rejects(spark, out).collect())
    assert rejects == [(3, 2), (4, 17)]
    again = archives.archive_ingest(spark, arch, out)
    assert again.count() == 1 and archives.read_loaded(spark, out, "mentions").count() == 2


def test_reloads_and_second_archives_lose_nothing(spark, scratch):
    """Lines are made up for the test."""
    def load(name, *lines):
        content = _zip("x.csv", "".join(line + "\n" for line in lines).encode())
        return archives.archive_ingest(spark, spark.createDataFrame([(name, content)], "archive_name string, content binary"), out)

    def ids():
        return sorted(r[0] for r in archives.read_loaded(spark, out, "mentions").select("globaleventid").collect())

    out = f"{scratch}/reloads"
    first, second = "20260301001500.mentions.CSV.zip", "20260301001500.translation.mentions.CSV.zip"
    load(first, "1" + "\t" * 15)
    load(second, "2" + "\t" * 15, "short")
    assert ids() == [1, 2] and archives.read_report(spark, out).count() == 2
    load(first, "now too short")
    load(second, "2" + "\t" * 15)
    assert ids() == [2]
    assert [r["archive_name"] for r in archives.read_rejects(spark, out).collect()] == [first]
    load(first, "3" + "\t" * 15)
    assert ids() == [2, 3] and archives.read_rejects(spark, out).isEmpty()


def test_unreadable_archive_is_quarantined(spark, scratch):
    out = f"{scratch}/broken"
    name = "20260301001500.gkg.csv.zip"
    broken = spark.createDataFrame([(name, b"not a zip")], "archive_name string, content binary")
    report = archives.archive_ingest(spark, broken, out).first()
    assert (report["lines"], report["accepted"], report["rejected"]) == (0, 0, 1)
    assert [(r["archive_name"], r["line_number"]) for r in archives.read_rejects(spark, out).collect()] == [(name, 0)]


def test_manifest_routing(spark):
    # Made-up update-list lines.
    lines = [("10  abc http://h/v2/20260301000000.export.CSV.zip\r",),
             ("11 def http://h/v2/20260301000000.translation.export.CSV.zip",),
             ("12 aaa http://h/v2/20260301000000.MENTIONS.CSV.zip",),
             ("x bbb http://h/v2/20260301000000.gkg.csv.zip",),
             ("cfcd http://h/v2/",),
             ("13 ccc http://h/v2/other.zip",)]
    df = spark.createDataFrame([(l, dt.datetime(2026, 3, 1)) for (l,) in lines], FEED_MANIFEST)
    got = [(r["size"], r["checksum"], r["target_table"]) for r in route_manifest(df).collect()]
    assert sorted(got, key=str) == sorted([(10, "abc", "events"), (11, "def", "events"),
                                           (12, "aaa", "mentions"), (None, "bbb", "gkg")], key=str)


def test_archive_manifest_check(spark):
    body = _zip("a.csv", b"x\n")
    arch = spark.createDataFrame([("20260301000000.gkg.csv.zip", body), ("unlisted.gkg.csv.zip", body)],
                                 "archive_name string, content binary")
    import hashlib
    md5 = hashlib.md5(body).hexdigest().upper()
    manifest = spark.createDataFrame(
        [(f"{len(body)} {md5} http://h/20260301000000.gkg.csv.zip", dt.datetime(2026, 3, 1)),
         (f"1 {md5} http://h/20260301000000.gkg.csv.zip", dt.datetime(2026, 3, 1))], FEED_MANIFEST)
    got = {r["archive_name"]: (r["listed"], r["listings"], r["size_ok"], r["checksum_ok"])
           for r in checks.archive_manifest_check(arch, route_manifest(manifest)).collect()}
    assert got == {"20260301000000.gkg.csv.zip": (True, 2, True, True),
                   "unlisted.gkg.csv.zip": (False, 0, False, False)}


def test_retention_keeps_boundary(spark):
    ev = R.events(spark, [{"batch_ts": b} for b in (20260301100000, 20260301090000, 20260301085900,
                                                     20260301103000)])
    kept = retention.retain_recent(ev, 20260301100000, timedelta(hours=1))
    assert sorted(r["batch_ts"] for r in kept.collect()) == [20260301090000, 20260301100000, 20260301103000]


def test_region_lookup_check(spark):
    regions = R.regions(spark, [("AX", "Europe"), ("AX", "Asia"), ("AXX", "Asia"), ("ax", "Asia"),
                                ("BX", "Asia"), ("BX", "Asia")])
    got = sorted(tuple(r) for r in checks.region_lookup_check(regions).collect())
    assert got == [("AX", "several regions", 2), ("AXX", "malformed", 1), ("ax", "malformed", 1)]


def test_mention_merge_is_idempotent_and_order_free(spark, scratch):
    a = R.mentions(spark, [{"globaleventid": 1, "mentiontimedate": 20260301000000, "batch_ts": 20260301001500},
                           {"globaleventid": 2, "batch_ts": 20260301001500}])
    b = R.mentions(spark, [{"globaleventid": 1, "mentiontimedate": 20260301000000, "batch_ts": 20260301000000},
                           {"globaleventid": 3, "batch_ts": 20260301000000}])
    one = merge.merge_into(spark, a, f"{scratch}/m1", "mentions")
    one = merge.merge_into(spark, b, f"{scratch}/m1", "mentions")
    one = merge.merge_into(spark, a, f"{scratch}/m1", "mentions").collect()
    two = merge.merge_into(spark, b.unionByName(a), f"{scratch}/m2", "mentions").collect()
    key = sorted((r["globaleventid"], r["batch_ts"]) for r in one)
    assert key == sorted((r["globaleventid"], r["batch_ts"]) for r in two)
    assert key == [(1, 20260301000000), (2, 20260301001500), (3, 20260301000000)]


def test_gkg_merge_keeps_latest_batch(spark, scratch):
    g = R.gkg(spark, [{"gkgrecordid": "x", "themes": "old", "batch_ts": 1},
                      {"gkgrecordid": "x", "themes": "new", "batch_ts": 2},
                      {"gkgrecordid": "x", "themes": "new", "batch_ts": 2}])
    merged = merge.merge_into(spark, g, f"{scratch}/g1", "gkg")
    merged = merge.merge_into(spark, g, f"{scratch}/g1", "gkg").collect()
    assert [(r["gkgrecordid"], r["themes"], r["batch_ts"]) for r in merged] == [("x", "new", 2)]


def _brute_lines(content: bytes) -> list[str]:
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        text = zf.read(zf.namelist()[0]).decode("utf-8", errors="replace")
    pieces = text.split("\n")
    if pieces and pieces[-1] == "":
        pieces = pieces[:-1]
    return [p[:-1] if p.endswith("\r") else p for p in pieces]


def test_archive_ingest_matches_brute_force(spark, scratch):
    import pyarrow.parquet as pq

    from newswire.plans import jobs
    from tests.conftest import data_dir

    widths = {".export.csv.zip": ("news_events", 61), ".mentions.csv.zip": ("mentions", 16),
              ".gkg.csv.zip": ("gkg", 27)}
    for folder in ("sf0.001", "odd"):
        root = f"{data_dir()}/{folder}"
        want, rejects = [], []
        for row in pq.read_table(f"{root}/feed_archives.parquet").to_pylist():
            name = row["archive_name"]
            table, width = next(v for k, v in widths.items() if name.lower().endswith(k))
            lines = _brute_lines(row["content"])
            bad = [(name, i + 1, table, line.count("\t") + 1, line) for i, line in enumerate(lines)
                   if line.count("\t") + 1 != width]
            rejects += bad
            want.append((name, table, int(name[:14]), len(lines), len(lines) - len(bad), len(bad)))
        assert sorted(tuple(r) for r in jobs.run_archive_ingest(spark, root).collect()) == sorted(want)
        assert sorted(tuple(r) for r in jobs.run_feed_line_rejects(spark, root).collect()) == sorted(rejects)


def test_read_regions_from_csv_with_header(spark, scratch):
    from newswire.sources.tables import read_regions

    path = f"{scratch}/regions.csv"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("country_code,region_mundo\nAX,Europe\nBX,Asia\n")
    assert sorted(tuple(r) for r in read_regions(spark, path).collect()) == [("AX", "Europe"), ("BX", "Asia")]


def test_retained_views_hide_expired_batches(spark):
    ev = R.events(spark, [{"batch_ts": b} for b in (20260301100000, 20260301085900)])
    ms = R.mentions(spark, [{"globaleventid": 1, "batch_ts": 20260301094500}])
    retention.expose_retained(spark, {"news_events": ev, "mentions": ms})
    assert [r[0] for r in spark.sql("SELECT batch_ts FROM news_events").collect()] == [20260301100000]
    assert spark.sql("SELECT count(*) FROM mentions").first()[0] == 1
    spark.catalog.dropTempView("news_events")
    spark.catalog.dropTempView("mentions")


def test_listed_archives_selects_routed_files(spark):
    from newswire.sources.manifest import listed_archives

    arch = spark.createDataFrame([("20260301000000.gkg.csv.zip", b"x"), ("stray.gkg.csv.zip", b"y")],
                                 "archive_name string, content binary")
    # Made-up update-list lines; one names the first archive twice.
    manifest = spark.createDataFrame(
        [("1 a http://h/20260301000000.gkg.csv.zip", dt.datetime(2026, 3, 1)),
         ("1 a http://h/20260301000000.gkg.csv.zip", dt.datetime(2026, 3, 1)),
         ("1 a http://h/other.export.CSV.zip", dt.datetime(2026, 3, 1))], FEED_MANIFEST)
    got = [r["archive_name"] for r in listed_archives(arch, route_manifest(manifest)).collect()]
    assert got == ["20260301000000.gkg.csv.zip"]
