"""Each analysis against its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import duckdb
import pytest

from newswire.plans import jobs
from newswire.plans.oracles import oracle_queries
from tests.compare import assert_same_rows
from tests.conftest import data_dir

TABLES = ("news_events", "mentions", "gkg", "country_regions", "feed_manifest", "feed_archives")
ORACLES = oracle_queries()
FOLDERS = ("sf0.001", "sf0.01", "odd")


def duck_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_reference_sql(spark, name, folder):
    root = f"{data_dir()}/{folder}"
    job = getattr(jobs, f"run_{name}")
    got = job(spark, root).collect()
    want = duck_rows(root, ORACLES[name])
    assert_same_rows(got, want)
