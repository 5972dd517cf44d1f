"""Every job runs over the odd tables (nulls, repeated rows, repeated keys) and keeps its columns."""

from __future__ import annotations

import pytest

from newswire.plans import jobs
from tests.conftest import data_dir

JOBS = sorted(name for name in dir(jobs) if name.startswith("run_"))

# Jobs over the odd tables that must return at least one row.
NON_EMPTY = {"run_conflict_heatmap", "run_hourly_mentions", "run_profile_tables", "run_archive_ingest",
             "run_publish_all_results", "run_top_organizations_approx", "run_source_diversity_approx",
             "run_mention_batch_merge", "run_gkg_batch_merge", "run_manifest_routing"}


@pytest.mark.parametrize("name", JOBS)
def test_job_runs(spark, name):
    df = getattr(jobs, name)(spark, f"{data_dir()}/odd")
    rows = df.collect()
    assert len(df.columns) == len(set(df.columns))
    if name in NON_EMPTY:
        assert rows


def test_command_line_stores_a_result(spark, scratch):
    from newswire.__main__ import available, main

    assert "conflict_heatmap" in available()
    out = f"{scratch}/cli"
    assert main(["conflict_heatmap", f"{data_dir()}/sf0.001", "--out", out]) == 0
    stored = spark.read.parquet(f"{out}/conflict_heatmap")
    assert stored.count() == jobs.run_conflict_heatmap(spark, f"{data_dir()}/sf0.001").count()
