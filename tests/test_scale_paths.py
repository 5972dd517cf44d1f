"""Approximate operators within their bounds, publishing, and the shape of the plans."""

from __future__ import annotations

from newswire.operators import  media, topics
from newswire.plans import jobs
from newswire.plans.inputs import Inputs
from newswire.plans.publish import OUTPUTS, Shared, publish_all
from newswire.functions import list_tokens
from tests.compare import assert_same_rows
from tests.conftest import data_dir
from pyspark.sql import functions as F


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_organizations_approx_bounds(spark):
    g = Inputs.read(spark, f"{data_dir()}/sf0.01").gkg
    tokens = g.select(F.explode(list_tokens("organizations")).alias("o"))
    n = tokens.count()
    exact = {r["o"]: r["c"] for r in tokens.groupBy("o").agg(F.count(F.lit(1)).alias("c")).collect()}
    kth = sorted(exact.values(), reverse=True)[9]
    got = {r["organization"]: r["mentions"] for r in topics.top_organizations_approx(g).collect()}
    assert len(got) == 10
    for org, est in got.items():
        assert abs(est - exact[org]) <= 0.001 * n
    for org, c in exact.items():
        if c > kth + 0.002 * n:
            assert org in got
    # With few counters most names are never counted; those returned are exact, and only names up to n / 20 can be missed.
    few = {r["organization"]: r["mentions"] for r in topics.top_organizations_approx(g, buckets=200, fullest=20).collect()}
    assert len(few) == 10 and all(exact[org] == count for org, count in few.items())
    assert all(org in few for org, c in exact.items() if c > kth + n / 20)


def test_top_organizations_approx_on_flat_input(spark):
    """More organizations than counters, each listed once, still give k rows; one listed often is found among them."""
    flat = spark.range(100_000).select(F.concat(F.lit("org "), F.col("id").cast("string")).alias("organizations"))
    assert [r["mentions"] for r in topics.top_organizations_approx(flat).collect()] == [1] * 10
    often = flat.union(spark.range(300).select(F.lit("often").alias("organizations")))
    assert tuple(topics.top_organizations_approx(often).first()) == ("often", 300)
    assert "Python" not in plan_text(topics.top_organizations_approx(flat))


def test_hours_are_parsed_once_per_group(spark):
    """The time of a mention is parsed above the aggregation, not for every row."""
    plan = plan_text(media.hourly_mentions(Inputs.read(spark, f"{data_dir()}/sf0.001").mentions))
    assert "make_timestamp" in plan[:plan.rindex("HashAggregate")] and "make_timestamp" not in plan[plan.rindex("HashAggregate"):]


def test_source_diversity_approx_within_bounds(spark):
    root = f"{data_dir()}/sf0.01"
    exact = {r["country"]: r for r in jobs.run_source_diversity(spark, root).collect()}
    approx = jobs.run_source_diversity_approx(spark, root).collect()
    assert {r["country"] for r in approx} == set(exact)
    for r in approx:
        e = exact[r["country"]]
        assert r["mentions"] == e["mentions"]
        assert abs(r["outlets"] - e["outlets"]) <= 0.1 * e["outlets"]
        assert abs(r["events"] - e["events"]) <= 0.1 * e["events"]


def test_publish_all_stores_each_output(spark, scratch):
    inputs = Inputs.read(spark, f"{data_dir()}/sf0.001")
    root = f"{scratch}/published"
    first = {r["output_name"]: r["rows"] for r in publish_all(spark, inputs, root).collect()}
    again = {r["output_name"]: r["rows"] for r in publish_all(spark, inputs, root).collect()}
    assert first == again and len(first) == 20
    for name, build in OUTPUTS.items():
        assert_same_rows(spark.sql(f"SELECT * FROM {name}").collect(), build(Shared(inputs)).collect())
    subset = publish_all(spark, inputs, root, only=["media_coverage"]).collect()
    assert [r["output_name"] for r in subset] == ["media_coverage"]
