"""Name network, forecasts and outlet pairs against dense or brute-force versions."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from newswire.operators import forecast, network, outlets
from newswire.operators.record import DAILY_RECORD_SQL, daily_country_record
from newswire.sources.tables import read_table
from tests import rows
from tests.compare import assert_same_rows
from tests.conftest import data_dir
from tests.test_oracles import TABLES
import duckdb


def dense_scores(documents: list[set], damping: float = 0.85) -> dict:
    """Names, their documents, links and exact scores, from all pairs."""
    weights = Counter(pair for names in documents for pair in combinations(sorted(names), 2))
    linked = sorted({name for pair in weights for name in pair})
    at = {name: k for k, name in enumerate(linked)}
    matrix = np.zeros((len(linked),) * 2)
    for (a, b), n in weights.items():
        matrix[at[a], at[b]] = matrix[at[b], at[a]] = n
    score = np.linalg.solve(np.eye(len(linked)) - damping * matrix / matrix.sum(axis=0), np.full(len(linked), (1 - damping) / len(linked)))
    return {name: (sum(name in d for d in documents), int((matrix[k] > 0).sum()), score[k]) for name, k in at.items()}


def test_key_players_equal_a_dense_solution(spark):
    rng = np.random.default_rng(3)
    lists = [(";".join(f"p{n}" for n in rng.zipf(1.6, rng.integers(0, 9)) if n < 60), "o1;o2;;o1" if k % 7 == 0 else None) for k in range(80)]
    lists += [("long;" + ";".join(f"only{k}" for k in range(300)), "o1"), ("alone", None), (None, None), (" p1;P1", "p1")]
    gkg = rows.gkg(spark, [{"persons": p, "organizations": o} for p, o in lists])
    documents = [{("person", n) for n in (p or "").split(";") if n} | {("organization", n) for n in (o or "").split(";") if n} for p, o in lists]
    want = dense_scores(documents)
    got = {(r["kind"], r["name"]): (r["documents"], r["links"], r["score"]) for r in network.key_players(gkg.union(gkg.limit(9))).collect()}
    assert got.keys() == want.keys()
    assert all(got[n][:2] == want[n][:2] and got[n][2] == pytest.approx(want[n][2], rel=1e-3) for n in want)
    assert sum(score for *_, score in got.values()) == pytest.approx(1, rel=1e-3)
    assert network.key_players(gkg.limit(0)).count() == 0


def test_events_with_many_outlets_are_cut_into_blocks(spark):
    mentions = read_table(spark, f"{data_dir()}/sf0.001", "mentions")
    assert_same_rows(outlets.outlet_lead_lag(mentions, block=7).collect(), outlets.outlet_lead_lag(mentions).collect())


def forecasts(ev) -> dict:
    return {(r["day"], r["country"]): r for r in forecast.conflict_forecast(ev).collect()}


def test_forecasts_use_earlier_days_only(spark):
    ev = read_table(spark, f"{data_dir()}/sf0.01", "news_events")
    before = forecasts(ev)
    days = sorted({day for day, _ in before})
    cut = int(days[3].strftime("%Y%m%d"))
    later = F.col("sqldate") >= cut
    # Later days get other scores, countries and tones; the last day stays the same.
    changed = forecasts(ev.withColumns({"goldsteinscale": F.when(later, F.lit(-1.0)).otherwise(F.col("goldsteinscale")),
                                        "avgtone": F.when(later, F.lit(50.0)).otherwise(F.col("avgtone"))}))
    assert changed.keys() == before.keys() and len(days) == 8
    for (day, country), row in before.items():
        if day <= days[3]:
            other = changed[day, country]
            assert other["forecast"] == pytest.approx(row["forecast"], abs=1e-9)
            assert other["forecast_without_tone"] == pytest.approx(row["forecast_without_tone"], abs=1e-9)
    untoned = forecasts(ev.withColumn("avgtone", F.lit(None).cast("double")))
    assert all(untoned[k]["forecast_without_tone"] == pytest.approx(r["forecast_without_tone"], abs=1e-9) for k, r in before.items())


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_forecasts_beat_the_previous_day(spark, folder):
    ev = read_table(spark, f"{data_dir()}/{folder}", "news_events")
    errors = forecast.forecast_errors(forecast.conflict_forecast(ev)).first()
    assert max(errors["forecast_error"], errors["forecast_without_tone_error"]) <= errors["previous_conflicts_error"]


def test_forecasts_of_steady_and_missing_series(spark):
    steady = [{"sqldate": 20260101 + k, "actiongeo_countrycode": "US", "goldsteinscale": -2.0, "avgtone": float(k)} for k in range(30)]
    got = forecasts(rows.events(spark, steady))
    assert len(got) == 8 and all(r["forecast"] == r["forecast_without_tone"] == 1 for r in got.values())
    assert not forecasts(rows.events(spark, steady[:5])) and not forecasts(rows.events(spark, []))


def test_daily_record_matches_its_sql(spark):
    con = duckdb.connect()
    unique = {"news_events": "DISTINCT ON (globaleventid) *", "mentions": "DISTINCT * EXCLUDE (batch_ts)", "gkg": "DISTINCT ON (gkgrecordid) *"}
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT {unique.get(t, '*')} FROM read_parquet('{data_dir()}/sf0.01/{t}.parquet')")
    ev, mentions, gkg = (read_table(spark, f"{data_dir()}/sf0.01", t) for t in unique)
    got = daily_country_record(ev.dropDuplicates(["globaleventid"]), mentions.drop("batch_ts").distinct(), gkg.dropDuplicates(["gkgrecordid"]))
    assert_same_rows(got.collect(), con.execute(DAILY_RECORD_SQL).fetchall())
