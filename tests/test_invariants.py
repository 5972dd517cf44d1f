"""Laws that tie the analyses together, and independence from partitioning."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from newswire.functions import time_of
from newswire.operators import  media
from newswire.plans.inputs import Inputs
from tests.conftest import data_dir


def _inputs(spark, folder="sf0.01"):
    return Inputs.read(spark, f"{data_dir()}/{folder}")


def test_first_hour_once_per_timed_event(spark):
    ms = _inputs(spark).mentions
    first = media.first_mention_hour(ms)
    timed = media.hourly_mentions(ms).select("event_id").distinct().count()
    assert first.count() == timed == first.select("event_id").distinct().count()


def _python_time(v):
    s = str(v)
    if v is None or len(s) != 14 or not s.isdigit():
        return None
    try:
        return dt.datetime.strptime(s, "%Y%m%d%H%M%S")
    except ValueError:
        return None


@settings(max_examples=40, deadline=None)
@given(st.lists(st.one_of(st.integers(min_value=10**13 - 10, max_value=10**14 + 10),
                          st.builds(lambda y, mo, d, h, mi, s: int(f"{y:04d}{mo:02d}{d:02d}{h:02d}{mi:02d}{s:02d}"),
                                    st.integers(1970, 2100), st.integers(0, 13), st.integers(0, 32),
                                    st.integers(0, 25), st.integers(0, 61), st.integers(0, 61)),
                          st.none()), min_size=1, max_size=30))
def test_time_keys_match_strict_parsing(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v long")
    got = [r["t"] for r in df.select(time_of("v").alias("t")).collect()]
    assert got == [_python_time(v) for v in values]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.one_of(st.integers(min_value=10**13 - 10, max_value=10**14 + 10),
                          st.builds(lambda y, mo, d, h, mi, s: int(f"{y:04d}{mo:02d}{d:02d}{h:02d}{mi:02d}{s:02d}"),
                                    st.integers(1970, 2100), st.integers(0, 13), st.integers(0, 32),
                                    st.integers(0, 25), st.integers(0, 61), st.integers(0, 61)),
                          st.none()), min_size=1, max_size=30))
def test_hour_prefix_path_equals_row_parsing(spark, values):
    from newswire.functions import hour_of_prefix, hour_prefix, hour_start

    df = spark.createDataFrame([(v,) for v in values], "v long")
    rows = df.select(hour_start(time_of("v")).alias("a"), hour_of_prefix(hour_prefix("v")).alias("b")).collect()
    assert all(r["a"] == r["b"] for r in rows)
