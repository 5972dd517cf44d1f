"""The live mention feed: late mentions are dropped by feed batch, however many batches a trigger reads."""

from __future__ import annotations

import pytest

from newswire.streaming import mentions as live
from tests.rows import mentions

HOUR = 20260301000000
# (feed batch, mention time) of event 1, made up for the test: two rows come after their hour has closed.
ARRIVALS = [(1, 60000), (1, 61000), (2, 100000), (3, 62000), (3, 101500), (4, 95900), (4, 94000), (5, 120000), (6, 111000),
            (6, None), (6, 250000)]
# The watermark before batch 4 is 10:00, so 09:59 is late as well; before batch 6 it is 11:45.
CLOSED = {6: 2, 10: 2}


@pytest.mark.parametrize("triggers", [[{1, 2, 3, 4, 5, 6}], [{1, 2, 3}, {4, 5, 6}], [{k} for k in range(1, 7)]])
def test_late_mentions_do_not_depend_on_triggers(spark, tmp_path, triggers):
    for batches in triggers:
        rows = [{"globaleventid": 1, "batch_ts": HOUR + batch, "mentiontimedate": None if time is None else HOUR + time}
                for batch, time in ARRIVALS if batch in batches]
        part = mentions(spark, rows)
        part.write.mode("append").parquet(f"{tmp_path}/landing")
        feed = spark.readStream.schema(part.schema).parquet(f"{tmp_path}/landing")
        live.breaking_news_stream(feed, f"{tmp_path}/sink", f"{tmp_path}/checkpoint", threshold=2).awaitTermination()
    hours = live.read_closed_hours(spark, f"{tmp_path}/sink").collect()
    assert {(r["event_id"], r["hour"].hour): r["mentions"] for r in hours} == {(1, h): n for h, n in CLOSED.items()}
    assert len(hours) == len(CLOSED)
    assert {r["hour"].hour for r in live.read_alerts(spark, f"{tmp_path}/sink").collect()} == {6, 10}
