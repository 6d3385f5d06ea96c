"""Early, on-time and late panes, and lateness bounds, on a small replayed stream.

Times are minutes after 2024-01-01 00:00 UTC; team 99 only moves event time.
Batch 5's row is for a window whose lateness has expired, so it is dropped.
"""

import pytest

from scorestream.plans import streams
from tests.conftest import rows

BASE = 1704067200000
MIN = 60_000

# (batch_no, team, score, minute)
ARRIVALS = [
    (0, 10, 5, 10),
    (1, 10, 7, 30),
    (2, 99, 0, 60),
    (3, 10, 3, 20),
    (3, 99, 0, 179),
    (4, 10, 2, 25),
    (4, 99, 0, 180),
    (5, 10, 100, 40),
]


def arrivals(spark, data=ARRIVALS):
    return spark.createDataFrame(
        [(i, 1000 + team, team, score, BASE + minute * MIN, b) for i, (b, team, score, minute) in enumerate(data)],
        "delivery_id long, user_id long, team_id int, score int, ts_ms long, batch_no int",
    )


def team10(df):
    out = df.where("team_id = 10 AND window_start_ms = %d" % BASE)
    return [(r.batch_no, r.pane_index, r.timing, r.score) for r in out.orderBy("pane_index").collect()]


ACCUMULATING = [(0, 0, "EARLY", 5), (1, 1, "EARLY", 12), (3, 2, "ON_TIME", 12), (3, 3, "LATE", 15), (4, 4, "LATE", 17)]
DISCARDING = [(0, 0, "EARLY", 5), (1, 1, "EARLY", 7), (3, 2, "ON_TIME", 0), (3, 3, "LATE", 3), (4, 4, "LATE", 2)]


@pytest.mark.parametrize("mode,expected", [("accumulating", ACCUMULATING), ("discarding", DISCARDING)])
def test_pane_log(spark, mode, expected):
    assert team10(streams.replayed_window_panes(arrivals(spark), "t_pane_log", mode)) == expected


@pytest.mark.parametrize("mode,expected", [("accumulating", ACCUMULATING), ("discarding", DISCARDING)])
def test_processor_panes(spark, mode, expected):
    assert team10(streams.replayed_processor_panes(arrivals(spark), "t_processor", mode)) == expected


def test_first_row_late_has_no_on_time(spark):
    data = [r for r in ARRIVALS if r[0] >= 2]
    panes = team10(streams.replayed_window_panes(arrivals(spark, data), "t_late_first", "accumulating"))
    assert panes == [(3, 0, "LATE", 3), (4, 1, "LATE", 5)]


def test_lateness_bounded_totals_drop_expired_window(spark):
    out = streams.replayed_lateness_bounded_totals(arrivals(spark), "t_bounded")
    assert rows(out.where("team_id = 10").select("window_start_ms", "score")) == [(BASE, 17)]


def test_pane_log_matches_processor_on_feed_sample(spark, data_root):
    import os

    from pyspark.sql import functions as F

    feed = spark.read.parquet(os.path.join(data_root, "sf0.001", "score_feed.parquet"))
    sample = feed.where(F.col("batch_no") < 60)
    a = streams.replayed_window_panes(sample, "t_cmp_log", "accumulating")
    b = streams.replayed_processor_panes(sample, "t_cmp_proc", "accumulating")
    assert rows(a) == rows(b)
