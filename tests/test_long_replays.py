"""Replays that take several arrival batches per micro-batch, with made-up rows."""

import pytest

from scorestream.plans import streams
from tests.conftest import rows
from tests.test_panes import ACCUMULATING, BASE, MIN, arrivals, team10
from tests.test_upserts import log

HOUR = 60 * MIN


@pytest.fixture
def feed(spark, tmp_path):
    arrivals(spark).write.parquet(f"{tmp_path}/in/score_feed.parquet")
    return f"{tmp_path}/in", f"{tmp_path}/run"


def micro_batches(run):
    return len([p for p in (run / "checkpoint" / "commits").iterdir() if p.name.isdigit()])


def test_rows_dropped_for_lateness(spark, feed):
    assert rows(streams.late_drop_report(spark, feed[0])) == [(10, BASE, BASE + HOUR, 1, 100)]


def test_final_windows(spark, feed):
    want = [(10, BASE, BASE + HOUR, 12), (99, BASE + HOUR, BASE + 2 * HOUR, 0), (99, BASE + 2 * HOUR, BASE + 3 * HOUR, 0)]
    assert rows(streams.final_window_totals(spark, *feed)) == want


def test_panes_of_each_arrival_batch(spark):
    assert team10(streams.replayed_window_panes(arrivals(spark), "t_panes_together")) == ACCUMULATING
