"""Replayed streams: staging in shards, resuming after a stop, and session settings."""

import pytest
from pyspark.sql import functions as F

from scorestream.operators import totals
from scorestream.plans import streams
from scorestream.sources.replay import ROWS_PER_TASK, replay_stream, stage_arrivals, staged_rows, state_partitions
from scorestream.sources.tables import number_table
from scorestream.streaming import runner, windows
from tests.conftest import rows
from tests.test_panes import arrivals

# What the arrivals of test_panes add up to per user (1000 + team).
USER_TOTALS = [(1010, 117), (1099, 0)]


@pytest.fixture
def feed(spark, tmp_path):
    arrivals(spark).write.parquet(f"{tmp_path}/in/score_feed.parquet")
    return f"{tmp_path}/in"


@pytest.mark.parametrize("shards", [1, 4])
def test_a_micro_batch_is_one_arrival_batch_in_any_number_of_shards(spark, tmp_path, shards):
    staged = stage_arrivals(arrivals(spark), "batch_no", f"{tmp_path}/arrivals", shards)
    seen = {}
    runner.drain(
        replay_stream(spark, staged), f"{tmp_path}/ck", "append",
        lambda df, batch_id: seen.update({batch_id: sorted(r.delivery_id for r in df.collect())}), partitions=2,
    )
    assert seen == {0: [0], 1: [1], 2: [2], 3: [3, 4], 4: [5, 6], 5: [7]}
    assert staged_rows(spark, staged).count() == 8


def test_a_stopped_run_goes_on_where_it_ended(spark, feed, tmp_path, monkeypatch):
    writer = runner.batch_folder_writer

    def failing(output, *args):
        def write(df, batch_id):
            if batch_id == 3:
                raise RuntimeError("stopped for the test")
            writer(output, *args)(df, batch_id)

        return write

    monkeypatch.setattr(runner, "batch_folder_writer", failing)
    with pytest.raises(Exception, match="stopped for the test"):
        streams.running_totals(spark, feed, run=f"{tmp_path}/run")
    monkeypatch.setattr(runner, "batch_folder_writer", writer)
    assert rows(streams.running_totals(spark, feed, run=f"{tmp_path}/run")) == USER_TOTALS


def test_a_stopped_file_sink_gives_each_window_once(spark, feed, tmp_path):
    first = rows(streams.final_window_totals(spark, feed, run=f"{tmp_path}/run"))
    assert first and rows(streams.final_window_totals(spark, feed, run=f"{tmp_path}/run")) == first


def test_values_at_the_edge_of_their_types(spark):
    made = spark.createDataFrame([(1, 2147483647, 5, 900719925474099999)], "user_id long, team_id int, score int, ts_ms long")
    assert rows(totals.totals_with_attributes(made)) == [(1, 2147483647, 5, 900719925474099999)]
    assert rows(totals.window_totals(made, size_ms=20_000).select("window_start_ms")) == [(900719925474080000,)]


def test_small_micro_batches_are_dealt_over_all_cores(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    staged = stage_arrivals(spark.range(2 * ROWS_PER_TASK).withColumn("batch_no", F.lit(0)), "batch_no", f"{tmp_path}/arrivals")
    assert staged.shards == state_partitions(spark, staged) == min(cores, 2)


def test_event_time_marks_are_part_of_the_plan(spark):
    events = spark.range(3).selectExpr("id as batch_no", "id * 1000 as ts_ms")
    in_time = windows.admitted(events, [(0, None), (1, 0), (2, 5000)], "batch_no", 1000)
    assert "ExistingRDD" not in in_time._jdf.queryExecution().executedPlan().toString()
    assert rows(in_time) == [(0, 0), (1, 1000)]
    assert rows(number_table(spark, [], "batch_no int, m_ms long")) == []
