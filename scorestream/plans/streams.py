"""Streaming jobs, run as drains over replayed recordings of the stored tables.

Each job stages its input once, drains the stream
through the operator with a checkpoint under the session's checkpoint root,
and returns the job's final output read back from its sink.  The same operator
functions run unchanged on live sources.  A job given the folder of an earlier
``run`` that was stopped goes on where that one ended.

Arrival batches:

* the typed feed arrives in ``batch_no`` order;
* raw log lines arrive by file, in hourly batches of the file's modification
  time (``log_files.modified_at``).

A long replay takes several arrival batches per micro-batch.  Results do not depend on how
many: lateness, event time and updates are worked out for each arrival batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from scorestream.functions.grammar import valid_feed_row
from scorestream.functions.render import render_event
from scorestream.functions.timefn import event_time_of, window_start_of
from scorestream.operators import ingest
from scorestream.session import prepare_session, scratch_dir
from scorestream.sources.lines import lines_with_arrival_hour
from scorestream.sources.replay import StagedArrivals, replay_stream, stage_arrivals, staged_rows, state_partitions
from scorestream.sources.tables import SCORE_FEED, number_table, read_table
from scorestream.sources.versions import VersionedTable
from scorestream.streaming import runner, windows
from scorestream.streaming.pane_log import assemble_panes, pane_update_stream, running_updates
from scorestream.streaming.panes import window_panes
from scorestream.streaming.watermark import BatchWatermark

HOUR_MS = 3_600_000
TWENTY_SECONDS_MS = 20_000
LATENESS_MS = 7_200_000
# Arrival hours of log files count from the start of the recorded span,
# 2024-06-03 00:00 UTC, in epoch milliseconds.
SPAN_START_MS = 1717372800000


# --- staging -------------------------------------------------------------------


def _stage(df: DataFrame, batch_column: str, run: str, together: bool = True) -> StagedArrivals:
    prepare_session(df.sparkSession)
    return stage_arrivals(df, batch_column, f"{run}/arrivals", together=together)


def stage_feed(spark: SparkSession, folder: str, run: str) -> StagedArrivals:
    """The typed feed, staged for replay in ``batch_no`` order."""
    return _stage(read_table(spark, folder, SCORE_FEED), "batch_no", run)


def stage_lines(spark: SparkSession, folder: str, run: str) -> StagedArrivals:
    """Raw lines, staged for replay in hourly batches of their file's arrival."""
    lines = lines_with_arrival_hour(spark, folder, SPAN_START_MS, "batch_index")
    return _stage(lines, "batch_index", run)


def valid_rows(feed: DataFrame) -> DataFrame:
    return feed.where(valid_feed_row())


def _marks_before(batches, peaks: dict[int, int | None], reached: int | None = None) -> list[tuple[int, int | None]]:
    """``(batch, highest event time before it)`` in ascending order, from each batch's own highest."""
    marks = []
    for batch in sorted(batches):
        marks.append((batch, reached))
        reached = max((v for v in (reached, peaks.get(batch)) if v is not None), default=None)
    return marks


def event_time_marks(spark: SparkSession, staged: StagedArrivals, parse) -> list[tuple[int, int | None]]:
    """For each arrival batch, the highest event time of those before it; ``parse`` gives valid events."""
    peaks = parse(staged_rows(spark, staged)).groupBy(staged.batch_column).agg(F.max("ts_ms"))
    return _marks_before(staged.batch_values, {batch: peak for batch, peak in peaks.collect()})


def drain_final_windows(spark: SparkSession, staged: StagedArrivals, run: str, parse, size_ms: int, carry=None, finish=None, **sink) -> None:
    """Streams the final team totals of the windows that event time has closed before the last arrival batch.

    ``finish`` turns them into what the sink takes; ``sink`` is passed to :func:`runner.drain`.
    """
    marks = event_time_marks(spark, staged, parse)
    events = parse(replay_stream(spark, staged))
    events = windows.admitted(events, marks, staged.batch_column, size_ms)
    totals = windows.final_window_totals(events, "team_id", "score", size_ms, carry=carry)
    closed = totals.where(F.col("window_end_ms") <= F.lit(marks[-1][1] if marks else None).cast("bigint"))
    # One more micro-batch without input gives the windows that the last ones closed.
    closing = {"spark.sql.streaming.noDataMicroBatches.enabled": "true"}
    partitions = state_partitions(spark, staged)
    runner.drain(finish(closed) if finish else closed, f"{run}/checkpoint", "append", settings=closing, partitions=partitions, **sink)


def drain_running_totals(spark: SparkSession, staged: StagedArrivals, run: str, parse, carry: str | None = None) -> DataFrame:
    """All-time user totals.  ``run/updates`` gets those of the users that each arrival batch touches."""
    columns = ["user_id", "team_id", "score", "ts_ms"] if carry else ["user_id", "score"]
    schema = "user_id long, team_id int, score long, ts_ms long" if carry else "user_id long, score long"
    table = VersionedTable(spark, f"{run}/totals", schema, schema)

    def add(events: DataFrame, batch_id: int) -> None:
        stored = table.read(table.version(before=batch_id))
        after = windows.running_totals(events, stored, staged.batch_column, "user_id", "score", carry).persist()
        try:
            touched = after.where(F.col(staged.batch_column).isNotNull()).drop("is_last")
            runner.batch_folder_writer(f"{run}/updates")(touched, batch_id)
            table.replace(after.where("is_last").select(columns), batch_id)
        finally:
            after.unpersist()

    stream = parse(replay_stream(spark, staged))
    runner.drain(stream, f"{run}/checkpoint", "append", add, partitions=state_partitions(spark, staged))
    return table.read(table.version())


def _final_updates(spark: SparkSession, output: str, keys: list[str]) -> DataFrame:
    return runner.latest_per_key(runner.read_batches(spark, output), keys).drop("batch_id")


# --- feed: built-in event-time operators --------------------------------------------


def replayed_lateness_bounded_totals(arrivals: DataFrame, name: str) -> DataFrame:
    """Lateness-bounded hourly team totals over typed events with a ``batch_no``."""
    spark = arrivals.sparkSession
    run = scratch_dir(spark, name)
    staged = _stage(arrivals, "batch_no", run)
    valid = valid_rows(replay_stream(spark, staged))
    in_time = windows.admitted(valid, event_time_marks(spark, staged, valid_rows), "batch_no", HOUR_MS, LATENESS_MS)
    stream = windows.lateness_bounded_totals(in_time, "team_id", "score", HOUR_MS, LATENESS_MS)
    partitions = state_partitions(spark, staged)
    runner.drain(stream, f"{run}/checkpoint", "update", runner.batch_folder_writer(f"{run}/updates"), partitions=partitions)
    return _final_updates(spark, f"{run}/updates", ["team_id", "window_start_ms"])


def lateness_bounded_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Streamed hourly team totals admitting rows up to 120 minutes late."""
    return replayed_lateness_bounded_totals(read_table(spark, folder, SCORE_FEED), "lateness_bounded_totals")


def final_window_totals(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Streamed final hourly team totals, each window reported once after it closes."""
    run = run or scratch_dir(spark, "final_window_totals")
    staged = stage_feed(spark, folder, run)
    drain_final_windows(spark, staged, run, valid_rows, HOUR_MS, path=f"{run}/windows")
    return spark.read.parquet(f"{run}/windows")


def running_totals(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Streamed all-time user totals, updated for the users each batch touches."""
    run = run or scratch_dir(spark, "running_totals")
    staged = stage_feed(spark, folder, run)
    return drain_running_totals(spark, staged, run, valid_rows)


# --- feed: per-batch sinks that track event time themselves --------------------------


def _drain_tracked(spark: SparkSession, staged: StagedArrivals, run: str, handle) -> None:
    """Streams the feed to ``handle``, each row with ``m_ms``: the highest event time before its arrival batch.

    Only valid feed rows move event time.
    """
    tracker = BatchWatermark(spark, f"{run}/event_time")

    def sink(df: DataFrame, batch_id: int) -> None:
        df = df.persist()
        try:
            peaks = dict(df.groupBy("batch_no").agg(F.max(F.when(valid_feed_row(), F.col("ts_ms")))).collect())
            before, _ = tracker.advance(batch_id, max((peak for peak in peaks.values() if peak is not None), default=None))
            marks = number_table(df.sparkSession, _marks_before(peaks, peaks, before), "batch_no int, m_ms long")
            handle(df.join(F.broadcast(marks), "batch_no"), batch_id)
        finally:
            df.unpersist()

    stream = replay_stream(spark, staged)
    runner.drain(stream, f"{run}/checkpoint", "append", sink, partitions=state_partitions(spark, staged))


def watermark_progress(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Per arrival batch: rows, valid rows, event time so far and rows behind it."""
    run = run or scratch_dir(spark, "watermark_progress")
    staged = stage_feed(spark, folder, run)
    out = f"{run}/progress"

    def handle(df: DataFrame, batch_id: int) -> None:
        valid = valid_feed_row()
        behind = valid & (F.col("ts_ms") < F.col("m_ms"))
        reached = F.greatest(F.max("m_ms"), F.max(F.when(valid, F.col("ts_ms"))))
        stats = df.groupBy("batch_no").agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(valid, 1)).alias("valid_rows"),
            F.count(F.when(behind, 1)).alias("behind_rows"),
            reached.alias("max_ts_ms"),
        )
        runner.batch_folder_writer(out)(stats, batch_id)

    _drain_tracked(spark, staged, run, handle)
    return runner.read_batches(spark, out).select(
        F.col("batch_no").cast("int"), "rows", "valid_rows", "max_ts_ms", "behind_rows"
    )


def _lateness_side_output(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Rows the 120-minute lateness bound drops, with the M that dropped them."""
    run = _run_lateness_side_output(spark, folder, name)
    return runner.read_batches(spark, f"{run}/dropped").drop("batch_id")


def _run_lateness_side_output(spark: SparkSession, folder: str, name: str) -> str:
    run = scratch_dir(spark, name)
    staged = stage_feed(spark, folder, run)
    out = f"{run}/dropped"

    def handle(df: DataFrame, batch_id: int) -> None:
        window_end = window_start_of(F.col("ts_ms"), HOUR_MS) + F.lit(HOUR_MS)
        dropped = df.where(valid_feed_row() & (window_end + F.lit(LATENESS_MS) <= F.col("m_ms")))
        rows = dropped.select(
            "delivery_id",
            "user_id",
            "team_id",
            "score",
            "ts_ms",
            F.col("batch_no").cast("int").alias("batch_no"),
            window_start_of(F.col("ts_ms"), HOUR_MS).alias("window_start_ms"),
            "m_ms",
        )
        runner.batch_folder_writer(out)(rows, batch_id)

    _drain_tracked(spark, staged, run, handle)
    return run


def dropped_late_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Side output: every valid feed row the lateness bound drops."""
    return _lateness_side_output(spark, folder, "dropped_late_rows")


def late_drop_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per team and hour window: rows and score dropped by the lateness bound."""
    dropped = _lateness_side_output(spark, folder, "late_drop_report")
    return dropped.groupBy("team_id", "window_start_ms").agg(
        F.count(F.lit(1)).alias("dropped_rows"),
        F.sum(F.col("score").cast("bigint")).alias("dropped_score"),
    ).select(
        "team_id",
        "window_start_ms",
        (F.col("window_start_ms") + F.lit(HOUR_MS)).alias("window_end_ms"),
        "dropped_rows",
        "dropped_score",
    )


def ingest_score_feed(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Append valid feed rows per batch to an events table; quarantine the rest."""
    run = run or scratch_dir(spark, "ingest_score_feed")
    staged = stage_feed(spark, folder, run)

    def sink(df: DataFrame, batch_id: int) -> None:
        df = df.persist()
        try:
            ok = valid_feed_row()
            events = df.where(ok).select(
                "delivery_id",
                "user_id",
                "team_id",
                "score",
                "ts_ms",
                F.col("batch_no").cast("int").alias("batch_no"),
                event_time_of(F.col("ts_ms")).alias("event_time"),
            )
            runner.batch_folder_writer(f"{run}/events")(events, batch_id)
            runner.batch_folder_writer(f"{run}/quarantine")(df.where(~ok), batch_id)
        finally:
            df.unpersist()

    stream = replay_stream(spark, staged)
    runner.drain(stream, f"{run}/checkpoint", "append", sink, partitions=state_partitions(spark, staged))
    return runner.read_batches(spark, f"{run}/events").drop("batch_id")


def deduplicate_score_feed(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Each score event once, in the batch that first delivered it.

    Deliveries with the same user, team, score and time are one event, however far apart they
    come: the stream's state keeps every event it has seen, with the batch that first delivered
    it.  An event is new in the micro-batch that holds this batch.  Rows with a missing field go to
    ``run/quarantine`` in a stream of their own, which takes all new batches at once.
    """
    run = run or scratch_dir(spark, "deduplicate_score_feed")
    staged = stage_feed(spark, folder, run)
    event = ["user_id", "team_id", "score", "ts_ms"]
    seen = valid_rows(replay_stream(spark, staged)).groupBy(*event).agg(F.min("batch_no").cast("int").alias("batch_no"))

    def append_new(events: DataFrame, batch_id: int) -> None:
        first = staged.batch_of(batch_id)
        runner.batch_folder_writer(f"{run}/events")(events.where(F.col("batch_no") >= first), batch_id)

    partitions = state_partitions(spark, staged)
    runner.drain(seen, f"{run}/checkpoint", "update", append_new, settings=runner.PROCESSOR_STATE, partitions=partitions)
    invalid = replay_stream(spark, staged, at_once=True).where(~valid_feed_row())
    runner.drain(invalid, f"{run}/quarantine-checkpoint", "append", path=f"{run}/quarantine")
    return runner.read_batches(spark, f"{run}/events").drop("batch_id")


# --- feed: panes ----------------------------------------------------------------------


def _pane_sink(staged: StagedArrivals, output: str):
    """Writes each micro-batch's panes, naming the arrival batch they belong to."""

    def sink(df: DataFrame, batch_id: int) -> None:
        arrival = staged.batch_of(batch_id)
        filled = df.withColumn("batch_no", F.coalesce(F.col("batch_no"), F.lit(arrival).cast("int")))
        runner.batch_folder_writer(output)(filled, batch_id)

    return sink


def replayed_window_panes(arrivals: DataFrame, name: str, mode: str = "accumulating") -> DataFrame:
    """Hourly team panes (120 minutes of lateness) over typed events with a ``batch_no``."""
    spark = arrivals.sparkSession
    run, staged = run_pane_log(arrivals, name)
    return read_pane_log(spark, run, staged, mode)


def _read_panes(spark: SparkSession, run: str) -> DataFrame:
    return runner.read_batches(spark, f"{run}/panes").select(
        "team_id", "window_start_ms", "window_end_ms", "batch_no", "pane_index", "score", "timing"
    )


def run_pane_log(
    arrivals: DataFrame, name: str, prepare=None, batch_column: str = "batch_no", run: str | None = None
) -> tuple[str, StagedArrivals]:
    """Replay ``arrivals`` and log every update of their hourly team windows.

    ``prepare`` turns the replayed rows into valid typed events (by default:
    keep valid feed rows).
    """
    spark = arrivals.sparkSession
    run = run or scratch_dir(spark, name)
    staged = _stage(arrivals, batch_column, run)
    prepare = prepare or valid_rows
    marks = event_time_marks(spark, staged, prepare)
    events = windows.admitted(prepare(replay_stream(spark, staged)), marks, batch_column, HOUR_MS, LATENESS_MS)
    updates = pane_update_stream(events, "team_id", "score", HOUR_MS, LATENESS_MS, batch=batch_column)
    partitions = state_partitions(spark, staged)
    runner.drain(updates, f"{run}/checkpoint", "update", runner.batch_folder_writer(f"{run}/updates"), partitions=partitions)
    return run, staged


def read_pane_log(spark: SparkSession, run: str, staged: StagedArrivals, mode: str) -> DataFrame:
    batch = staged.batch_column
    schema = f"team_id int, window_start_ms bigint, window_end_ms bigint, score bigint, max_ts_ms bigint, {batch} {staged.schema[batch].dataType.simpleString()}, batch_id long"
    added = runner.read_batches(spark, f"{run}/updates", schema)
    updates = running_updates(added, batch, staged.batch_values, "team_id", "score")
    return assemble_panes(spark, updates, staged.batch_values, "team_id", "score", mode)


def replayed_processor_panes(arrivals: DataFrame, name: str, mode: str = "accumulating") -> DataFrame:
    """The same panes from the stateful processor (``window_panes``) instead of the pane log."""
    spark = arrivals.sparkSession
    return _read_panes(spark, _run_window_panes(arrivals, name, mode))


def _run_window_panes(arrivals: DataFrame, name: str, mode: str) -> str:
    spark = arrivals.sparkSession
    run = scratch_dir(spark, name)
    staged = _stage(arrivals, "batch_no", run, together=False)
    stream = replay_stream(spark, staged).where(valid_feed_row())
    panes = window_panes(stream, "team_id", "score", HOUR_MS, LATENESS_MS, mode)
    runner.drain(panes, f"{run}/checkpoint", "append", _pane_sink(staged, f"{run}/panes"), settings=runner.PROCESSOR_STATE, partitions=state_partitions(spark, staged))
    return run


def _feed_panes(spark: SparkSession, folder: str, name: str, mode: str, run: str | None = None) -> DataFrame:
    run, staged = run_pane_log(read_table(spark, folder, SCORE_FEED), name, run=run)
    return read_pane_log(spark, run, staged, mode)


def accumulating_panes(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Every pane of the hourly team stream, each the window's total so far."""
    return _feed_panes(spark, folder, "accumulating_panes", "accumulating", run)


def discarding_panes(spark: SparkSession, folder: str) -> DataFrame:
    """Every pane of the hourly team stream, each the increment since the previous pane.

    Read from the same pane log as the accumulating view: a pane's increment is
    its total minus the window's previous pane total (what ``window_panes`` in
    ``discarding`` mode emits directly).
    """
    return _feed_panes(spark, folder, "discarding_panes", "discarding")


def _only(panes: DataFrame, timing: str) -> DataFrame:
    return panes.where(F.col("timing") == timing).drop("timing")


def early_panes(spark: SparkSession, folder: str) -> DataFrame:
    """Only the EARLY panes of the accumulating hourly team stream."""
    return _only(_feed_panes(spark, folder, "early_panes", "accumulating"), "EARLY")


def on_time_panes(spark: SparkSession, folder: str) -> DataFrame:
    """Only the ON_TIME panes of the accumulating hourly team stream."""
    return _only(_feed_panes(spark, folder, "on_time_panes", "accumulating"), "ON_TIME")


def late_panes(spark: SparkSession, folder: str) -> DataFrame:
    """Only the LATE panes of the accumulating hourly team stream."""
    return _only(_feed_panes(spark, folder, "late_panes", "accumulating"), "LATE")
