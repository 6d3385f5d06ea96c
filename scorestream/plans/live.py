"""Live jobs over a folder of text score logs, running until they are stopped.

Each job takes the folder that log files arrive in and a ``run`` folder for its output and
checkpoints, and returns its started queries.  Started again with the same ``run``, it goes on
where it was stopped.  Invalid lines go to ``run/quarantine`` as they arrive.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scorestream.functions.render import render_event
from scorestream.operators import ingest
from scorestream.sources.lines import stream_text_lines
from scorestream.streaming import runner
from scorestream.streaming.live_panes import live_window_panes
from scorestream.streaming.periodic import periodic_totals


def _start(spark: SparkSession, logs: str, run: str, name: str, job, output_mode: str, every: str) -> list[StreamingQuery]:
    lines = stream_text_lines(spark, logs)
    emissions: DataFrame = job(ingest.parse_events(lines, keep=[]))
    main = runner.start_live(emissions, f"{run}/checkpoint", runner.batch_folder_writer(f"{run}/{name}"), output_mode, every)
    invalid = ingest.validate_lines(lines).writeStream.format("parquet").option("path", f"{run}/quarantine")
    return [main, invalid.option("checkpointLocation", f"{run}/quarantine-checkpoint").trigger(processingTime=every).start()]


def start_team_panes(
    spark: SparkSession,
    logs: str,
    run: str,
    early_every: timedelta = timedelta(minutes=5),
    late_every: timedelta = timedelta(minutes=10),
    size: timedelta = timedelta(hours=1),
    allowed_lateness: timedelta = timedelta(minutes=120),
    every: str = "10 seconds",
) -> list[StreamingQuery]:
    """Accumulating hourly team panes, written to ``run/panes``; a micro-batch starts ``every`` so often."""

    def panes(events: DataFrame) -> DataFrame:
        return live_window_panes(events, "team_id", "score", size, early_every, late_every, allowed_lateness)

    return _start(spark, logs, run, "panes", panes, "append", every)


def start_user_totals(
    spark: SparkSession, logs: str, run: str, period: timedelta = timedelta(minutes=10), every: str = "10 seconds"
) -> list[StreamingQuery]:
    """Every user's all-time total each ``period`` from their first line on, written to ``run/totals``.

    ``value`` is the total as a line of text, beside its parts.
    """

    def totals(events: DataFrame) -> DataFrame:
        return periodic_totals(events, "user_id", "score", period).withColumn("value", render_event("user_id", "team_id", "score", "ts_ms"))

    return _start(spark, logs, run, "totals", totals, "update", every)
