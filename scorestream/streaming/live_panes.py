"""Early, on-time and late panes that a live stream fires on wall-clock periods.

While a window is open, its total so far is published every ``early_every``, changed or
not.  Once event time reaches the window's end, it is published ``ON_TIME``; after that,
rows that are still admitted are published every ``late_every``.  At ``end +
allowed_lateness`` what is unreported goes out in a last ``LATE`` pane, and the state is
released.  A window first fed after its end has no ``ON_TIME`` pane.

The stateful operator runs on processing time, so late rows reach it, and it reads event
time from the stream's watermark.  A window keeps one timer: at its next firing, or
``poll_ms`` ahead if that comes first, to see whether event time has moved on.  For
replays, which fire per micro-batch, see :mod:`scorestream.streaming.pane_log`.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from datetime import timedelta

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import BooleanType, IntegerType, LongType, StructField, StructType

from scorestream.functions.timefn import event_time_of, millis, window_start_of
from scorestream.streaming.panes import EARLY, LATE, MODES, ON_TIME, pane_schema

cloudpickle.register_pickle_by_value(sys.modules[__name__])

STATE = StructType(
    [
        StructField("total", LongType()),
        StructField("emitted", LongType()),
        StructField("panes", IntegerType()),
        StructField("closed", BooleanType()),
        StructField("unreported", BooleanType()),
        StructField("next_fire_ms", LongType()),
    ]
)


class LivePaneProcessor(StatefulProcessor):
    def __init__(self, size_ms: int, lateness_ms: int, early_ms: int, late_ms: int, accumulating: bool, value: str, columns: list[str], poll_ms: int, timings: tuple[str, str, str]):
        self.size_ms, self.lateness_ms, self.poll_ms = size_ms, lateness_ms, poll_ms
        self.periods = {False: early_ms, True: late_ms}  # by whether the window has closed
        self.accumulating, self.value, self.columns = accumulating, value, columns
        self.early, self.on_time, self.late = timings

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.state = handle.getValueState("pane", STATE)

    def _visit(self, key, timer_values, added: int | None) -> Iterator[pd.DataFrame]:
        """Settles the window, admits rows that sum to ``added``, fires what is due."""
        start, now, m = int(key[1]), timer_values.getCurrentProcessingTimeInMs(), timer_values.getCurrentWatermarkInMs()
        end, stored, panes = start + self.size_ms, self.state.get(), []
        fresh = stored is None
        if fresh and (added is None or end + self.lateness_ms <= m):
            return
        total, emitted, count, closed, unreported, fire = stored or (0, 0, 0, m >= end, False, now + self.periods[m >= end])

        def publish(timing: str) -> None:
            nonlocal emitted, count, unreported
            panes.append((key[0], start, end, None, count, total if self.accumulating else total - emitted, timing))
            emitted, count, unreported = total, count + 1, False

        if not closed and m >= end:
            publish(self.on_time)
            closed, fire = True, now + self.periods[True]
        expired = end + self.lateness_ms <= m
        if added is not None and not expired:
            total, unreported = total + added, True
        if expired:
            if unreported:
                publish(self.late)
            self.state.clear()
        else:
            if fire <= now:
                if not closed or unreported:
                    publish(self.late if closed else self.early)
                fire = now + self.periods[closed]
            self.state.update((total, emitted, count, closed, unreported, fire))
            if fresh or added is None:  # the one timer is new, or has just gone off
                self.handle.registerTimer(max(now + 1, min(fire, now + self.poll_ms)))
        if panes:
            yield pd.DataFrame(panes, columns=self.columns)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        yield from self._visit(key, timerValues, sum(int(pdf[self.value].sum()) for pdf in rows))

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        yield from self._visit(key, timerValues, None)

    def close(self) -> None:
        pass


def live_window_panes(
    stream: DataFrame,
    key: str = "team_id",
    value: str = "score",
    size: timedelta | int = timedelta(hours=1),
    early_every: timedelta | int = timedelta(minutes=5),
    late_every: timedelta | int = timedelta(minutes=10),
    allowed_lateness: timedelta | int = timedelta(minutes=120),
    mode: str = "accumulating",
    ts_ms: str = "ts_ms",
    poll_ms: int = 1000,
) -> DataFrame:
    """Pane stream per key and window on wall-clock periods; run it live in ``append`` mode.

    Durations are timedeltas or milliseconds, and must not be negative.  A period of 0 fires
    in every micro-batch that has rows for the window or looks after it.  Columns are those of
    ``panes.window_panes``; ``batch_no`` is null.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, got {mode!r}")
    size_ms, early_ms, late_ms, lateness_ms = map(millis, (size, early_every, late_every, allowed_lateness))
    prepared = stream.select(
        key,
        window_start_of(F.col(ts_ms), size_ms).alias("window_start_ms"),
        F.col(value).cast("bigint").alias(value),
        event_time_of(F.col(ts_ms)).alias("event_time"),
    ).withWatermark("event_time", "0 seconds")
    schema = pane_schema(key, stream.schema[key].dataType, value)
    processor = LivePaneProcessor(size_ms, lateness_ms, early_ms, late_ms, mode == "accumulating", value, schema.fieldNames(), poll_ms, (EARLY, ON_TIME, LATE))
    return prepared.groupBy(key, "window_start_ms").transformWithStateInPandas(
        statefulProcessor=processor, outputStructType=schema, outputMode="Append", timeMode="ProcessingTime"
    )
