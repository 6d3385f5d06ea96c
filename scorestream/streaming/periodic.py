"""All-time totals re-emitted on a wall-clock period, changed or not, in live runs.

Per key, the first row arms a processing-time timer ``period`` ahead and emits
nothing; each timer emits the key's current total and re-arms, forever.  Keys
are not in phase with each other.  Run it with :func:`runner.start_live`.

A drain ends before most timers fire.  It uses ``windows.running_totals`` instead, which
emits the keys of every micro-batch, so the final totals always appear.

State per key is one running sum, the next firing time and the earliest row's attributes.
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
from pyspark.sql.types import LongType, StructField, StructType

from scorestream.functions.timefn import millis

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class PeriodicTotalsProcessor(StatefulProcessor):
    def __init__(self, period_ms: int, output: StructType):
        self.period_ms = period_ms
        self.columns = output.fieldNames()  # key, carried value, total, time of the earliest row
        self.schema = StructType([*output.fields[1:], StructField("next_fire_ms", LongType())])

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.state = handle.getValueState("total", self.schema)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        carry, value, order = self.columns[1:]
        current = self.state.get()
        if current is None:
            fire, total, first = timerValues.getCurrentProcessingTimeInMs() + self.period_ms, 0, None
            self.handle.registerTimer(fire)
        else:
            fire, total, first = int(current[3]), int(current[1]), (int(current[2]), int(current[0]))
        for pdf in rows:
            total += int(pdf[value].sum())
            earliest = pdf[pdf[order] == pdf[order].min()]
            found = (int(earliest[order].iloc[0]), int(earliest[carry].min()))
            first = found if first is None else min(first, found)
        self.state.update((first[1], total, first[0], fire))
        yield from ()

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        carried, total, order, _ = map(int, self.state.get())
        fire = timerValues.getCurrentProcessingTimeInMs() + self.period_ms
        self.handle.registerTimer(fire)
        self.state.update((carried, total, order, fire))
        yield pd.DataFrame([(key[0], carried, total, order)], columns=self.columns)

    def close(self) -> None:
        pass


def periodic_totals(
    stream: DataFrame,
    key: str = "user_id",
    value: str = "score",
    period: timedelta | int = timedelta(minutes=10),
    carry: str = "team_id",
    order_by: str = "ts_ms",
) -> DataFrame:
    """Emissions of each key's all-time total, as ``key, carry, value, order_by``; ``update`` mode.

    ``carry`` and ``order_by`` are those of the key's earliest row, ties by smallest ``carry``.
    Negative periods are rejected before any query starts.
    """
    period_ms = millis(period)
    schema = StructType([stream.schema[key], stream.schema[carry], StructField(value, LongType()), stream.schema[order_by]])
    prepared = stream.select(key, carry, F.col(value).cast("bigint").alias(value), order_by)
    return prepared.groupBy(key).transformWithStateInPandas(
        statefulProcessor=PeriodicTotalsProcessor(period_ms, schema),
        outputStructType=schema,
        outputMode="Update",
        timeMode="ProcessingTime",
    )
