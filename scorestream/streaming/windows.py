"""Windowed and running totals on event-time streams, with Spark's own state.

The window operators are built-in streaming aggregations: Spark combines rows
map-side within each micro-batch, shuffles one partial row per key, merges it
into the state store and evicts state behind the watermark.  All-time totals are
added to a stored table.

* ``final_window_totals``: one result per key and window, emitted once, in the
  first micro-batch whose watermark (highest event time of earlier batches) has
  reached the window's end.  Rows for windows that already closed are dropped.
* ``lateness_bounded_totals``: a window's running total, updated in every batch
  that admits rows to it; rows are admitted until the watermark reaches
  ``window_end + allowed_lateness``, and the window's state is released then.
* ``running_totals``: all-time totals per key that ignore event time.

A micro-batch may hold several arrival batches.  ``admitted`` then drops the rows that come
too late for their own arrival batch, which Spark's watermark does not tell apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from scorestream.functions.timefn import millis, window_start_of
from scorestream.operators import totals
from scorestream.sources.tables import number_table
from scorestream.streaming.watermark import with_event_watermark


def admitted(
    events: DataFrame, marks: list[tuple[int, int | None]], batch: str, size_ms: int, allowed_lateness_ms: int = 0, ts_ms: str = "ts_ms"
) -> DataFrame:
    """Events whose window still takes rows when their arrival batch comes.

    ``marks`` gives for each arrival batch the highest event time of those before it.
    """
    before = number_table(events.sparkSession, marks, f"{batch} long, m_ms long")
    expires = window_start_of(F.col(ts_ms), size_ms) + F.lit(size_ms + allowed_lateness_ms)
    in_time = F.col("m_ms").isNull() | (expires > F.col("m_ms"))
    return events.join(F.broadcast(before), batch).where(in_time).select(events.columns)


def _windowed(
    stream: DataFrame,
    key: str,
    value: str,
    size_ms: int,
    delay_ms: int,
    ts_ms: str,
    extra: list[Column],
    more_keys: list[str] | None = None,
) -> DataFrame:
    watermarked = with_event_watermark(stream, ts_ms, delay_ms)
    win = F.window(F.col("event_time"), f"{size_ms} milliseconds")
    agg = watermarked.groupBy(F.col(key), win.alias("window"), *(more_keys or [])).agg(
        F.sum(F.col(value).cast("bigint")).alias(value), *extra
    )
    return agg.withColumn("window_start_ms", F.unix_millis(F.col("window.start"))).withColumn(
        "window_end_ms", F.unix_millis(F.col("window.end"))
    )


def final_window_totals(
    stream: DataFrame,
    key: str = "team_id",
    value: str = "score",
    size_ms: int = 3_600_000,
    ts_ms: str = "ts_ms",
    carry: str | None = None,
) -> DataFrame:
    """Final totals per key and window; run in ``append`` output mode.

    With ``carry``, also the ``carry`` value and time of the window's earliest
    admitted row (ties by smallest ``carry``).
    """
    size_ms = millis(size_ms)
    extra = []
    if carry:
        extra.append(F.min(F.struct(F.col(ts_ms).alias("o"), F.col(carry).alias("c"))).alias("_first"))
    out = _windowed(stream, key, value, size_ms, 0, ts_ms, extra)
    cols = [key, "window_start_ms", "window_end_ms", value]
    if carry:
        cols += [F.col("_first.c").alias(carry), F.col("_first.o").alias(ts_ms)]
    return out.select(*cols)


def lateness_bounded_totals(
    stream: DataFrame,
    key: str = "team_id",
    value: str = "score",
    size_ms: int = 3_600_000,
    allowed_lateness_ms: int = 7_200_000,
    ts_ms: str = "ts_ms",
    max_ts: str | None = None,
    batch: str | None = None,
) -> DataFrame:
    """Running window totals admitting rows up to the allowed lateness; ``update`` mode.

    With ``max_ts``, also the highest event time of the window's admitted rows, under that name.
    With ``batch``, each arrival batch has a total of its own, to be added up by the reader.
    """
    extra = [F.max(ts_ms).alias(max_ts)] if max_ts else []
    more = [batch] if batch else []
    out = _windowed(stream, key, value, millis(size_ms), millis(allowed_lateness_ms), ts_ms, extra, more)
    return out.select(key, "window_start_ms", "window_end_ms", value, *([max_ts] if max_ts else []), *more)


def running_totals(
    events: DataFrame,
    stored: DataFrame,
    batch: str,
    key: str = "user_id",
    value: str = "score",
    carry: str | None = None,
    order_by: str = "ts_ms",
) -> DataFrame:
    """All-time 64-bit totals per key after each arrival batch in a micro-batch's ``events``.

    ``stored`` holds the totals before them.  Every ``batch`` gives a row for each key it
    touches; stored totals come too, with a null ``batch``.  ``is_last`` marks the row that
    holds when all is added.  With ``carry``, also ``carry`` and ``order_by`` of the key's
    earliest row.
    """
    if carry:
        added = totals.totals_with_attributes(events, [key, batch], value, carry, order_by)
    else:
        added = totals.keyed_totals(events, [key, batch], value, value)
    before = stored.withColumn(batch, F.lit(None).cast(events.schema[batch].dataType))
    order = Window.partitionBy(key).orderBy(F.col(batch).asc_nulls_first())
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    columns = [key, batch, F.sum(value).over(so_far).alias(value), F.lead(F.lit(1)).over(order).isNull().alias("is_last")]
    if carry:
        columns.append(F.min(F.struct(F.col(order_by).alias("o"), F.col(carry).alias("c"))).over(so_far).alias("_first"))
    after = added.unionByName(before).select(*columns)
    if carry:
        return after.select(key, F.col("_first.c").alias(carry), value, F.col("_first.o").alias(order_by), batch, "is_last")
    return after
