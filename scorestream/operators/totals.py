"""Keyed and windowed totals.

All sums are 64-bit, so a total never wraps at 32 bits.  Carried attributes
(the team and time beside a user's total) come from the earliest row, ties
broken on the smaller carried value, which makes results independent of row
order.  ``min_by`` on a struct is a plain aggregate, so Spark still combines
rows map-side before the shuffle: the shuffle moves one partial row per key
and task, not the raw rows, which keeps a hot key (a bot writing a tenth of
all lines) from overloading one reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ByteType, IntegerType, ShortType

# (order_by, carry) packed as order_by * 2**32 + (carry + 2**31) in a
# decimal(38, 0): ordering the packed value orders by order_by, then carry.  A
# 64-bit order_by times 2**32 stays below 10**38.  min() over a decimal runs in
# a hash aggregate, where min() over a struct needs a sort aggregate.
_SHIFT = 2**32
_OFFSET = 2**31

from scorestream.functions.timefn import window_start_of


def keyed_totals(df: DataFrame, key: str | list[str], value: str = "score", name: str = "score") -> DataFrame:
    """64-bit sum of ``value`` per key."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(F.sum(F.col(value).cast("bigint")).alias(name))


def earliest(carry: str, order_by: str) -> Column:
    """The ``carry`` value of the row with the smallest ``order_by``, ties by smallest ``carry``."""
    return F.min_by(F.col(carry), F.struct(F.col(order_by), F.col(carry)))


def totals_with_attributes(
    df: DataFrame,
    key: str | list[str] = "user_id",
    value: str = "score",
    carry: str = "team_id",
    order_by: str = "ts_ms",
) -> DataFrame:
    """Per key: the 64-bit sum, and ``carry`` and ``order_by`` of the earliest row.

    The earliest row is the one with the smallest ``order_by``; among those, the
    smallest ``carry``.
    """
    keys = [key] if isinstance(key, str) else list(key)
    if isinstance(df.schema[carry].dataType, (IntegerType, ShortType, ByteType)):
        packed = (
            F.col(order_by).cast("decimal(38,0)") * F.lit(_SHIFT).cast("decimal(38,0)")
            + (F.col(carry).cast("bigint") + F.lit(_OFFSET)).cast("decimal(38,0)")
        )
        agg = df.groupBy(*keys).agg(
            F.sum(F.col(value).cast("bigint")).alias(value), F.min(packed).alias("_first"), F.min(order_by).alias("_order")
        )
        order = F.col("_order")
        carried = (
            F.col("_first") - order.cast("decimal(38,0)") * F.lit(_SHIFT).cast("decimal(38,0)") - F.lit(_OFFSET)
        ).cast(df.schema[carry].dataType)
        return agg.select(*keys, carried.alias(carry), value, order.alias(order_by))
    first = F.min(F.struct(F.col(order_by).alias("o"), F.col(carry).alias("c")))
    return (
        df.groupBy(*keys)
        .agg(F.sum(F.col(value).cast("bigint")).alias(value), first.alias("_first"))
        .select(
            *keys,
            F.col("_first.c").alias(carry),
            value,
            F.col("_first.o").alias(order_by),
        )
    )


def window_totals(
    df: DataFrame,
    key: str = "team_id",
    value: str = "score",
    size_ms: int = 3_600_000,
    ts_ms: str = "ts_ms",
    extra_aggs: list[Column] | None = None,
) -> DataFrame:
    """64-bit sum per key and tumbling event-time window; empty windows give no row."""
    start = window_start_of(F.col(ts_ms), size_ms)
    return (
        df.withColumn("window_start_ms", start)
        .groupBy(key, "window_start_ms")
        .agg(F.sum(F.col(value).cast("bigint")).alias(value), *(extra_aggs or []))
        .withColumn("window_end_ms", F.col("window_start_ms") + F.lit(size_ms))
    )


def window_totals_with_first(
    df: DataFrame,
    key: str = "team_id",
    value: str = "score",
    size_ms: int = 20_000,
    carry: str = "user_id",
    ts_ms: str = "ts_ms",
) -> DataFrame:
    """Window totals carrying ``carry`` and ``ts_ms`` of the window's earliest row."""
    first = F.min(F.struct(F.col(ts_ms).alias("o"), F.col(carry).alias("c")))
    out = window_totals(df, key, value, size_ms, ts_ms, extra_aggs=[first.alias("_first")])
    return out.select(
        key,
        "window_start_ms",
        "window_end_ms",
        value,
        F.col("_first.c").alias(carry),
        F.col("_first.o").alias(ts_ms),
    )
