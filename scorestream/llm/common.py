"""Helpers the text operators share: staged tables, positions and components."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorestream.session import scratch_dir


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as Parquet to the shared checkpoint folder and reread.

    Work done so far is then never repeated, and survives the loss of executors.
    """
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def packed(df: DataFrame, **columns: Column) -> DataFrame:
    """``columns`` beside the whole input row, kept in the struct column ``row``.

    Operators work on their own columns, so names in the input cannot clash.
    """
    return df.select(*[c.alias(name) for name, c in columns.items()], F.struct("*").alias("row"))


def unpacked(df: DataFrame, **columns: Column) -> DataFrame:
    """The input rows with ``columns`` added, in place of any input column of that name."""
    names = df.schema["row"].dataType.names
    kept = [columns[f].alias(f) if f in columns else F.col("row").getField(f).alias(f) for f in names]
    return df.select(*kept, *[c.alias(name) for name, c in columns.items() if name not in names])


def with_position(
    df: DataFrame,
    order: Sequence[str],
    bucket: str,
    partition: Sequence[str] = (),
    name: str = "position",
) -> DataFrame:
    """Adds each row's place, from 0 and without gaps, within ``partition``.

    Rows are ordered by ``bucket``, then by ``order``.  Only one bucket is sorted at
    a time and only bucket counts are summed over a whole partition, so a partition
    may hold any share of the rows.  ``df`` is read twice: pass a staged table.
    """
    keys = [*partition, bucket]
    before = Window.partitionBy(*partition).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    starts = df.groupBy(*keys).count().select(
        *[F.col(k).alias(f"_{k}") for k in keys],
        F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"),
    )
    ranked = df.withColumn("_rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    joined = ranked.join(starts, same)
    return joined.select(*df.columns, (F.col("_before") + F.col("_rank") - 1).alias(name))


def connected_components(edges: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in ``edges(a, b)``; the component is its smallest id.

    Each pass hooks the neighbours of every node to the smallest of them, first the
    larger neighbours and then the smaller, until only stars are left.  A node with
    many neighbours sends one minimum per task, and the joins read written tables,
    so adaptive execution can split its rows.
    """

    def hooked(pairs: DataFrame, purpose: str) -> DataFrame:
        least = staged(pairs.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m")), purpose)
        return pairs.join(least, "a")

    def stars(pairs: DataFrame, purpose: str) -> DataFrame:
        return staged(pairs.where("a > b").distinct(), purpose)

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    current = stars(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), "component-edges")
    seen = state(current)
    while True:
        both = current.union(current.select("b", "a"))
        large = stars(hooked(both, "component-least").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")), "component-edges")
        small = hooked(large, "component-least")
        small = small.select("b", "m").union(small.select("a", "m")).toDF("a", "b")
        current = stars(small, "component-edges")
        now = state(current)
        if now == seen:
            break
        seen = now
    roots = current.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return current.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots)
