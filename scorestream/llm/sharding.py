"""Shards whose mixture of sources matches the whole data set.

Rows are shuffled by a seeded hash and ranked within their source; rank divided by
the source's size spreads every source evenly over [0, 1).  Sorted by that fraction,
any run of rows holds the sources in their overall proportions, so cutting the order
into equal runs gives shards alike in mixture.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorestream.llm.common import packed, staged, unpacked, with_position


def interleaved_shards(
    rows: DataFrame,
    n_shards: int,
    stratum: str = "source",
    id_col: str = "doc_id",
    seed: int = 17,
    bucket_rows: int = 1000,
) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot`` (from 0, gapless in its shard).

    Shard sizes differ by one row at most, and each shard's share of a source is the
    overall one up to rounding.  Rows without a source form a source of their own.
    Repeated rows are placed one by one; an empty input gives an empty result.
    ``bucket_rows`` sets how many rows are sorted together; it does not change which
    rows a shard gets beyond the order of equal hashes.
    """
    key = F.xxhash64(F.lit(seed), F.col(id_col).cast("string"))
    table = staged(
        packed(rows, stratum=F.col(stratum).cast("string"), key=key, id=F.col(id_col)),
        "shard-rows",
    )
    total = table.count()
    buckets = max(1, math.ceil(total / bucket_rows))
    width = 2**32 // buckets + 1
    shuffled = table.withColumn("bucket", F.floor(F.shiftrightunsigned("key", 32) / width))
    ranked = with_position(shuffled, ["key", "id"], "bucket", ["stratum"], "rank")
    sizes = table.groupBy(F.col("stratum").alias("_stratum")).agg(F.count("*").alias("_size"))
    # A start between 0 and 1 for each source keeps small sources from meeting at one fraction.
    start = F.pmod(F.xxhash64(F.lit(seed), "stratum"), F.lit(2**20)) / 2**20
    spread = staged(
        ranked.join(sizes, F.col("stratum").eqNullSafe(F.col("_stratum")))
        .withColumn("fraction", (F.col("rank") + start) / F.col("_size"))
        .withColumn("bucket", F.floor(F.col("fraction") * buckets))
        .drop("_stratum", "_size"),
        "shard-order",
    )
    placed = with_position(spread, ["fraction", "stratum", "rank"], "bucket")
    first = F.expr(f"(shard * cast({total} as bigint) + {n_shards - 1}) div {n_shards}")
    cut = placed.withColumn("shard", F.expr(f"cast(position * {n_shards} div {max(total, 1)} as int)"))
    return unpacked(cut, shard=F.col("shard"), slot=F.col("position") - first)
