"""Harmonic packing: documents cut into pieces that fill fixed-length sequences exactly.

Lengths fall into reciprocal classes: a piece of class ``k`` takes ``1/k`` of a sequence,
so every sequence of that class holds ``k`` pieces.  Documents may be cut, so each one is
cut into whole sequences and then into a half, a quarter, an eighth ... of one, as its
length needs.  All pieces of a class are equally long, and a piece's place follows from
its number within the class alone: no task has to know what another one packs.

Workers number the pieces they make, and only the counts per worker and class are summed.
The last pieces of a class, too few for a full sequence, are laid out in sequences whose
lengths are powers of two.  No sequence needs padding when those lengths are allowed.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorestream.llm.common import staged
from scorestream.llm.tokens import slices, text_encoder

_PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, worker int, place long"


def cut_points(tokens: int, capacity: int) -> list[int]:
    """Where the pieces of a document of ``tokens`` tokens begin and end.

    Whole sequences come first, then ever smaller powers of two, each at most once.
    """
    points = list(range(0, tokens + 1, capacity))
    rest = tokens % capacity
    size = capacity // 2
    while rest:
        if rest >= size:
            points.append(points[-1] + size)
            rest -= size
        size //= 2
    return points


def harmonic_pieces(docs: DataFrame, vocabulary: str, capacity: int, end_id: int) -> DataFrame:
    """The pieces of every document, numbered by ``place`` within their ``worker`` and length."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, worker = text_encoder(vocabulary), TaskContext.get().partitionId()
        made = dict.fromkeys((1 << k for k in range(capacity.bit_length())), 0)
        end = end_id.to_bytes(4, "little")
        for part in slices(batches):
            rows = []
            for doc_id, ids in zip(part["doc_id"].to_pylist(), encoder.encode(part["text"].to_pylist())):
                raw = memoryview(ids.tobytes() + end)
                points = cut_points(len(raw) // 4, capacity)
                for a, b in zip(points, points[1:]):
                    rows.append((doc_id, a, b - a, zlib.crc32(raw[4 * a : 4 * b]), len(raw) // 4, worker, made[b - a]))
                    made[b - a] += 1
            kinds = [pa.int64()] * 5 + [pa.int32(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=[c.split()[0] for c in _PIECES.split(", ")])

    return docs.select("doc_id", "text").mapInArrow(cut, _PIECES)


def placed_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; ``pieces`` is read twice, so pass a stored table.

    With ``n`` pieces of one length, ``k`` to a sequence, the last ``m = n mod k`` follow the
    binary digits of ``m``: eleven pieces are laid out as eight, two and one.
    """
    counts = pieces.groupBy("worker", "length").agg(F.count("*").alias("pieces"))
    earlier = Window.partitionBy("length").orderBy("worker").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(
        "worker",
        "length",
        F.coalesce(F.sum("pieces").over(earlier), F.lit(0)).alias("before"),
        F.sum("pieces").over(Window.partitionBy("length")).alias("total"),
    )
    k = f"({capacity} div length)"
    numbered = pieces.join(starts, ["worker", "length"]).select(
        *pieces.columns, (F.col("before") + F.col("place")).alias("number"), "total", F.expr(f"total % {k}").alias("m")
    )
    # Among the last m pieces, piece x stands in the run of the highest digit in which x and m differ.
    last = numbered.withColumn("x", F.expr("number - (total - m)"))
    run = last.withColumn("digits", F.expr("length(bin(x ^ m))")).withColumn("run_start", F.expr("shiftleft(shiftright(m, digits), digits)"))
    whole = F.col("x") < 0
    sequence = F.when(whole, F.expr(f"number div {k}")).otherwise(F.expr(f"total div {k} + digits"))
    offset = F.when(whole, F.expr(f"number % {k}")).otherwise(F.expr("x - run_start")) * F.col("length")
    # With the length in it, an id belongs to one class only.
    return run.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens",
        (sequence * (2 * capacity) + F.col("length")).alias("sequence_id"),
        offset.cast("long").alias("offset"),
    )


def harmonic_packing(
    docs: DataFrame, vocabulary: str, capacity: int = 2048, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per piece of every document, in sequences of ``capacity`` tokens, a power of two.

    Columns: ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset``.  A document
    is its token ids and ``end_id``, so an empty or null text is one piece of one token.
    Repeated ids are documents of their own.  An empty table gives no row, and other columns
    of ``docs`` are left out.  ``vocabulary`` is the path of a ``tokenizers`` file that all
    executors can read.
    """
    if capacity < 1 or capacity & (capacity - 1):
        raise ValueError(f"capacity must be a power of two, got {capacity}")
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return placed_pieces(staged(harmonic_pieces(texts, vocabulary, capacity, end_id), "harmonic-pieces"), capacity)
