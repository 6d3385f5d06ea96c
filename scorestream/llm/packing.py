"""Packing of documents into as few fixed-length training sequences as possible.

Only the histogram of piece lengths reaches the planner, so planning costs the same
for any number of documents.  The planner solves the configuration linear program
(how many sequences to fill with each combination of lengths) by multiplicative
weights: lengths carry prices, a knapsack finds the combination of the highest price,
and prices of lengths already covered fall.  The fractional answer is rounded down to
whole sequences, and what is left is filled up best fit first.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorestream.llm.common import staged, with_position
from scorestream.llm.tokens import slices, text_encoder


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int, end_id: int = 0) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32)``: documents cut to ``capacity`` tokens.

    Each document is its token ids and ``end_id``; a null text is empty.  Only documents
    longer than ``capacity`` are cut: every piece but the first is full.
    """

    kinds = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(vocabulary)
        for part in slices(batches):
            rows = []
            for doc_id, ids in zip(part["doc_id"].to_pylist(), encoder.encode(part["text"].to_pylist())):
                raw = ids.tobytes() + end_id.to_bytes(4, "little")
                start, end = 0, (len(raw) // 4 - 1) % capacity + 1
                for piece in range(-(-len(raw) // (4 * capacity))):
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(raw[4 * start : 4 * end])))
                    start, end = end, end + capacity
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds.types)], schema=kinds)

    return docs.select("doc_id", "text").mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def _priciest(prices: np.ndarray) -> np.ndarray:
    """How often each size (1, 2, ... units) stands in the combination of the highest total price.

    An unbounded knapsack by dynamic programming over capacities up to ``len(prices)`` units.
    """
    units = len(prices)
    best, last = np.zeros(units + 1), np.zeros(units + 1, dtype=int)
    for room in range(1, units + 1):
        totals = prices[:room] + best[room - 1 :: -1][:room]
        last[room] = totals.argmax()
        best[room] = totals[last[room]]
    chosen, room = np.zeros(units, dtype=int), units
    while room > 0:
        chosen[last[room]] += 1
        room -= last[room] + 1
    return chosen


def fractional_plan(demand: np.ndarray, rate: float = 0.25, rounds: int = 1500) -> list[tuple[np.ndarray, float]]:
    """Combinations of sizes, each with a fractional number of sequences, covering ``demand``.

    ``demand[k]`` pieces have a size of ``k + 1`` units, and a sequence holds
    ``len(demand)`` units.  Every round adds the combination of the highest price until
    its scarcest size is covered once more, and lowers the prices by what was covered.
    """
    wanted = demand > 0
    need = np.where(wanted, demand, 1).astype(float)
    covered, plan = np.zeros(len(demand)), {}
    for _ in range(rounds):
        slack = covered - covered[wanted].min()
        chosen = _priciest(np.where(wanted, np.exp(-rate * slack) / need, 0)) * wanted
        used = chosen > 0
        amount = (need[used] / chosen[used]).min()
        covered[used] += amount * chosen[used] / need[used]
        key = chosen.tobytes()
        plan[key] = plan.get(key, 0.0) + amount
    least = covered[wanted].min()
    scale = 1 / least if least > 0 else demand.sum() / sum(plan.values())
    return [(np.frombuffer(key, dtype=int), amount * scale) for key, amount in plan.items()]


def packing_plan(
    lengths: np.ndarray, capacity: int, units: int = 256, small: tuple[float, ...] = (0.2, 0.45)
) -> list[tuple[list[int], int]]:
    """The plan of ``rounded_plan`` with the fewest sequences over several shares ``small``."""
    plans = [rounded_plan(lengths, capacity, units, share) for share in small]
    return min(plans, key=lambda plan: sum(times for _, times in plan))


def rounded_plan(lengths: np.ndarray, capacity: int, units: int, small: float) -> list[tuple[list[int], int]]:
    """``(piece lengths, how many sequences)`` that use up the histogram ``lengths``.

    ``lengths[n]`` pieces are ``n`` tokens long.  The linear program counts in steps of
    ``capacity / units`` tokens, rounded up, and leaves out pieces of up to ``small`` of the
    capacity.  Rounding fills each combination with real lengths, longest first, and then
    adds the longest piece that still fits, so small pieces use the room left by the steps.  Every step uses up a length or a combination, so there
    are few steps however many sequences there are.
    """
    left = lengths.astype(np.int64).copy()
    plan: list[tuple[list[int], int]] = []

    def longest(most: int) -> int:
        fit = np.flatnonzero(left[1 : most + 1] > 0)
        return int(fit[-1]) + 1 if len(fit) else 0

    def fill(tops: list[int], most: int) -> None:
        """Adds up to ``most`` sequences that take a piece no longer than each of ``tops``."""
        while most > 0 and left.any():
            taken: list[int] = []
            room = capacity
            for top in [*tops, *[capacity] * capacity]:
                length = longest(min(top, room))
                if not length and top >= room:
                    break
                if length:
                    taken.append(length)
                    left[length] -= 1
                    room -= length
            if not taken:
                return
            kinds, times = np.unique(taken, return_counts=True)
            more = min(most - 1, int((left[kinds] // times).min()))
            left[kinds] -= more * times
            plan.append((taken, more + 1))
            most -= more + 1

    if left[capacity]:
        plan.append(([capacity], int(left[capacity])))
        left[capacity] = 0
    step = math.ceil(capacity / units)
    demand = np.bincount((np.arange(1, capacity + 1) - 1) // step, weights=left[1:], minlength=units).astype(np.int64)
    demand[: int(units * small)] = 0
    if demand.any():
        solution = sorted(fractional_plan(demand), key=lambda x: -x[1])
        for chosen, amount in solution:
            tops = [(size + 1) * step for size in np.flatnonzero(chosen)[::-1] for _ in range(chosen[size])]
            fill(tops, math.floor(amount))
    fill([], int(left.sum()))
    return plan


def packed_sequences(pieces: DataFrame, capacity: int, bucket_rows: int = 1000) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, gapless from 0 in each sequence.

    ``pieces`` needs ``doc_id``, ``piece`` and ``length`` (1 to ``capacity``) and is read
    more than once: pass a stored table.  Pieces of one length are interchangeable; they
    are numbered across the cluster and take the places that the plan has for their length.
    """
    sizes = dict(pieces.groupBy("length").count().collect())  # at most one row per possible length
    histogram = np.zeros(capacity + 1, dtype=np.int64)
    for length, count in sizes.items():
        histogram[length] = count
    slots: dict[int, list[tuple[int, int, int]]] = {}
    first = 0
    for taken, times in packing_plan(histogram, capacity):
        offset = 0
        for length in taken:
            slots.setdefault(length, []).append((times, first, offset))
            offset += length
        first += times
    # For each length: where runs of places begin, their first sequence and their offset.
    places = {n: (np.cumsum([0, *[s[0] for s in runs]]), np.array([s[1] for s in runs]), np.array([s[2] for s in runs])) for n, runs in slots.items()}

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, ranks = batch["length"].to_numpy(), batch["position"].to_numpy()
            sequence, offset = np.zeros(len(ranks), dtype=np.int64), np.zeros(len(ranks), dtype=np.int64)
            for length in np.unique(lengths):
                at = np.flatnonzero(lengths == length)
                begins, sequences, offsets = places[int(length)]
                run = np.searchsorted(begins, ranks[at], side="right") - 1
                sequence[at], offset[at] = sequences[run] + ranks[at] - begins[run], offsets[run]
            kept = {n: batch[n] for n in batch.schema.names if n != "position"}
            yield pa.RecordBatch.from_pydict(kept | {"sequence_id": pa.array(sequence), "offset": pa.array(offset)})

    buckets = max(1, math.ceil(sum(sizes.values()) / bucket_rows))
    spread = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(buckets)))
    numbered = with_position(spread, ["doc_id", "piece", "start"], "bucket", ["length"]).drop("bucket")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return numbered.mapInArrow(placed, f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = 2048, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of every document, placed in sequences of ``capacity`` tokens.

    Columns: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.  An empty or
    null text is one piece, its end token.  ``vocabulary`` is the path of a ``tokenizers``
    file that all executors can read.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return packed_sequences(staged(token_pieces(texts, vocabulary, capacity, end_id), "token-pieces"), capacity)
