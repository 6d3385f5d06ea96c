"""Near-duplicate documents by ProbMinHash signatures of counted word shingles.

A signature register keeps the shingle that arrives first in it, where every shingle
arrives by a Poisson process at the rate of its count.  Two documents agree in a
register with a chance equal to their probability Jaccard similarity.  Registers are
grouped into bands; documents that share a band are candidates, and their exact
similarity decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorestream.llm.common import connected_components, packed, staged, unpacked
from scorestream.llm.shingles import mixed, weighted_shingles

_STEP = np.uint64(0x9E3779B97F4A7C15)
FINE = 1024  # registers of the signatures that screen pairs in crowded buckets


def signatures(shingles: list[tuple[np.ndarray, np.ndarray]], registers: int) -> np.ndarray:
    """One row of ``registers`` shingle hashes for each document of counted shingles.

    The arrivals of a shingle follow from its hash alone, so equal shingles arrive
    alike in every document.  All shingles take their first arrival; a shingle takes
    its next one only while that can still come before some register's present first.
    """
    owner = np.repeat(np.arange(len(shingles)), [len(s) for s, _ in shingles])
    item = np.concatenate([s for s, _ in shingles] or [np.empty(0, np.uint64)])
    rate = np.concatenate([c for _, c in shingles] or [np.empty(0)]).astype(float)
    first = np.full(len(shingles) * registers, np.inf)
    holder = np.zeros(len(first), dtype=np.uint64)
    time, state = np.zeros(len(item)), item
    while len(item):
        state = mixed(state + _STEP)
        time = time - np.log(((state >> np.uint64(11)).astype(float) + 1) * 2.0**-53) / rate
        at = owner * registers + (mixed(state ^ _STEP) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(first, at, time)
        won = first[at] == time
        holder[at[won]] = item[won]
        on = time < first.reshape(-1, registers).max(axis=1)[owner]
        owner, item, rate, time, state = owner[on], item[on], rate[on], time[on], state[on]
    return holder.reshape(-1, registers)


def probability_jaccard(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Exact probability Jaccard similarity of two documents' counted shingles.

    Equal to the plain Jaccard similarity where no shingle is repeated.
    """
    if not len(a[0]) or not len(b[0]):
        return 0.0
    keys = np.union1d(a[0], b[0])
    x, y = np.zeros(len(keys)), np.zeros(len(keys))
    x[np.searchsorted(keys, a[0])], y[np.searchsorted(keys, b[0])] = a[1], b[1]
    shared = (x > 0) & (y > 0)
    if x.max() == 1 and y.max() == 1:
        return float(shared.sum() / len(keys))
    # max(x'/x, y'/y) is x'/x exactly for the keys whose ratio x'/y' is no smaller than x/y.
    ratio = np.divide(x, y, out=np.full(len(keys), np.inf), where=y > 0)
    order = np.argsort(ratio)
    above = np.append(np.cumsum(x[order][::-1])[::-1], 0)
    below = np.insert(np.cumsum(y[order]), 0, 0)
    cut = np.searchsorted(ratio[order], ratio[shared])
    return float((1 / (above[cut] / x[shared] + below[cut] / y[shared])).sum())


def _sketches(docs: DataFrame, size: int, bands: int, rows: int) -> DataFrame:
    """``(id, content, bands)``: a key of all counted shingles, and one key per band."""

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = np.multiply.accumulate(np.full(rows, _STEP))
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                part = batch.slice(at, 64)
                sets = [weighted_shingles(t, size) for t in part["text"].to_pylist()]
                held = signatures(sets, bands * rows).reshape(len(sets), bands, rows)
                keys = mixed((held * powers).sum(axis=2, dtype=np.uint64) + np.arange(bands, dtype=np.uint64))
                content = [
                    np.array([(mixed(s ^ k) * c.astype(np.uint64)).sum(dtype=np.uint64) for k in (_STEP, ~_STEP)]).tobytes() if len(s) else None
                    for s, c in sets
                ]
                yield pa.RecordBatch.from_pydict(
                    {"id": part["id"], "content": pa.array(content, pa.binary()), "bands": pa.array(list(keys.view(np.int64)), pa.list_(pa.int64()))}
                )

    return docs.mapInArrow(sketched, "id long, content binary, bands array<long>")


def _similar(pairs: DataFrame, docs: DataFrame, size: int, threshold: float) -> DataFrame:
    """The ``pairs(a, b)`` whose exact similarity reaches ``threshold``."""

    def shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [weighted_shingles(t, size) for t in batch["text"].to_pylist()]
            items, counts = [s.tobytes() for s, _ in sets], [c.astype(np.int32).tobytes() for _, c in sets]
            yield pa.RecordBatch.from_pydict({"id": batch["id"], "items": pa.array(items, pa.binary()), "counts": pa.array(counts, pa.binary())})

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            read = [
                [np.frombuffer(x.as_buffer(), kind) for x in batch[name]]
                for name, kind in (("items", np.uint64), ("counts", np.int32), ("items_b", np.uint64), ("counts_b", np.int32))
            ]
            alike = [probability_jaccard((a, n), (b, m)) >= threshold for a, n, b, m in zip(*read)]
            yield batch.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))

    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    sets = staged(docs.join(ids, "id", "left_semi").mapInArrow(shingled, "id long, items binary, counts binary"), "near-shingles")
    other = sets.toDF("b", "items_b", "counts_b")
    return pairs.join(sets.withColumnRenamed("id", "a"), "a").join(other, "b").mapInArrow(compared, "a long, b long")


def _fine_signatures(docs: DataFrame, size: int) -> DataFrame:
    """``(id, planes)``: two bits of each of ``FINE`` registers, as two planes of bits."""

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                part = batch.slice(at, 64)
                held = mixed(signatures([weighted_shingles(t, size) for t in part["text"].to_pylist()], FINE))
                planes = np.concatenate([np.packbits((held >> np.uint64(k) & np.uint64(1)).astype(bool), axis=1) for k in (0, 1)], axis=1)
                yield pa.RecordBatch.from_pydict({"id": part["id"], "planes": pa.array([p.tobytes() for p in planes], pa.binary())})

    return docs.mapInArrow(signed, "id long, planes binary")


def _close_pairs(block: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Pairs of a block's texts in different groups whose fine signatures may reach ``threshold``.

    A pair is left out only if its agreement is four standard errors too low, or if the
    two share an earlier band, where they are met as well.
    """
    agree = threshold + (1 - threshold) / 4  # two bits agree by chance once in four times
    least = FINE * agree - 4 * np.sqrt(FINE * agree * (1 - agree))
    low, high = int(block["low"].iloc[0]), int(block["high"].iloc[0])
    columns = block[block["slice"] == high].reset_index(drop=True)
    rows = block[block["slice"] == low].reset_index(drop=True)
    if low == high and len(rows):  # texts of the largest group need not meet each other
        rows = rows[rows["part"] != rows["part"].mode()[0]].reset_index(drop=True)
    if not len(rows) or not len(columns):
        return pd.DataFrame({"a": [], "b": []})
    a, b = (np.frombuffer(b"".join(side["planes"]), dtype=np.uint64).reshape(len(side), 2, -1) for side in (rows, columns))
    part_a, part_b = rows["part"].to_numpy(), columns["part"].to_numpy()
    bands_a, bands_b = np.stack(rows["bands"]), np.stack(columns["bands"])
    here, found = block["band"].iloc[0], []
    for at in range(0, len(a), 64):
        some = a[at : at + 64, None]
        differ = np.bitwise_count((some[:, :, 0] ^ b[None, :, 0]) | (some[:, :, 1] ^ b[None, :, 1])).sum(axis=2, dtype=np.int64)
        x, y = np.nonzero((FINE - differ >= least) & (part_a[at : at + 64, None] != part_b))
        first = (bands_a[at + x] == bands_b[y]).argmax(axis=1)
        own = bands_a[at + x, first] == here
        found.append(np.stack((rows["id"].to_numpy()[at + x[own]], columns["id"].to_numpy()[y[own]])))
    pairs = np.unique(np.sort(np.concatenate(found, axis=1), axis=0), axis=1)
    return pd.DataFrame({"a": pairs[0], "b": pairs[1]})


def near_duplicate_groups(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    bands: int = 20,
    rows: int = 5,
    block_rows: int = 2000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``(id, group_id)`` for every document; the group id is its smallest member.

    Two documents are linked when the probability Jaccard similarity of their word
    shingles is ``threshold`` or more, and groups are what links connect.  Texts equal
    but for case and punctuation are one text from the start.  A document without any
    word (or a null text) stands alone.  Ids must be distinct, non-null integers.

    Within a band's bucket, every text is first compared with the bucket's most central
    one: the text that shares most buckets with others, such as the source of many edited
    copies.  Texts still in different groups after that meet in blocks of up to
    ``block_rows``, where finer signatures rule out most pairs before their exact
    comparison.  So a bucket of any size is done in bounded memory, and rows are only
    made for pairs that are about as similar as asked for.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketches = staged(_sketches(texts, shingle_words, bands, rows), "near-sketches")
    alike = staged(sketches.where("content is not null").groupBy("content").agg(F.min("id").alias("first")), "near-texts")
    buckets = sketches.join(alike, F.col("id") == F.col("first"), "left_semi").select("id", F.explode("bands").alias("band"))
    sizes = staged(buckets.groupBy("band").agg(F.count("*").alias("n")).where("n > 1"), "near-sizes")
    members = staged(buckets.join(sizes, "band").select("id", "band", "n"), "near-buckets")
    central = members.join(members.groupBy("id").agg(F.sum("n").alias("met")), "id")
    heads = staged(central.groupBy("band").agg(F.max_by("id", "met").alias("head")), "near-heads")
    pair = [F.least("id", "head").alias("a"), F.greatest("id", "head").alias("b")]
    tried = staged(members.join(heads, "band").where("id <> head").select(*pair).distinct(), "near-pairs")
    met = staged(members.select("id").distinct(), "near-met")
    met_texts = staged(texts.join(met, "id", "left_semi"), "near-met-texts")  # whole texts are only shuffled here
    links = staged(_similar(tried, met_texts, shingle_words, threshold), "near-links")
    groups = connected_components(links)

    placed = staged(
        members.join(groups, "id", "left").select("band", "id", "n", F.coalesce("component", "id").alias("part")), "near-placed"
    )
    mixed_up = placed.groupBy("band").agg(F.min("part").alias("least"), F.max("part").alias("most")).where("least < most")
    open_rows = staged(placed.join(staged(mixed_up.select("band"), "near-mixed"), "band"), "near-open")
    open_ids = staged(open_rows.select("id").distinct(), "near-open-texts")
    fine = _fine_signatures(met_texts.join(open_ids, "id", "left_semi"), shingle_words).join(sketches.select("id", "bands"), "id")
    slices = F.ceil(F.col("n") / block_rows)
    dealt = (
        open_rows.join(staged(fine, "near-fine"), "id")
        .select("band", "id", "part", "planes", "bands", F.pmod(F.xxhash64("id"), slices).alias("slice"), F.explode(F.sequence(F.lit(0).cast("long"), slices - 1)).alias("other"))
        .withColumns({"low": F.least("slice", "other"), "high": F.greatest("slice", "other")})
    )
    close = dealt.groupBy("band", "low", "high").applyInPandas(lambda block: _close_pairs(block, threshold), "a long, b long")
    rest = staged(staged(close, "near-close").join(tried, ["a", "b"], "left_anti"), "near-pairs")
    more = staged(_similar(rest, met_texts, shingle_words, threshold), "near-links")
    if not more.isEmpty():
        groups = connected_components(links.union(more))

    named = alike.join(groups, F.col("first") == F.col("id"), "left").select(
        "content", F.coalesce("component", "first").alias("group_id")
    )
    return sketches.select("id", "content").join(named, "content", "left").select("id", F.coalesce("group_id", "id").alias("group_id"))


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **settings) -> DataFrame:
    """``docs`` without the documents of which a near-duplicate with a smaller id exists.

    Takes the settings of ``near_duplicate_groups`` and keeps one document per group.
    """
    groups = near_duplicate_groups(docs, id_col=id_col, text_col=text_col, **settings)
    later = groups.where("id <> group_id").select(F.col("id").alias("_id"))
    rows = packed(docs, id=F.col(id_col).cast("long"))
    return unpacked(rows.join(later, F.col("id") == F.col("_id"), "left_anti"))
