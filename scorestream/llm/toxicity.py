"""Toxicity scores from a linear classifier over character n-grams.

Each n-gram of a text counts as present or absent, scaled by its naive Bayes log-count
ratio between toxic and other texts; a regularised logistic regression weighs them.
N-grams are hashed into a fixed number of features, so the model's size is fixed too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorestream.llm.common import packed, staged, unpacked

FEATURES = 1 << 18
SIZES = (4, 5, 6)
_BLOCK = 1 << 20
_MULTIPLIER = np.uint32(0x9E3779B1)


def ngram_features(text: str | None) -> np.ndarray:
    """The sorted features of the n-grams (of bytes) in the lower-cased text between blanks."""
    raw = np.frombuffer(f" {text or ''} ".lower().encode(), dtype=np.uint8)
    seen = np.zeros(FEATURES, dtype=bool)
    for start in range(0, len(raw), _BLOCK):  # blocks overlap, so no n-gram is lost
        part = raw[start : start + _BLOCK + SIZES[-1] - 1].astype(np.uint32)
        value = np.zeros(len(part), dtype=np.uint32)
        for n in range(1, SIZES[-1] + 1):
            if len(part) < n:
                break
            value = (value[: len(part) - n + 1] ^ part[n - 1 :]) * _MULTIPLIER
            value ^= value >> np.uint32(15)
            if n in SIZES:
                seen[value % np.uint32(FEATURES)] = True
    return np.flatnonzero(seen).astype(np.int32)


def fitted_weights(texts: list[np.ndarray], toxic: np.ndarray, kept: int = 3000, steps: int = 300, penalty: float = 1e-3, even: float = 0.5) -> np.ndarray:
    """The weight of every feature, and the bias as last value.

    ``texts`` holds the features of each text.  Only the ``kept`` features that speak most
    clearly for toxic texts get a weight: long texts hold most other n-grams anyway.  With one class alone, the weights are
    zero and the bias gives that class.
    """
    weights = np.zeros(FEATURES + 1)
    if not len(texts) or toxic.all() or not toxic.any():
        weights[-1] = 5.0 if len(texts) and toxic.all() else -5.0
        return weights
    share = np.zeros((2, FEATURES))
    for features, label in zip(texts, toxic):
        share[int(label), features] += 1
    rows = np.array([(~toxic).sum(), toxic.sum()])[:, None]
    ratio = np.diff(np.log((share + 0.5) / (rows + 1)), axis=0)[0]
    strength = np.diff(share / rows, axis=0)[0] * np.maximum(ratio, 0)
    strength[share.sum(axis=0) < 2] = 0
    used = np.argsort(-strength)[:kept]
    used = used[strength[used] > 0]
    ratio_used, place = ratio[used], np.full(FEATURES, -1)
    place[used] = np.arange(len(used))
    inside = [p[p >= 0] for p in (place[t] for t in texts)]
    row = np.repeat(np.arange(len(texts)), [len(p) for p in inside])
    column = np.concatenate(inside).astype(int)
    scale = ratio_used[column]
    balance = np.where(toxic, 1 / toxic.sum(), 1 / (~toxic).sum()) ** even
    balance /= balance.sum()
    w, bias = np.zeros(len(used)), 0.0
    first, second = np.zeros(len(used) + 1), np.zeros(len(used) + 1)
    for step in range(1, steps + 1):  # Adam on the full sample
        margin = np.bincount(row, w[column] * scale, minlength=len(texts)) + bias
        error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - toxic) * balance
        slope = np.append(np.bincount(column, error[row] * scale, minlength=len(used)) + penalty * w, error.sum())
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        move = 0.02 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        w, bias = w - move[:-1], bias - move[-1]
    weights[used], weights[-1] = w * ratio_used, bias
    return weights


def train_toxicity(
    docs: DataFrame, labels: DataFrame, max_rows: int = 4000, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic"
) -> np.ndarray:
    """Fits the classifier on up to ``max_rows`` texts of each class, drawn by a hash of the id.

    ``labels`` has an id and a label per row; rows without a label or document are not used,
    and a null text counts as empty.  Only ids are shuffled to draw the sample.
    """

    def featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([ngram_features(t).tobytes() for t in batch["text"].to_pylist()], pa.binary())
            yield pa.RecordBatch.from_pydict({"toxic": batch["toxic"], "features": found})

    def fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, toxic = [], []
        for batch in batches:
            texts += [np.frombuffer(x.as_py(), dtype=np.int32) for x in batch["features"]]
            toxic += batch["toxic"].to_pylist()
        yield pa.RecordBatch.from_pydict({"weights": [fitted_weights(texts, np.array(toxic, dtype=bool)).astype(np.float32).tobytes()]})

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    marked = labels.select(F.col(id_col).alias("id"), (F.col(label_col) == 1).alias("toxic")).where("toxic is not null")
    candidates = marked.join(texts.select("id"), "id", "left_semi")
    order = F.xxhash64(F.lit(1), F.col("id"))
    chosen = [candidates.where(F.col("toxic") == kind).orderBy(order, "id").limit(max_rows) for kind in (True, False)]
    drawn = staged(chosen[0].union(chosen[1]), "toxicity-ids")  # at most 2 * max_rows ids
    sample = texts.join(F.broadcast(drawn), "id")
    features = staged(sample.repartition(16, "id").mapInArrow(featured, "toxic boolean, features binary"), "toxicity-features")
    found = features.coalesce(1).mapInArrow(fitted, "weights binary").collect()
    return np.frombuffer(found[0].weights, dtype=np.float32) if found else fitted_weights([], np.empty(0, dtype=bool)).astype(np.float32)


def toxicity_scores(docs: DataFrame, weights: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, score)``: how likely each whole text is toxic, from 0 to 1.

    Null and empty texts are scored as a text without words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)  # 1 MB, whatever the data

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            margin = np.array([model[ngram_features(t.as_py())].sum(dtype=float) for t in batch["text"]]) + model[-1]
            score = 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
            yield pa.RecordBatch.from_pydict({"doc_id": batch["id"], "score": pa.array(score, pa.float64())})

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(scored, "doc_id long, score double")


def without_toxic(docs: DataFrame, weights: np.ndarray, threshold: float = 0.7, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that score ``threshold`` or more."""
    toxic = toxicity_scores(docs, weights, id_col, text_col).where(F.col("score") >= threshold).select(F.col("doc_id").alias("_id"))
    return unpacked(packed(docs, id=F.col(id_col).cast("long")).join(staged(toxic, "toxic-documents"), F.col("id") == F.col("_id"), "left_anti"))


def remainder(id_column: Column, divisor: int) -> Column:
    """A fixed split of documents: the CRC-32 of the id's text, modulo ``divisor``."""
    return F.crc32(id_column.cast("string").cast("binary")) % divisor
