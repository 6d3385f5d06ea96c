"""Language identification with a bidirectional recurrent network over bytes.

The network reads running text in both directions with gated recurrent units, in windows
of ``WINDOW`` bytes, and gives every position a probability for each language: letters,
digits, blanks and punctuation alike.  A document's probabilities are those of all its
positions pooled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorestream.llm.common import staged

UNKNOWN = "und"
WINDOW = 64


def text_windows(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The lower-cased texts' bytes in rows of ``WINDOW``, each row's length, and the rows of each text.

    The last row of a text is filled up with zeros.
    """
    raw = [t.lower().encode() for t in texts]
    sizes = np.array([len(r) for r in raw], dtype=np.int64)
    rows = -(-sizes // WINDOW)
    table = np.frombuffer(b"".join(r.ljust(int(n) * WINDOW, b"\0") for r, n in zip(raw, rows)), dtype=np.uint8)
    lengths = np.full(int(rows.sum()), WINDOW)
    ends = np.cumsum(rows)[sizes > 0] - 1
    lengths[ends] = (sizes[sizes > 0] - 1) % WINDOW + 1
    return table.reshape(-1, WINDOW), lengths, rows


class ByteNetwork:
    """Bidirectional gated recurrent units, and a softmax over ``languages`` per position.

    Both directions are worked out side by side: the first axis of a weight or state is
    the direction, and the second one of ``input`` and ``gates`` is the gate.
    """

    def __init__(self, languages: list[str], hidden: int = 16, seed: int = 7):
        draw, classes = np.random.default_rng(seed), len(languages)
        self.languages, self.hidden = languages, hidden
        new = lambda *shape: (draw.standard_normal(shape) / np.sqrt(shape[-2])).astype(np.float32)
        self.weights = {
            "input": 0.3 * draw.standard_normal((2, 3, 256, hidden)).astype(np.float32),
            "gates": new(2, 2, hidden, hidden),
            "state": new(2, hidden, hidden),
            "out": new(2, hidden, classes),
            "bias": np.zeros(classes, dtype=np.float32),
        }

    def _read(self, table: np.ndarray, keep: bool) -> tuple[np.ndarray, list[tuple]]:
        """The states after each step of both directions, and what the way back needs if ``keep``."""
        w, (rows, steps) = self.weights, table.shape
        entries = w["input"].reshape(-1, self.hidden)
        first = 256 * np.arange(6).reshape(2, 3, 1)
        state = np.zeros((2, rows, self.hidden), dtype=entries.dtype)
        states, kept = np.empty((steps, *state.shape), dtype=entries.dtype), []
        for t in range(steps):
            read = first + np.stack((table[:, t], table[:, steps - 1 - t]))[:, None]
            given = entries.take(read, axis=0)
            gates = np.matmul(state[:, None], w["gates"])
            gates += given[:, :2]
            gates *= 0.5
            np.tanh(gates, out=gates)
            gates *= 0.5
            gates += 0.5
            update, reset = gates[:, 0], gates[:, 1]
            fresh = np.matmul(reset * state, w["state"])
            fresh += given[:, 2]
            np.tanh(fresh, out=fresh)
            if keep:
                kept.append((read, state, update, reset, fresh))
            state = state + update * (fresh - state)
            states[t] = state
        return states, kept

    def positions(self, table: np.ndarray, keep: bool = False) -> tuple[np.ndarray, np.ndarray, list[tuple]]:
        """Probabilities for each position, row and language, with the states behind them."""
        states, kept = self._read(table, keep)
        score = states[:, 0] @ self.weights["out"][0]
        score += states[::-1, 1] @ self.weights["out"][1]
        score += self.weights["bias"]
        score -= score.max(axis=2, keepdims=True)
        np.exp(score, out=score)
        score /= score.sum(axis=2, keepdims=True)
        return score, states, kept

    def text_scores(self, texts: list[str]) -> np.ndarray:
        """For each text, the log-probabilities of the languages summed over all its positions."""
        table, lengths, rows = text_windows(texts)
        found = np.zeros((len(table) + 1, len(self.languages)))
        for at in range(0, len(table), 512):
            part = slice(at, at + 512)
            chances, *_ = self.positions(table[part])
            inside = np.arange(WINDOW)[:, None] < lengths[part]
            found[at + 1 : at + 1 + len(lengths[part])] = np.einsum("tbc,tb->bc", np.log(chances + np.float32(1e-6)), inside.astype(np.float32))
        total, ends = found.cumsum(axis=0), np.cumsum(rows)
        return total[ends] - total[ends - rows]

    def slopes(self, table: np.ndarray, lengths: np.ndarray, target: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """The mean loss per position, and its gradient by backpropagation through time."""
        w = self.weights
        chances, states, kept = self.positions(table, keep=True)
        weight = ((np.arange(table.shape[1])[:, None] < lengths) / lengths.sum()).astype(chances.dtype)[:, :, None]
        loss = -(np.log(np.take_along_axis(chances, target[None, :, None], axis=2) + 1e-9) * weight).sum()
        error = chances
        error[:, np.arange(len(target)), target] -= 1
        error *= weight
        errors = np.stack((error, error[::-1]), axis=1)  # by step, as each direction reads
        grad = {name: np.zeros_like(value) for name, value in w.items()}
        grad["out"] = np.matmul(states.swapaxes(2, 3), errors).sum(axis=0)
        grad["bias"] = error.sum(axis=(0, 1))
        down = np.matmul(errors, w["out"].swapaxes(1, 2))
        carried, given = np.zeros_like(states[0]), []
        for t in reversed(range(len(kept))):
            _, state, update, reset, fresh = kept[t]
            carried = carried + down[t]
            on_fresh = carried * update * (1 - fresh**2)
            through = np.matmul(on_fresh, w["state"].swapaxes(1, 2))
            on_gates = np.stack((carried * (fresh - state) * update * (1 - update), through * state * reset * (1 - reset)), axis=1)
            grad["state"] += np.matmul((reset * state).swapaxes(1, 2), on_fresh)
            grad["gates"] += np.matmul(state.swapaxes(1, 2)[:, None], on_gates)
            given.append(np.concatenate((on_gates, on_fresh[:, None]), axis=1))
            carried = carried * (1 - update) + through * reset + np.matmul(on_gates, w["gates"].swapaxes(2, 3)).sum(axis=1)
        read = np.concatenate([k[0].ravel() for k in reversed(kept)])
        order = np.argsort(read, kind="stable")
        entries, starts = np.unique(read[order], return_index=True)
        slopes = np.concatenate([g.reshape(-1, self.hidden) for g in given])[order]
        grad["input"].reshape(-1, self.hidden)[entries] = np.add.reduceat(slopes, starts)
        return float(loss), grad

    def fit(self, texts: list[str], target: np.ndarray, steps: int = 400, batch: int = 128, rate: float = 0.01, seed: int = 7) -> None:
        """Adam over random windows; every language counts alike, and so does every text of one."""
        table, lengths, rows = text_windows(texts)
        draw, starts = np.random.default_rng(seed), np.cumsum(rows) - rows
        weight = (rows > 0) / np.bincount(target[rows > 0], minlength=len(self.languages)).clip(1)[target]
        first = {n: np.zeros_like(v) for n, v in self.weights.items()}
        second = {n: np.zeros_like(v) for n, v in self.weights.items()}
        for step in range(1, steps + 1 if len(table) else 1):
            chosen = draw.choice(len(texts), batch, p=weight / weight.sum())
            pick = starts[chosen] + draw.integers(0, rows[chosen])
            _, grad = self.slopes(table[pick], lengths[pick], target[chosen])
            for name, slope in grad.items():
                first[name] = 0.9 * first[name] + 0.1 * slope
                second[name] = 0.99 * second[name] + 0.01 * slope**2
                scaled = first[name] / (1 - 0.9**step) / (np.sqrt(second[name] / (1 - 0.99**step)) + 1e-8)
                self.weights[name] -= (rate * (1 - 0.9 * step / steps) * scaled).astype(np.float32)


def train_language_network(labelled: DataFrame, max_rows: int = 400, id_col: str = "doc_id", text_col: str = "text", label_col: str = "lang", steps: int = 400) -> ByteNetwork | None:
    """Trains on up to ``max_rows`` whole texts per language, drawn by a hash of the id.

    Rows without a language or a text are not used; without any left, there is no network.
    """
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(label_col).alias("lang")).where("text is not null and lang is not null")
    drawn = F.xxhash64(F.lit(3), "id")
    sizes = rows.groupBy("lang").count()
    share = F.least(F.lit(1.0), 2.0 * max_rows / F.col("count"))  # then few rows are left to be ordered
    near = rows.join(F.broadcast(sizes), "lang").where(F.pmod(drawn, F.lit(1 << 20)) <= share * (1 << 20))
    languages = sorted(r.lang for r in sizes.collect())
    chosen = [near.where(F.col("lang") == lang).select("id", "text", "lang").orderBy(drawn, "id").limit(max_rows) for lang in languages]
    if not chosen:
        return None
    sample = chosen[0]
    for more in chosen[1:]:
        sample = sample.union(more)

    def fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, target = [], []
        for batch in batches:
            texts += batch["text"].to_pylist()
            target += [languages.index(lang) for lang in batch["lang"].to_pylist()]
        network = ByteNetwork(languages)
        network.fit(texts, np.array(target, dtype=int), steps)
        names = list(network.weights)
        yield pa.RecordBatch.from_pydict({"name": names, "value": [network.weights[n].astype(np.float32).tobytes() for n in names]})

    network = ByteNetwork(languages)
    for row in staged(sample, "language-sample").coalesce(1).mapInArrow(fitted, "name string, value binary").collect():
        network.weights[row.name] = np.frombuffer(row.value, dtype=np.float32).reshape(network.weights[row.name].shape)
    return network


def languages(docs: DataFrame, network: ByteNetwork | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, lang_pred, score)`` of every whole text.

    ``score`` is the pooled probability of the predicted language.  A null text, one without
    a letter, and any text where there is no network get ``und`` with a score of 0.
    """

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                part = batch.slice(at, 64)
                texts = [t if network and any(map(str.isalpha, t or "")) else "" for t in part["text"].to_pylist()]
                found, sure = [UNKNOWN] * len(texts), np.zeros(len(texts))
                if any(texts):
                    scores = network.text_scores(texts)
                    scores -= scores.max(axis=1, keepdims=True)
                    # The mean over positions would hide certainty; a root of the length keeps scores apart.
                    sizes = np.array([max(1, len(t)) for t in texts])
                    sure = 1 / np.exp(scores / np.sqrt(sizes)[:, None]).sum(axis=1) * np.array([t != "" for t in texts])
                    found = [network.languages[k] if t else UNKNOWN for t, k in zip(texts, scores.argmax(axis=1))]
                yield pa.RecordBatch.from_pydict({"doc_id": part["id"], "lang_pred": found, "score": pa.array(sure, pa.float64())})

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(named, "doc_id long, lang_pred string, score double")
