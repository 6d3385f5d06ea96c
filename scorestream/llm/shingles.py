"""Word shingles of a text as 64-bit hashes, computed with numpy."""

from __future__ import annotations

import re

import numpy as np

BLOCK = 1 << 20
_BASE = np.uint64(0x100000001B3)
_POWERS = np.multiply.accumulate(np.full(BLOCK + 8, _BASE, dtype=np.uint64))
_GAP = re.compile(r"[\W_]+")


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit integers (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: str | None) -> np.ndarray:
    """One hash per word of the lower-cased text; letters and digits make words."""
    words = _GAP.sub(" ", (text or "").lower()).strip()
    found = []
    while words:
        # Long texts are hashed in blocks that end between words (or inside a huge one).
        end = words.rfind(" ", 0, BLOCK // 4) if len(words) > BLOCK // 4 else len(words)
        end = end if end > 0 else BLOCK // 4
        raw = np.frombuffer(words[:end].encode(), dtype=np.uint8)
        words = words[end:].lstrip(" ")
        starts = np.concatenate(([0], np.flatnonzero(raw == 32) + 1))
        place = np.arange(len(raw)) - np.repeat(starts, np.diff(starts, append=len(raw)))
        value = np.where(raw == 32, 0, raw).astype(np.uint64) * _POWERS[place]
        found.append(np.add.reduceat(value, starts))
    return mixed(np.concatenate(found)) if found else np.empty(0, dtype=np.uint64)


def weighted_shingles(text: str | None, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes of ``size`` consecutive words, and how often each occurs.

    A text of fewer words has one shingle of all its words; one without words has none.
    """
    words = word_hashes(text)
    if not len(words):
        return words, np.empty(0, dtype=np.int64)
    size = min(size, len(words))
    value = np.zeros(len(words) - size + 1, dtype=np.uint64)
    for k in range(size):
        value = value * np.uint64(0x9E3779B97F4A7C15) + words[k : k + len(value)]
    return np.unique(mixed(value), return_counts=True)
