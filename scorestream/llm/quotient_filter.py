"""Counting quotient filters over packed integers, lossless and mergeable.

A key of ``2 * half`` bits is first scrambled by a permutation that can be undone.  Its
upper bits, the quotient, name a slot; the rest, the remainder, is stored whole.  Within
a filter the remainders lie in the order of their slots, and each slot only says how many
are its own.  So a key costs its remainder, its counter and a share of its slot, no two keys
are ever confused, and filters of one shape merge by merging their sorted entries.
"""

from __future__ import annotations

import numpy as np

_ROUNDS = [np.uint64(m) for m in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93)]


def _scrambled(half_key: np.ndarray, multiplier: np.uint64, half: int) -> np.ndarray:
    mixed = (half_key + np.uint64(1)) * multiplier
    return (mixed ^ (mixed >> np.uint64(32))) * multiplier >> np.uint64(64 - half)


def permuted(high: np.ndarray, low: np.ndarray, half: int) -> tuple[np.ndarray, np.ndarray]:
    """Scrambles keys given as two halves of ``half`` bits (1 to 63); a Feistel network."""
    for multiplier in _ROUNDS:
        high, low = low, high ^ _scrambled(low, multiplier, half)
    return high, low


def restored(high: np.ndarray, low: np.ndarray, half: int) -> tuple[np.ndarray, np.ndarray]:
    """Undoes ``permuted``."""
    for multiplier in reversed(_ROUNDS):
        high, low = low ^ _scrambled(high, multiplier, half), high
    return high, low


def summed(high: np.ndarray, low: np.ndarray, half: int, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct scrambled keys in ascending order, with the sums of their counts (1 each if not given)."""
    if half <= 32:
        key = high << np.uint64(half) | low
        if counts is None:
            key.sort()
        else:
            order = np.argsort(key, kind="stable")
            key, counts = key[order], counts[order]
        high, low = key >> np.uint64(half), key & np.uint64((1 << half) - 1)
    else:
        order = np.lexsort((low, high))
        high, low, counts = high[order], low[order], None if counts is None else counts[order]
    new = (high[1:] != high[:-1]) | (low[1:] != low[:-1])
    first = np.flatnonzero(np.concatenate((np.ones(min(len(high), 1), dtype=bool), new)))
    sums = np.diff(first, append=len(high)) if counts is None else np.add.reduceat(counts, first) if len(first) else counts
    return high[first], low[first], sums


def _narrow(values: np.ndarray) -> np.ndarray:
    """The same values in the smallest unsigned type that holds them."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))


def to_filter(high: np.ndarray, low: np.ndarray, counts: np.ndarray, half: int, first_slot: int, slots: int, slot_bits: int) -> dict[str, bytes]:
    """The filter over ``slots`` slots from ``first_slot`` on, of sorted distinct scrambled keys.

    A slot is the upper ``slot_bits`` of a key, at most ``half``.
    """
    rest = np.uint64(half - slot_bits)
    taken = np.bincount((high >> rest).astype(np.int64) - first_slot, minlength=slots)
    upper = high & ((np.uint64(1) << rest) - np.uint64(1))
    parts = {"taken": _narrow(taken), "upper": _narrow(upper), "low": _narrow(low), "counts": _narrow(counts)}
    return {name: values.dtype.str[1:].encode() + values.tobytes() for name, values in parts.items()}


def from_filter(stored: dict[str, bytes], half: int, first_slot: int, slot_bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sorted scrambled keys of a filter, as halves, and their counts."""
    parts = {name: np.frombuffer(raw, dtype=raw[:2].decode(), offset=2) for name, raw in stored.items()}
    slot = np.repeat(np.arange(len(parts["taken"]), dtype=np.uint64) + np.uint64(first_slot), parts["taken"])
    high = slot << np.uint64(half - slot_bits) | parts["upper"].astype(np.uint64)
    return high, parts["low"].astype(np.uint64), parts["counts"].astype(np.int64)
