"""Collocations on small made-up texts against a plain count of all phrases."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from scorestream.llm.collocations import collocations, packed, unpacked
from scorestream.llm.quotient_filter import from_filter, permuted, restored, summed, to_filter


@pytest.mark.parametrize("bits", [1, 7, 21, 22, 41])
def test_filters_lose_nothing(bits):
    rng = np.random.default_rng(bits)
    words = [rng.integers(0, min(1 << bits, 50), 3000).astype(np.uint64) + np.uint64(max(0, (1 << bits) - 50)) for _ in range(3)]
    half = (3 * bits + 1) // 2
    high, low, counts = summed(*permuted(*packed(*words, bits), half), half)
    assert (np.diff(high.astype(object)) >= 0).all()
    slot_bits = min(half, 5)
    stored = to_filter(high, low, counts, half, 0, 1 << slot_bits, slot_bits)
    high, low, counts = from_filter(stored, half, 0, slot_bits)
    high, low, counts = summed(np.tile(high, 2), np.tile(low, 2), half, np.tile(counts, 2))  # merged with itself
    got = zip(*[w.tolist() for w in unpacked(*restored(high, low, half), bits)])
    assert dict(zip(got, counts.tolist())) == {k: 2 * n for k, n in Counter(zip(*[w.tolist() for w in words])).items()}


def plain_collocations(docs, min_count, top):
    phrases = defaultdict(Counter)
    for text, lang in docs:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        counts = phrases[lang or "und"]
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            for n in (1, 2, 3):
                counts.update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    rows = set()
    for lang, f in phrases.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        covering = defaultdict(int)
        for p, a in often.items():
            if len(p) == 3:
                for q in (p[:2], p[1:]):
                    covering[q] = max(covering[q], a)
        found = []
        for p, a in often.items():
            if 100 * covering[p] >= 50 * a:
                continue
            score, _, l, r = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), l, r))
        rows |= {(lang, i, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:top], 1)}
    return rows


def test_matches_a_plain_count(spark):
    rng = np.random.default_rng(11)
    words = ["New", "york", "city", "Ünder", "a", "the", "of", "x-y", "the\xa0end", "12", "rare1", "rare2"]
    marks = [" ", " ", " ", "  ", "\t", ". ", ",", "\r\n", "; "]
    chance = np.array([5, 5, 4, 3, 6, 6, 6, 2, 2, 2, 0.1, 0.1]) / 41.2
    docs = [
        ("".join(str(rng.choice(words, p=chance)) + str(rng.choice(marks)) for _ in range(rng.integers(0, 40))), [None, "en", "en", "de"][i % 4])
        for i in range(200)
    ]
    docs += [(None, "en"), ("", None), (docs[1][0], "en"), (docs[1][0], "en"), ("new york " * 2000, "en"), ("Only once", "la")]
    df = spark.createDataFrame([(*d, "x", 5) for d in docs], "text string, lang string, word string, a int").repartition(4)
    for shard_words, top in ((500, 2000), (4_000_000, 7)):
        got = collocations(df, 10, top, shard_words=shard_words)
        assert [t for _, t in got.dtypes] == ["string", "bigint", "string", *["bigint"] * 5]
        got = [tuple(r) for r in got.collect()]
        assert len(got) == len(set(got)) and set(got) == plain_collocations(docs, 10, top)


def test_empty_tables_and_texts(spark):
    schema = "text string, lang string"
    assert collocations(spark.createDataFrame([], schema)).count() == 0
    assert collocations(spark.createDataFrame([(None, None), ("one", "en")], schema)).count() == 0
