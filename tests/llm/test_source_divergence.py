"""Source divergence on small made-up documents against a plain count of all terms."""

import re
from collections import Counter, defaultdict

import numpy as np

from scorestream.llm.divergence import LETTERS, source_divergence
from scorestream.llm.files import translated

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "text string, lang string, source string, term string, total int"


def plain_divergence(docs, min_documents, top):
    uses, spread = defaultdict(Counter), defaultdict(Counter)
    sources = defaultdict(set)
    for text, lang, source in docs:
        lang, source = lang or "", source or ""
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in TERM.findall(text or "")]
        sources[lang].add(source)
        uses[lang, source].update(words)
        uses[lang].update(words)
        spread[lang].update(set(words))
    rows = set()
    for lang, names in sources.items():
        kept = [t for t, n in spread[lang].items() if n >= min_documents]

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 2) // (total + 2 * len(kept)) for t in kept}

        def gap(p, q):
            return (p - q) ** 2 // (p + q)

        whole, of = shares(uses[lang]), {s: shares(uses[lang, s]) for s in names}
        for s in names:
            pairs = [(sum(gap(of[s][t], of[o][t]) for t in kept), o) for o in names - {s}]
            terms = [(gap(of[s][t], whole[t]), t) for t in kept if uses[lang, s][t] and of[s][t] > whole[t]]
            for part, found, most in (("pair", pairs, None), ("term", terms, top)):
                found.sort(key=lambda x: (-x[0], x[1].encode()))
                rows |= {(lang, s, part, item, value, rank) for rank, (value, item) in enumerate(found[:most], 1)}
    return rows


def test_matches_a_plain_count(spark):
    rng = np.random.default_rng(3)
    words = ["Alpha", "beta", "été", "ÉTÉ", "x1y", "don't", "漢字", "gamma_ray", "delta", "eps"]
    docs = [
        (" ".join(rng.choice(words, rng.integers(0, 12))), str(rng.choice(["en", "fr"])), f"s{int(rng.integers(0, 5)) ** 2 // 5}") for _ in range(150)
    ]
    docs += [(None, None, None), ("", "de", "only"), ("lone word", "de", None), (None, "en", "empty"), docs[0], docs[0]]
    df = spark.createDataFrame([(*d, "x", 7) for d in docs], SCHEMA).repartition(5)
    for cells in (1 << 20, 8):
        got = source_divergence(df, 10, 3, cells)
        assert got.dtypes == [("lang", "string"), ("source", "string"), ("part", "string"), ("item", "string"), ("value", "bigint"), ("rank", "int")]
        got = [tuple(r) for r in got.collect()]
        assert len(got) == len(set(got)) and set(got) == plain_divergence(docs, 10, 3)


def test_long_texts_are_read_in_blocks_that_end_between_words():
    text = ("Word " * 900_000 + "x" * 5_000_000 + " end").encode()
    counts = Counter(w for part in translated(text, LETTERS) for w in part.split())
    assert counts == {b"word": 900_000, b"x" * 5_000_000: 1, b"end": 1}


def test_empty_table(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0
