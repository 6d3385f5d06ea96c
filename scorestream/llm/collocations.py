"""Collocations: phrases whose words stand together far more often than chance has it.

Texts are read once and stored as shards of word numbers, each with its own word list.
Frequent words then get numbers that hold everywhere; a phrase with a rarer word cannot
be frequent itself.  Each shard counts its phrases of two and three words in counting
quotient filters over the packed numbers (``quotient_filter``), and filters of the same
slots merge across shards.  Slots are scrambled, so a language or phrase that fills a
third of all texts spreads over all tasks.
"""

from __future__ import annotations

from array import array
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorestream.llm.common import staged, with_position
from scorestream.llm.files import translated
from scorestream.llm.quotient_filter import from_filter, permuted, restored, summed, to_filter

#: A-Z are lowered, a tab is a blank, and what ends a piece of text is a full stop.
PIECES = bytes(b + 32 if 65 <= b <= 90 else 32 if b == 9 else 46 if b in b".,;:!?\n\x0b\x0c\r" else b for b in range(256))
SHARD_WORDS = 4_000_000
_FILTER = ["taken", "upper", "low", "counts"]


def word_shards(docs: DataFrame, shard_words: int = SHARD_WORDS) -> DataFrame:
    """``(shard, lang, numbers, words, uses)``: texts as numbers into the shard's ``words``, from 1.

    ``numbers`` are unsigned 32-bit integers; 0 ends a piece of text.
    """
    kinds = pa.schema([("shard", pa.int64()), ("lang", pa.string()), ("numbers", pa.binary()), ("words", pa.list_(pa.binary())), ("uses", pa.list_(pa.int64()))])

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() << 32
        lists: dict[str, defaultdict] = {}
        texts: dict[str, array] = {}

        def stored() -> Iterator[pa.RecordBatch]:
            for lang, numbers in texts.items():
                uses = np.bincount(np.frombuffer(numbers, dtype=np.uint32), minlength=len(lists[lang]))[1:]
                row = [[shard], [lang], [numbers.tobytes()], [list(lists[lang])[1:]], [uses]]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(row, kinds.types)], schema=kinds)
            lists.clear()
            texts.clear()

        held = 0
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                if lang not in lists:
                    lists[lang], texts[lang] = defaultdict(None, {b".": 0}), array("I")
                    lists[lang].default_factory = lists[lang].__len__
                numbers = texts[lang]
                before = len(numbers)
                for part in translated(text.as_py(), PIECES):
                    numbers.extend(map(lists[lang].__getitem__, part.replace(b".", b" . ").split()))
                numbers.append(0)
                held += len(numbers) - before
                if held >= shard_words:
                    yield from stored()
                    shard, held = shard + 1, 0
        yield from stored()

    return docs.mapInArrow(numbered, "shard long, lang string, numbers binary, words array<binary>, uses array<long>")


def packed(first: np.ndarray, second: np.ndarray, third: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Three numbers of ``bits`` bits as the two halves of one key."""
    cut, part = np.uint64(bits // 2), np.uint64((bits + 1) // 2)
    return first << cut | second >> part, (second & ((np.uint64(1) << part) - np.uint64(1))) << np.uint64(bits) | third


def unpacked(high: np.ndarray, low: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Undoes ``packed``."""
    cut, part, word = np.uint64(bits // 2), np.uint64((bits + 1) // 2), np.uint64(bits)
    second = (high & ((np.uint64(1) << cut) - np.uint64(1))) << part | low >> word
    return high >> cut, second, low & ((np.uint64(1) << word) - np.uint64(1))


def phrase_counts(shards: DataFrame, vocabulary: DataFrame, min_count: int, part_words: int = 1_000_000) -> DataFrame:
    """``(lang, first, second, third, a)``: phrases of frequent words that occur ``min_count`` times or more.

    ``vocabulary`` numbers the frequent words of each language from 1, as ``(lang, word, number)``.
    A phrase of two words has 0 as its first number.
    """
    size = shards.select(F.count("*"), F.sum(F.expr("length(numbers) div 4"))).first()
    words_read = size[1] or 0
    bits = int(vocabulary.agg(F.max("number")).first()[0] or 1).bit_length()
    half = (3 * bits + 1) // 2
    part_bits = min(half, max(0, words_read // part_words).bit_length())
    slot_bits = min(half, max(part_bits, (words_read // max(size[0], 1)).bit_length()))
    slots = 1 << (slot_bits - part_bits)

    def counted(texts: pa.Table, numbers: pa.Table) -> pa.Table:
        found = []
        for lang, raw in zip(texts["lang"].to_pylist(), texts["numbers"]):
            local = np.frombuffer(raw.as_py(), dtype=np.uint32)
            shared = np.zeros(int(local.max(initial=0)) + 1, dtype=np.uint64)
            shared[numbers["local"].to_numpy()] = numbers["number"].to_numpy()
            word = shared[local]
            two = np.flatnonzero((word[:-1] > 0) & (word[1:] > 0))
            three = two[:-1][two[1:] == two[:-1] + 1]
            keys = [packed(np.zeros(len(two), dtype=np.uint64), word[two], word[two + 1], bits), packed(word[three], word[three + 1], word[three + 2], bits)]
            high, low, counts = summed(*permuted(*map(np.concatenate, zip(*keys)), half), half)
            ends = np.searchsorted(high >> np.uint64(half - part_bits), np.arange(1 << part_bits, dtype=np.uint64), side="right")
            for part, (a, b) in enumerate(zip([0, *ends], ends)):
                if a < b:
                    found.append({"lang": lang, "part": part} | to_filter(high[a:b], low[a:b], counts[a:b], half, part * slots, slots, slot_bits))
        return pa.Table.from_pylist(found, pa.schema([("lang", pa.string()), ("part", pa.int32()), *[(name, pa.binary()) for name in _FILTER]]))

    def merged(filters: pa.Table) -> pa.Table:
        first_slot = filters["part"][0].as_py() * slots
        read = [from_filter(row, half, first_slot, slot_bits) for row in filters.select(_FILTER).to_pylist()]
        high, low, counts = map(np.concatenate, zip(*read))
        high, low, counts = summed(high, low, half, counts)
        often = counts >= min_count
        words = unpacked(*restored(high[often], low[often], half), bits)
        columns = [pa.repeat(filters["lang"][0], int(often.sum())), *[pa.array(w.astype(np.int64)) for w in words], pa.array(counts[often])]
        return pa.Table.from_arrays(columns, names=["lang", "first", "second", "third", "a"])

    listed = shards.select("shard", "lang", F.posexplode("words").alias("at", "word"))
    numbers = listed.join(vocabulary, ["lang", "word"]).select(
        F.col("shard").alias("of_shard"), F.col("lang").alias("of_lang"), (F.col("at") + 1).alias("local"), "number"
    )
    texts = shards.select("shard", "lang", "numbers").groupBy("shard", "lang")
    filters = texts.cogroup(numbers.groupBy("of_shard", "of_lang")).applyInArrow(
        counted, "lang string, part int, " + ", ".join(f"{name} binary" for name in _FILTER)
    )
    return filters.groupBy("lang", "part").applyInArrow(merged, "lang string, first long, second long, third long, a long")


def collocations(docs: DataFrame, min_count: int = 10, top: int = 2000, covered_pct: int = 50, shard_words: int = SHARD_WORDS) -> DataFrame:
    """The ``top`` phrases of two or three words of each language whose words belong together most.

    ``docs`` needs ``text`` and ``lang``; a null text is empty, a null language ``und``, and other
    columns are left out.  Repeated rows count each time.  Letters A-Z are lowered, punctuation
    and line ends end a phrase, blanks and tabs part its words.  A phrase that occurs ``a`` times,
    cut into parts that occur ``l`` and ``r`` times, scores ``floor(10^6 a^2 / (l r))``; its lowest
    cut counts, the earlier one of equals.  Phrases inside a longer frequent phrase that covers
    ``covered_pct`` percent of their uses are left out.

    Returns ``lang, rank, phrase, a, l, r, n, score``; ``n`` is the number of words in the language.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    shards = staged(word_shards(texts, shard_words), "word-shards")
    used = shards.select("lang", F.explode(F.arrays_zip("words", "uses")).alias("w")).select("lang", "w.words", "w.uses")
    counts = staged(used.groupBy("lang", F.col("words").alias("word")).agg(F.sum("uses").alias("uses")), "word-counts")
    frequent = counts.where(F.col("uses") >= min_count)
    buckets = 1 + frequent.count() // 50_000
    numbered = with_position(frequent.withColumn("bucket", F.pmod(F.xxhash64("word"), F.lit(buckets))), ["word"], "bucket", ["lang"])
    words = staged(numbered.select("lang", "word", "uses", (F.col("position") + 1).alias("number")), "frequent-words")
    phrases = staged(phrase_counts(shards, words.select("lang", "word", "number"), min_count), "phrase-counts")

    def word(place: str) -> DataFrame:
        return words.select("lang", F.col("number").alias(place), F.col("word").cast("string").alias(f"{place}_word"), F.col("uses").alias(f"{place}_uses"))

    def pair(a: str, b: str, name: str) -> DataFrame:
        return phrases.where("first = 0").select("lang", F.col("second").alias(a), F.col("third").alias(b), F.col("a").alias(name))

    triples = phrases.where("first > 0")
    ends = [triples.select("lang", F.col(a).alias("second"), F.col(b).alias("third"), "a") for a, b in (("first", "second"), ("second", "third"))]
    longer = ends[0].union(ends[1]).groupBy("lang", "second", "third").agg(F.max("a").alias("longer"))
    pairs = (
        phrases.where("first = 0").join(longer, ["lang", "second", "third"], "left")
        .where(f"longer is null or 100 * longer < {covered_pct} * a")
        .join(word("second"), ["lang", "second"]).join(word("third"), ["lang", "third"])
        .select("lang", F.concat_ws(" ", "second_word", "third_word").alias("phrase"), "a", F.array(F.struct(F.col("second_uses").alias("l"), F.col("third_uses").alias("r"))).alias("cuts"))
    )
    triples = (
        triples.join(pair("first", "second", "head"), ["lang", "first", "second"]).join(pair("second", "third", "tail"), ["lang", "second", "third"])
        .join(word("first"), ["lang", "first"]).join(word("second"), ["lang", "second"]).join(word("third"), ["lang", "third"])
        .select("lang", F.concat_ws(" ", "first_word", "second_word", "third_word").alias("phrase"), "a", F.array(
            F.struct(F.col("first_uses").alias("l"), F.col("tail").alias("r")), F.struct(F.col("head").alias("l"), F.col("third_uses").alias("r")),
        ).alias("cuts"))
    )
    # Products of three counts of up to 19 digits pass 64 bits.
    wide = "cast({} as decimal(19,0))"
    score = f"1000000 * cast(cast(a as decimal(13,0)) * cast(a as decimal(13,0)) as decimal(26,0)) div ({wide.format('x.l')} * {wide.format('x.r')})"
    best = F.expr(f"array_min(transform(cuts, (x, k) -> struct({score} as score, k, x.l as l, x.r as r)))")
    totals = counts.groupBy("lang").agg(F.sum("uses").alias("n"))
    scored = pairs.union(triples).withColumn("best", best).join(totals, "lang").select("lang", "phrase", "a", "best.l", "best.r", "n", "best.score")
    # A phrase beyond the first ``top`` of its share of the language cannot be among the first of all.
    order, ranked = [F.desc("score"), F.desc("a"), F.col("phrase")], scored.withColumn("share", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    for keys in (["lang", "share"], ["lang"]):
        ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
