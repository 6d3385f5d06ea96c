"""How far the sources of each language differ in the words they use.

Tasks count words with byte operations only: one translation table lowers the letters and
blanks every separator, a split gives the words, and a counter per document adds to the
counts of its source.  Sums per source leave a task, not words, so a source that holds a
third of all documents is counted wherever its documents lie.

A word's share in a source is smoothed and taken in billionths.  Two shares ``p`` and ``q``
diverge by ``(p - q)^2 / (p + q)``, rounded down.  All arithmetic is on integers.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorestream.llm.common import staged
from scorestream.llm.files import translated

#: Letters are lowered, bytes of other scripts stay, and everything else in ASCII is blank.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
UNIT = 1_000_000_000
_HELD = 400_000  # counts held by a task before they are passed on


def source_term_counts(docs: DataFrame) -> DataFrame:
    """``(lang, source, term, uses, documents)``: sums of one task, and a row without term for every group."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uses: dict[tuple[str, str], Counter] = {}
        documents: dict[tuple[str, str], Counter] = {}

        def summed() -> Iterator[pa.RecordBatch]:
            for (lang, source), terms in uses.items():
                n = len(terms)
                columns = [[lang] * (n + 1), [source] * (n + 1), [None, *terms], [0, *terms.values()], [0, *map(documents[lang, source].__getitem__, terms)]]
                kinds = [pa.string(), pa.string(), pa.binary(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["lang", "source", "term", "uses", "documents"])
            uses.clear()
            documents.clear()

        held = 0
        for batch in batches:
            for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), batch["text"]):
                found = Counter()
                for part in translated(text.as_py(), LETTERS):
                    found.update(part.split())
                group = uses.setdefault((lang, source), Counter())
                before = len(group)
                for term, n in found.items():
                    group[term] += n
                documents.setdefault((lang, source), Counter()).update(found.keys())
                held += len(group) - before
                if held > _HELD:
                    yield from summed()
                    held = 0
        yield from summed()

    return docs.mapInArrow(counted, "lang string, source string, term binary, uses long, documents long")


def _kept_terms(docs: DataFrame, min_documents: int) -> DataFrame:
    """``(lang, term, uses, sources)``: kept terms with the uses in each source that has any.

    The row without a term lists all sources of the language.
    """
    counts = source_term_counts(docs).repartition("lang", "term")  # the one shuffle: both sums below keep it
    per_source = counts.groupBy("lang", "term", "source").agg(F.sum("uses").alias("uses"), F.sum("documents").alias("documents"))
    terms = per_source.groupBy("lang", "term").agg(
        F.sum("uses").alias("uses"), F.sum("documents").alias("documents"), F.collect_list(F.struct("source", "uses")).alias("sources")
    )
    return staged(terms.where(F.col("term").isNull() | (F.col("documents") >= min_documents)).drop("documents"), "kept-terms")


def _with_share(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` with the smoothed share of ``uses`` among ``total`` uses of ``terms`` terms, in billionths."""
    part = f"cast(uses + 2 as decimal(20,0)) * {UNIT} div cast(total + 2 * terms as decimal(20,0))"
    return rows.withColumn(name, F.expr(f"1 + {part}"))


def _pair_sums(shares: DataFrame, groups: DataFrame, cells: int) -> DataFrame:
    """``(lang, source, item, value)`` for every two sources of a language, in both directions.

    Terms are dealt into blocks of about ``cells`` term-source pairs, and each block meets
    the list of all sources, so that a source without a term gets its smoothed share.
    """
    sources = F.count("*").over(Window.partitionBy("lang"))
    blocks = groups.withColumn("blocks", F.greatest(F.lit(1), F.ceil(F.col("terms") * sources / cells)).cast("int"))
    listed = blocks.select("lang", F.explode(F.expr("sequence(0, blocks - 1)")).alias("block"), "source", "unused")
    dealt = shares.join(blocks.select("lang", "blocks").distinct(), "lang").select(
        "lang", F.pmod(F.xxhash64("term"), "blocks").cast("int").alias("block"), "term", "source", "p"
    )

    def compared(terms: pa.Table, group: pa.Table) -> pa.Table:
        names = np.array(group["source"].to_pylist(), dtype=object)
        place = {name: at for at, name in enumerate(names)}
        term = terms["term"].combine_chunks().dictionary_encode().indices.to_numpy()
        p = np.repeat(group["unused"].to_numpy()[:, None], term.max(initial=-1) + 1, axis=1)
        p[[place[s] for s in terms["source"].to_pylist()], term] = terms["p"].to_numpy()
        found = [((p[i] - p[i + 1 :]) ** 2 // (p[i] + p[i + 1 :])).sum(axis=1) for i in range(len(p) - 1)]
        first, second = np.triu_indices(len(p), 1)
        lang = pa.repeat(group["lang"][0], len(first)) if len(names) else pa.array([], pa.string())
        value = np.concatenate([np.empty(0, dtype=np.int64), *found])
        columns = [lang, pa.array(names[first], pa.string()), pa.array(names[second], pa.string()), pa.array(value, pa.int64())]
        return pa.Table.from_arrays(columns, names=["lang", "source", "item", "value"])

    keys = ["lang", "block"]
    partial = dealt.groupBy(*keys).cogroup(listed.groupBy(*keys)).applyInArrow(compared, "lang string, source string, item string, value long")
    pairs = partial.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    return pairs.unionByName(pairs.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value"))


def source_divergence(docs: DataFrame, min_documents: int = 10, top_terms: int = 10, cells: int = 1 << 17) -> DataFrame:
    """How every source differs from the others of its language, and the terms that it overuses.

    ``docs`` needs ``text``, ``lang`` and ``source``; nulls count as empty strings, other
    columns are left out, and repeated rows count each time.  A language keeps the terms
    that stand in ``min_documents`` of its documents or more.  Returns ``lang, source, part,
    item, value, rank``:

    * part ``pair``: ``item`` is another source of the language, ``value`` the divergence
      summed over all kept terms, 0 if there are none;
    * part ``term``: ``item`` is a kept term with a larger share in the source than in the
      language, ``value`` its divergence; only the first ``top_terms``.

    Ranks follow the value, then the item's bytes.  A language with one source has no pairs.
    """
    texts = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")], F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    kept = _kept_terms(texts, min_documents)
    terms = kept.where("term is not null")
    used = terms.select("lang", "term", F.explode("sources").alias("s")).select("lang", "term", "s.source", "s.uses")
    languages = terms.groupBy("lang").agg(F.sum("uses").alias("total"), F.count("*").alias("terms"))
    occurring = kept.where("term is null").select("lang", F.explode("sources.source").alias("source"))
    groups = (
        occurring.join(used.groupBy("lang", "source").agg(F.sum("uses").alias("total")), ["lang", "source"], "left")
        .join(languages.select("lang", "terms"), "lang", "left")
        .na.fill(0, ["total", "terms"])
        .withColumn("uses", F.lit(0).cast("long"))
    )
    # Without terms there is no share; 0 + 2 * 0 would divide by zero.
    groups = _with_share(groups.withColumn("total", F.when(F.col("terms") == 0, 1).otherwise(F.col("total"))), "unused")
    groups = staged(groups.select("lang", "source", "total", "terms", "unused"), "source-totals")
    shares = _with_share(used.join(groups, ["lang", "source"]), "p").select("lang", "term", "source", "p")

    whole = _with_share(terms.join(languages, "lang"), "q").select("lang", "term", "q")
    overused = shares.join(whole, ["lang", "term"]).where("p > q").select(
        "lang", "source", F.col("term").cast("string").alias("item"), F.expr("(p - q) * (p - q) div (p + q)").alias("value")
    )
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    top = overused.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms)
    pairs = _pair_sums(shares, groups, cells).withColumn("rank", F.row_number().over(order))
    parts = [rows.withColumn("part", F.lit(part)) for part, rows in (("pair", pairs), ("term", top))]
    return parts[0].unionByName(parts[1]).select("lang", "source", "part", "item", "value", "rank")
