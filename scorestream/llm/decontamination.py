"""Finds benchmark questions in documents, also where names and numbers were changed.

Texts become templates: numbers, runs of capitalised words and units of measure are replaced
by typed placeholders, and windows of template words are joined by hash.  A question with
other parameters then still matches.  Every text is also taken in lower case, where only
numbers and units are replaced, so a copy in capitals matches too.  What was replaced must
mostly map one to one between the question and the document, so texts that only share a
common frame are left alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorestream.llm.common import packed, staged, unpacked

#: Words taken as a unit when they follow a number.
UNITS = (
    "mm cm m km in ft yd mi miles mg g kg t lb oz ml l s sec min h hours minutes seconds days weeks years"
    " percent eur usd euro euros dollar dollars cents"
).split()
BROADCAST_WINDOWS = 1_000_000

#: A number with its separators, a run of capitalised words, or a single word.
_WORDS = (
    r"[0-9][\p{L}\p{N}]*+(?:[.,:/\u0027\u00a0\u202f][0-9][\p{L}\p{N}]*+)*+"
    r"|NAME(?:[ \u00a0\u0027\u2019-]NAME)*+|[\p{L}\p{N}]++"
).replace("NAME", r"[\p{L}\p{N}&&[^\p{Lu}]]*+\p{Lu}[\p{L}\p{N}]*+")
_NUMBER = "ascii({0}) between 48 and 57"
#: A word's template form: # for a number, @ for a name, ~ for a unit, or the word itself.
_FORM = f"""case
  when {_NUMBER.format("w")} then '#'
  when lower(w) <> w then '@'
  when i > 0 and {_NUMBER.format("words[i - 1]")} and w in ({", ".join(f"'{u}'" for u in UNITS)}) then '~'
  else w end"""


def _windows(rows: DataFrame, size: int) -> DataFrame:
    """``(id, cased, words, at, window)``: the hash of each window of ``size`` template words, and its place.

    Each text is taken twice, as written (``cased``) and in lower case; hashes of the two
    never meet.  ``words`` holds the whole text's words; a number or a name of several words
    is one.  Arrays that later steps look into are bound as lambda variables, so that they
    are built once per text.
    """
    words = f"regexp_extract_all(text, r'{_WORDS}', 0)"
    hashed = ", ".join(f"forms[i + {k}]" for k in range(size))
    places = f"if(size(words) < {size}, array(), sequence(0, size(words) - {size}))"
    windows = f"transform({places}, i -> xxhash64(cased, {hashed}))"
    forms = f"transform(array(transform(words, (w, i) -> xxhash64({_FORM}))), forms -> {windows})[0]"
    both = F.expr(f"transform(array({words}), words -> struct(words, {forms} as windows))[0]")
    forms_of = F.expr("inline(array(struct(true as cased, text), struct(false as cased, lower(upper(text)) as text)))")
    return rows.select("id", forms_of).select("id", "cased", both.alias("both")).select("id", "cased", F.col("both.words").alias("words"), F.posexplode("both.windows").alias("at", "window"))


def _covered(places: str, size: int) -> str:
    """How many windows a text has that is as long as the words under the windows at ``places``."""
    return f"size(array_distinct(flatten(transform({places}, i -> sequence(i, i + {size - 1}))))) - {size - 1}"


def _whole_items(texts: DataFrame, items: DataFrame, min_words: int) -> DataFrame:
    """``(doc_id, item_id)`` where a text holds all words of an item in a row, in any case.

    Items of fewer than ``min_words`` words are found only in texts without other words.
    """
    words = F.expr(r"regexp_extract_all(lower(upper(text)), r'[\p{L}\p{N}]++', 0)").alias("words")
    wanted = staged(items.select(F.col("id").alias("item_id"), words).where("size(words) > 0"), "short-benchmark-items")
    lengths = [row.n for row in wanted.selectExpr("size(words) as n").distinct().collect()]  # at most one per length
    if not lengths:
        return wanted.selectExpr("item_id as doc_id", "item_id").where("false")
    runs = "inline(transform(if(n <= size(words), sequence(0, size(words) - n), array()), i -> struct(slice(words, i + 1, n) as words)))"
    held = texts.select(F.col("id").alias("doc_id"), words).withColumn("n", F.explode(F.lit(lengths))).where(f"n >= {min_words} or n = size(words)")
    return held.selectExpr("doc_id", runs).join(wanted, "words").select("doc_id", "item_id").distinct()


def contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 6,
    min_literals: int = 3,
    min_share: float = 0.5,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """``(doc_id, item_id, share, same_values)`` for each benchmark item found in a document.

    ``share`` is the part of the item's windows found in one place of the document; it is
    ``min_share`` or more.  Windows broken by a word added, left out or changed count as found
    when those around them hold their other words.  Where values were changed in conflicting
    ways, ``share`` is no more than the part of the changes without conflict, or the part of
    the windows that stand word for word, if that is more.  ``same_values`` tells a verbatim
    occurrence, in any case, from one with changed names, numbers or units.  Windows of ``window`` words
    with fewer than ``min_literals`` words besides placeholders are not used.  Items without
    any usable window, short ones above all, are found where all their words stand in a row; those
    of fewer than ``min_literals`` words only where nothing else stands.  Null texts and empty
    texts match nothing.  Repeated items are reported each.
    """
    taken = f"slice(words, at + 1, {window})"
    literals = f"size(filter({taken}, w -> not {_NUMBER.format('w')} and lower(w) = w)) >= {min_literals}"
    items = staged(
        _windows(benchmark.select(F.col(item_id_col).alias("id"), F.col(item_text_col).alias("text")), window)
        .where(literals).selectExpr("id as item_id", "cased", "window", "at as item_at", "size(words) as length", f"{taken} as item_words"),
        "benchmark-windows",
    )
    totals = items.groupBy("item_id", "cased").agg(F.expr(_covered("collect_set(item_at)", window)).alias("windows"))
    known = items.select("window").distinct()
    known = F.broadcast(known) if items.count() <= BROADCAST_WINDOWS else known
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    hits = staged(
        _windows(texts, window).join(known, "window", "left_semi").selectExpr("id as doc_id", "window", "at", f"{taken} as doc_words"),
        "benchmark-hits",
    )
    pairs = "filter(zip_with(item_words, doc_words, (a, b) -> struct(a as a, b as b)), p -> lower(p.a) <> p.a or lower(p.b) <> p.b or ascii(p.a) < 58 or p.a <> p.b)"
    # Words added or left out move the rest of an occurrence.  Two windows moved apart by up to the item's length share a place.
    near = F.expr("explode(transform(array(0, 1), k -> floor((at - item_at) / length) + k))").alias("place")
    places = (
        hits.join(items, "window").select("*", near).groupBy("doc_id", "item_id", "cased", "place")
        .agg(
            F.expr(_covered("collect_set(item_at)", window)).alias("found"),
            F.expr(_covered("collect_set(if(item_words = doc_words, item_at, null))", window)).alias("verbatim"),
            F.array_distinct(F.flatten(F.collect_set(F.expr(pairs)))).alias("pairs"),
        )
        .withColumn("same", F.expr("forall(pairs, p -> p.a = p.b)"))
    )
    # 1 where each changed word stands for one word everywhere in the occurrence, and the other way round.
    steady = "if(size(pairs) = 0, 1, least(size(array_distinct(pairs.a)), size(array_distinct(pairs.b))) / size(pairs))"
    share = F.expr(f"greatest(verbatim / windows, least(found / windows, {steady}))")
    shares = places.join(totals, ["item_id", "cased"]).withColumn("share", share).where(F.col("share") >= min_share)
    # The place that holds most of the item tells whether values changed: lower-case windows pass over a changed name.
    best = shares.groupBy("doc_id", "item_id").agg(F.max("share").alias("share"), F.max(F.struct(F.col("found") / F.col("windows"), "same")).alias("fullest"))
    others = benchmark.select(F.col(item_id_col).alias("id"), F.col(item_text_col).alias("text"))
    others = others.join(totals.select(F.col("item_id").alias("id")).distinct(), "id", "left_anti")
    whole = _whole_items(texts, others, min_literals).select("doc_id", "item_id", F.lit(1.0).alias("share"), F.lit(True).alias("same_values"))
    return best.select("doc_id", "item_id", "share", F.col("fullest.same").alias("same_values")).union(whole)


def without_benchmark(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", **settings) -> DataFrame:
    """``docs`` without the documents that hold an item of ``benchmark``.

    Takes the settings of ``contaminated``.  Documents without an id are kept.
    """
    found = staged(contaminated(docs, benchmark, id_col=id_col, **settings).select(F.col("doc_id").alias("_id")).distinct(), "benchmark-documents")
    return unpacked(packed(docs, id=F.col(id_col)).join(found, F.col("id") == F.col("_id"), "left_anti"))
