"""Removal of lines that many sites share, such as licence notes and page furniture.

Every line's spread over distinct sites is kept as a HyperLogLog sketch, which merges
by aggregation: a line that stands in a third of all documents sends one small sketch
per task.  Only lines whose estimate lies close to the threshold are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorestream.llm.common import packed, staged, unpacked


#: A line's length in words; where words are not parted by blanks, six characters count as one.
_LENGTH = r"greatest(size(split(trim(line), r'\s+')), length(trim(line)) div 6)"


def _lines(rows: DataFrame) -> DataFrame:
    """One row per different non-blank line of a document: ``id``, ``site``, the hash ``line`` of its trimmed text, and its ``words``."""
    line = F.explode(F.array_distinct(F.split("text", "\n"))).alias("line")
    return rows.select("id", "site", line).where("trim(line) <> ''").selectExpr("id", "site", "xxhash64(trim(line)) as line", f"{_LENGTH} as words")


def _needed(min_sites: int) -> str:
    """The sites a line must stand on: the longer it is, the less likely it repeats by chance."""
    return f"least({min_sites}, case when words > 50 then 2 when words > 20 then 3 when words >= 5 then greatest(2, {min_sites} div 2) else {min_sites} end)"


#: A line of one word must stand in this part of all documents; each further word halves it.
EVERYDAY_SHARE = 0.02


def widespread_lines(
    docs: DataFrame,
    min_sites: int = 10,
    margin: float = 0.2,
    id_col: str = "doc_id",
    text_col: str = "text",
    site_col: str = "source",
) -> DataFrame:
    """``(line, keeper)``: hashes of the lines found on enough sites.

    Lines of under 5 words must stand on ``min_sites`` sites, those of 5 to 20 words on half
    as many, those of up to 50 words on 3 and longer passages on 2.
    They must also stand in a part of all documents that falls with their length, from
    ``EVERYDAY_SHARE`` for one word: short everyday sentences reach every site of a large
    collection, but their part of the documents stays the same.

    ``keeper`` is the smallest id of a document that holds the line.  Lines are
    compared without surrounding blanks; blank lines never count.  Documents without
    a site count as one site of their own.  Estimates within ``margin`` of the
    threshold are replaced by exact counts of distinct sites.
    """
    rows = docs.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.col(site_col).cast("string"), F.lit("")).alias("site"),
        F.col(text_col).alias("text"),
    )
    lines = _lines(rows)
    spread = lines.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(12))).alias("sites"), F.min("id").alias("keeper"), F.max("words").alias("words"), F.count("*").alias("holders")
    ).withColumn("needed", F.expr(_needed(min_sites)))
    common = F.col("holders") >= F.lit(EVERYDAY_SHARE * docs.count()) / F.pow(F.lit(2.0), F.col("words") - 1)
    likely = staged(spread.where(common & (F.col("sites") >= F.col("needed") * (1 - margin))), "line-spread")
    sure = F.col("sites") > F.col("needed") * (1 + margin)
    near = likely.where(~sure)
    exact = (
        lines.join(near.select("line"), "line", "left_semi")
        .groupBy("line", "site").agg(F.lit(1).alias("one"))
        .groupBy("line").count()
    )
    counted = near.join(exact, "line").where(F.col("count") >= F.col("needed"))
    return likely.where(sure).select("line", "keeper").union(counted.select("line", "keeper"))


def without_boilerplate(
    docs: DataFrame,
    min_sites: int = 10,
    margin: float = 0.2,
    id_col: str = "doc_id",
    text_col: str = "text",
    site_col: str = "source",
) -> DataFrame:
    """``docs`` with widespread lines taken out, and ``lines_removed`` per document.

    A widespread line stays in the one document with the smallest id that holds it, so
    no text is lost from the whole.  All documents stay: one made of such lines alone
    ends with an empty text, a null text stays null, and documents without such lines
    keep their text byte for byte.  Documents that share an id are treated alike.
    """
    lines = _lines(docs.select(F.col(id_col).alias("id"), F.lit("").alias("site"), F.col(text_col).alias("text")))
    common = staged(widespread_lines(docs, min_sites, margin, id_col, text_col, site_col), "boilerplate")
    found = (
        lines.join(common, "line").where(~F.col("id").eqNullSafe(F.col("keeper")))
        .groupBy(F.col("id").alias("_id")).agg(F.collect_set("line").alias("drop"))
    )
    rows = packed(docs, id=F.col(id_col), text=F.col(text_col)).join(found, F.col("id").eqNullSafe(F.col("_id")), "left")
    kept = F.expr("filter(split(text, '\n'), x -> not array_contains(drop, xxhash64(trim(x))))")
    changed = F.col("drop").isNotNull() & F.col("text").isNotNull()
    result = rows.withColumn("kept", F.when(changed, kept))
    return unpacked(
        result,
        **{
            text_col: F.when(changed, F.array_join("kept", "\n")).otherwise(F.col("text")),
            "lines_removed": F.when(changed, F.size(F.split("text", "\n")) - F.size("kept")).otherwise(F.lit(0)),
        },
    )
