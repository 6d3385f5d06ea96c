"""From crawled documents to packed training sequences.

Each stage takes the documents that the one before kept, and returns what it keeps with
the same columns; the last returns the packed pieces.  ``run`` writes every stage's
result to the shared checkpoint folder, so a lost executor never repeats a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorestream.llm import boilerplate, decontamination, near_duplicates, packing, toxicity
from scorestream.llm.common import staged
from scorestream.llm.queries import toxicity_labels, vocabulary_path
from scorestream.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, trained on the stored labels, does not reject."""
    weights = toxicity.train_toxicity(docs, toxicity_labels(spark, sf_dir))
    return toxicity.without_toxic(docs, weights)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that many sources share, or long passages that two share.

    A document made of such lines alone goes: each of them stands in an earlier document.
    """
    cleaned = boilerplate.without_boilerplate(docs).where("lines_removed = 0 or trim(text) <> ''")
    length = F.when(F.col("lines_removed") > 0, F.length("text")).otherwise(F.col("n_chars")).cast("long")
    return cleaned.withColumn("n_chars", length).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near-duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item, also not one with changed names or numbers."""
    return decontamination.without_benchmark(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens in as few sequences of 2048 as possible; one row per piece."""
    return packing.pack_documents(docs, vocabulary_path(), 2048)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_shared_lines),
    ("near dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the stored ``documents``; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
