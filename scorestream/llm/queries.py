"""The text operators applied to the stored tables under one folder.

Each function takes ``(spark, folder)``, reads whole tables and returns one row per
document, page or vector, unless it says otherwise.  Vocabulary files are read from the
folder named by the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorestream.llm import boilerplate, collocations, decontamination, divergence, embeddings, harmonic, language, near_duplicates, packing, sharding, toxicity, warc, wavelet
from scorestream.sources.tables import read_table


def vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def toxicity_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity labels, without the third held out for measuring accuracy."""
    labels = read_table(spark, folder, "labels").select("doc_id", "toxic")
    return labels.where(toxicity.remainder(F.col("doc_id"), 3) != 1)


def boilerplate_free_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that many sources share, or long passages that two share."""
    documents = read_table(spark, folder, "documents")
    return boilerplate.without_boilerplate(documents).select("doc_id", "text", "lines_removed")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token pieces in sequences of 2048; one row per piece."""
    return packing.pack_documents(read_table(spark, folder, "documents"), vocabulary_path(), 2048)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity; ``held_out`` marks those whose labels were not learned."""
    documents = read_table(spark, folder, "documents")
    weights = toxicity.train_toxicity(documents, toxicity_labels(spark, folder))
    return toxicity.toxicity_scores(documents, weights).select(
        "doc_id",
        F.coalesce(toxicity.remainder(F.col("doc_id"), 3) == 1, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near-duplicates; the first of each group is ``kept``."""
    groups = near_duplicates.near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.select(F.col("id").alias("doc_id"), "group_id", F.col("id").eqNullSafe(F.col("group_id")).alias("kept"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of equal counts and like mixture of sources."""
    rows = read_table(spark, folder, "documents").select(
        "doc_id",
        "source",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
    )
    placed = sharding.interleaved_shards(rows, 16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links between vectors of one label with a cosine of 0.98 or more, and their components."""
    return embeddings.near_duplicate_vectors(read_table(spark, folder, "embeddings"), 0.98)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document and benchmark item found in it."""
    return decontamination.contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages written to web archives and read back; one row per page from its record."""
    archives = warc.write_archives(read_table(spark, folder, "pages"))
    return warc.read_archives(archives).withColumnRenamed("record_id", "page_id")


def token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Documents written to wavelet shard files and read back; one row per document."""
    shards = wavelet.write_token_shards(read_table(spark, folder, "documents"), vocabulary_path())
    return wavelet.read_token_shards(shards)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language; ``held_out`` marks the quarter that was not learned from."""
    documents = read_table(spark, folder, "documents")
    held_out = toxicity.remainder(F.col("doc_id"), 4) == 2
    network = language.train_language_network(documents.where(~held_out))
    return language.languages(documents, network).select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score")


def harmonically_packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token pieces that fill sequences of 2048 without padding; one row per piece."""
    return harmonic.harmonic_packing(read_table(spark, folder, "documents"), vocabulary_path(), 2048)


def source_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ, and the words that each overuses."""
    return divergence.source_divergence(read_table(spark, folder, "documents"))


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return collocations.collocations(read_table(spark, folder, "documents"))
