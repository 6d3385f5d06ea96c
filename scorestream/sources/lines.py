"""Raw score lines: reading log folders as text, and the stored line table.

Log files are read with ``\\n`` as the only line separator, so a carriage return
at the end of a line stays part of the line (the grammar accepts it as trailing
whitespace, and quarantine keeps it unchanged).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorestream.sources.tables import LOG_FILES, SCORE_LINES, read_table

HOUR_MS = 3_600_000


def scan_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the text files under ``path``: ``file_name`` and ``value``."""
    return (
        spark.read.option("lineSep", "\n")
        .text(path)
        .select(F.input_file_name().alias("file_name"), "value")
    )


def stream_text_lines(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """The lines of the text files under ``path`` as a stream: ``file_name`` and ``value``.

    Files are taken up as they appear, in order of their modification time, each once.
    ``file_name`` is the file's whole path, percent-encoded as in a URI.
    """
    reader = spark.readStream.option("lineSep", "\n").option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.text(path).select(F.input_file_name().alias("file_name"), "value")


def scan_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The stored line table, unchanged: line_id, file_name, line_no, value."""
    return read_table(spark, folder, SCORE_LINES).select("line_id", "file_name", "line_no", "value")


def arrival_hour(modified_at: str = "modified_at", origin_ms: int = 0) -> F.Column:
    """Whole hours from ``origin_ms`` to a file's modification time (floor)."""
    return F.floor((F.unix_millis(F.col(modified_at)) - F.lit(origin_ms)) / F.lit(HOUR_MS)).cast("bigint")


def lines_with_arrival_hour(
    spark: SparkSession, folder: str, origin_ms: int = 0, name: str = "batch_index"
) -> DataFrame:
    """Lines tagged with the hour their file became visible.

    Files whose modification time falls in the same hour form one arrival batch.
    The manifest has one row per file, far fewer than lines; Spark's adaptive
    execution broadcasts it when its measured size is small and falls back to a
    shuffle join when it is not.
    """
    files = read_table(spark, folder, LOG_FILES).select(
        "file_name", arrival_hour("modified_at", origin_ms).alias(name)
    )
    return scan_lines(spark, folder).join(files, "file_name", "inner").select(
        "line_id", "file_name", "line_no", "value", name
    )
