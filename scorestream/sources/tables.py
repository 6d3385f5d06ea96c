"""Reading the stored score tables.

Tables live as ``<folder>/<name>.parquet``.  Readers return lazy DataFrames, so
column pruning and filters reach the Parquet scan.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SCORE_LINES = "score_lines"
LOG_FILES = "log_files"
SCORE_FEED = "score_feed"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The stored table ``name`` under ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def number_table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A few rows of whole numbers as a table that is part of the query plan.

    Rows given to ``createDataFrame`` as a list pass through Python workers on every core
    whenever the table is read, which a stream does in each micro-batch.
    """
    names = [column.split()[0] for column in schema.split(",")]
    columns = {name: pa.array([row[at] for row in rows], pa.int64()) for at, name in enumerate(names)}
    return spark.createDataFrame(pa.table(columns), schema)
