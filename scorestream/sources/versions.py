"""Stored tables that streams keep current: changes per micro-batch, folded in from time to time.

``<folder>/changes/batch_id=<b>`` holds what micro-batch ``b`` adds, and ``<folder>/table/v=<b>``
the whole table after it.  A micro-batch costs one small write; only every few of them is
the table written anew.  A repeated batch writes the same changes and the same version again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


class VersionedTable:
    def __init__(self, spark: SparkSession, folder: str, schema: str, changes: str):
        """``schema`` of the table and of its ``changes``, as DDL."""
        self.spark, self.folder, self.schema, self.changes = spark, folder.rstrip("/"), schema, changes

    def version(self, before: int | None = None) -> int | None:
        """The last finished version, or the last one before batch ``before``."""
        jvm = self.spark.sparkContext._jvm
        pattern = jvm.org.apache.hadoop.fs.Path(f"{self.folder}/table/v=*/_SUCCESS")
        store = pattern.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        found = [int(s.getPath().getParent().getName()[2:]) for s in store.globStatus(pattern)]
        return max((v for v in found if before is None or v < before), default=None)

    def read(self, version: int | None) -> DataFrame:
        if version is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.folder}/table/v={version}")

    def add(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.folder}/changes/batch_id={batch_id}")

    def added(self, first: int, last: int) -> DataFrame:
        """What micro-batches ``first`` to ``last`` added, with their ``batch_id``."""
        folders = [f"{self.folder}/changes/batch_id={b}" for b in range(first, last + 1)]
        return self.spark.read.schema(f"{self.changes}, batch_id long").option("basePath", f"{self.folder}/changes").parquet(*folders)

    def replace(self, table: DataFrame, batch_id: int) -> None:
        """Writes the whole table as it is after ``batch_id``."""
        table.write.mode("overwrite").parquet(f"{self.folder}/table/v={batch_id}")

    def fold(self, batch_id: int, merge: Callable[[DataFrame, DataFrame, int, int], DataFrame]) -> None:
        """Writes the version after ``batch_id``: ``merge(table, changes since, last version or -1, batch_id)``."""
        version = self.version(before=batch_id)
        last = -1 if version is None else version
        self.replace(merge(self.read(version), self.added(last + 1, batch_id), last, batch_id), batch_id)
