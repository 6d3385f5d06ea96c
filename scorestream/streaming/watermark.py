"""Event time and watermarks on streams of epoch-millisecond events.

``with_event_watermark`` attaches the event-time column and Spark's watermark.
With no delay, the watermark in micro-batch ``b`` is the highest event time
seen in the batches before ``b`` (an ascending-timestamp watermark).

``BatchWatermark`` tracks the same quantity for ``foreachBatch`` sinks, which
do not see Spark's watermark: it keeps the highest event time after each
micro-batch in a small record per batch id under the query's checkpoint, so a
rerun batch reads the same value it read the first time.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorestream.functions.timefn import event_time_of


def with_event_watermark(
    df: DataFrame, ts_ms: str = "ts_ms", delay_ms: int = 0, name: str = "event_time"
) -> DataFrame:
    """Add ``name`` = instant of ``ts_ms`` and declare a watermark ``delay_ms`` behind it."""
    return df.withColumn(name, event_time_of(F.col(ts_ms))).withWatermark(
        name, f"{int(delay_ms)} milliseconds"
    )


class BatchWatermark:
    """Highest event time seen before each micro-batch, stored per batch id."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(self.folder)
        return jvm, root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), root

    def before(self, batch_id: int) -> int | None:
        """M for ``batch_id``: the highest event time recorded by earlier batches."""
        jvm, fs, root = self._fs()
        if not fs.exists(root):
            return None
        best = -1
        if fs.exists(jvm.org.apache.hadoop.fs.Path(root, f"{batch_id - 1}.json")):
            best = batch_id - 1
        for status in ([] if best >= 0 else fs.listStatus(root)):
            name = status.getPath().getName()
            if name.endswith(".json") and name[:-5].isdigit():
                bid = int(name[:-5])
                if best < bid < batch_id:
                    best = bid
        if best < 0:
            return None
        stream = fs.open(jvm.org.apache.hadoop.fs.Path(root, f"{best}.json"))
        try:
            data = json.loads(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()
        return data["max_ts_ms"]

    def record(self, batch_id: int, max_ts_ms: int | None) -> None:
        """Store M after ``batch_id`` (overwrites a rerun's record)."""
        jvm, fs, root = self._fs()
        fs.mkdirs(root)
        out = fs.create(jvm.org.apache.hadoop.fs.Path(root, f"{batch_id}.json"), True)
        try:
            out.write(bytearray(json.dumps({"max_ts_ms": max_ts_ms}).encode("utf-8")))
        finally:
            out.close()

    def advance(self, batch_id: int, batch_max: int | None) -> tuple[int | None, int | None]:
        """(M before this batch, M after it), recording the latter."""
        before = self.before(batch_id)
        candidates = [v for v in (before, batch_max) if v is not None]
        after = max(candidates) if candidates else None
        self.record(batch_id, after)
        return before, after
