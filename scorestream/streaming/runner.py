"""Starting, draining and reading back streaming queries.

A *drain* processes everything a source holds and stops, which is how
backfills and replays run; a live run keeps going until stopped.  Drains use
``availableNow``, so the file source still hands out one file per micro-batch.

Two session settings make event time exact per micro-batch, and are applied
before a drain starts:

* ``spark.sql.streaming.statefulOperator.allowMultiple = false``: a query here
  has one stateful operator, so late rows are judged against the watermark of
  the current micro-batch (the highest event time of the batches before it),
  not the one before.
* ``spark.sql.streaming.noDataMicroBatches.enabled = false``: no extra batch
  runs after the input ends, so a window closes only when a batch of input
  moves event time past its end.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scorestream.session import ROCKSDB_PROVIDER

EXACT_EVENT_TIME = {
    "spark.sql.streaming.statefulOperator.allowMultiple": "false",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    # Each micro-batch then stores its changes to the state, not all of it.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


#: Needed by stateful processors, whatever the session was built with.
PROCESSOR_STATE = {"spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER}


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """``settings`` while the block runs; a stream started in it keeps them."""
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def batch_folder_writer(output: str, fmt: str = "parquet") -> Callable[[DataFrame, int], None]:
    """A foreachBatch function writing each micro-batch to ``output/batch_id=<id>``.

    A rerun of the same batch overwrites its own folder, so output stays exactly
    once across restarts.
    """

    def write(df: DataFrame, batch_id: int) -> None:
        target = f"{output.rstrip('/')}/batch_id={batch_id}"
        writer = df.write.mode("overwrite")
        if fmt == "text":
            writer.option("lineSep", "\n").text(target)
        else:
            writer.format(fmt).save(target)

    return write


def start(
    stream: DataFrame,
    checkpoint: str,
    output_mode: str = "append",
    foreach_batch: Callable[[DataFrame, int], None] | None = None,
    path: str | None = None,
    settings: dict[str, str] | None = None,
    partitions: int | None = None,
) -> StreamingQuery:
    """Start a drain of all available input without waiting; pair with :func:`await_all`.

    Writes either through ``foreach_batch`` or as Parquet files at ``path``.
    ``partitions`` sets the stream's shuffle and state partitions on its first
    start (a checkpoint keeps the count it was created with).  ``settings`` come on top
    of ``EXACT_EVENT_TIME``; the caller's session keeps its own.
    """
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if foreach_batch is not None:
        writer = writer.foreachBatch(foreach_batch)
    else:
        writer = writer.format("parquet").option("path", path)
    own = EXACT_EVENT_TIME | (settings or {})
    if partitions:
        own |= {"spark.sql.shuffle.partitions": str(partitions)}
    with session_settings(stream.sparkSession, own):
        return writer.trigger(availableNow=True).start()


def start_live(
    stream: DataFrame, checkpoint: str, foreach_batch: Callable[[DataFrame, int], None], output_mode: str = "append", every: str = "10 seconds"
) -> StreamingQuery:
    """Start ``stream`` until it is stopped, with a micro-batch ``every`` so often.

    Micro-batches also run without input, which is when timers of stateful processors fire.
    """
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(foreach_batch)
    with session_settings(stream.sparkSession, PROCESSOR_STATE):
        return writer.trigger(processingTime=every).start()


def drain(stream: DataFrame, checkpoint: str, *args, timeout_s: float | None = None, **options) -> None:
    """Run ``stream`` over all available input, then stop.  Takes what :func:`start` takes.

    Run again with the same checkpoint and output, a stopped drain goes on where it ended.
    """
    await_all([start(stream, checkpoint, *args, **options)], timeout_s)


def await_all(queries: list[StreamingQuery], timeout_s: float | None = None) -> None:
    """Wait for drains started together; stop all and raise if one fails."""
    try:
        for query in queries:
            query.awaitTermination(timeout_s)
            if query.exception() is not None:
                raise query.exception()
            if query.isActive:
                raise TimeoutError(f"stream did not finish within {timeout_s} s")
    finally:
        for query in queries:
            if query.isActive:
                query.stop()


def read_batches(spark: SparkSession, output: str, schema=None) -> DataFrame:
    """Everything written by :func:`batch_folder_writer`, with its ``batch_id``."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(output)


def latest_per_key(updates: DataFrame, keys: list[str], order: str = "batch_id") -> DataFrame:
    """The last update of each key: the final state of an update-mode stream."""
    rest = [c for c in updates.columns if c not in keys]
    latest = updates.groupBy(*keys).agg(F.max_by(F.struct(*rest), order).alias("_last"))
    return latest.select(*[F.col(c) if c in keys else F.col(f"_last.{c}").alias(c) for c in updates.columns])
