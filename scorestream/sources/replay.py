"""Replaying a recorded table as a stream, one micro-batch per arrival batch.

Live jobs read score log folders or a message bus directly.  To backfill or
re-run a stream from a recorded table, the table is staged once as files, the same
number for every arrival batch, whose modification times ascend with the batch number.
Spark's file source then hands out one batch's files per trigger, oldest first, so
every micro-batch is exactly one recorded arrival batch and Spark's event-time
watermark inside micro-batch ``b`` is the highest event time of the batches
before it.  The checkpoint records which files were read, so a stopped replay
resumes at the next batch; staging into a folder that is staged already changes nothing.

A job that can tell arrival batches apart by their column may take several of them in one
micro-batch: staged ``together``, a replay of any length takes at most ``MICRO_BATCHES``.

A micro-batch is staged as at least one file, and so one reading task, per ``ROWS_PER_SHARD``
rows of the largest one.  Smaller ones are dealt over all cores as long as each gets
``ROWS_PER_TASK`` rows.  As many tasks hold the stream's state.  A stream keeps the counts it
was started with.  Two session settings replace them:

* ``spark.scorestream.replayShards``: files per micro-batch;
* ``spark.scorestream.statePartitions``: tasks that hold a stream's state.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StructField, StructType

from scorestream.sources.tables import number_table


@dataclass(frozen=True)
class StagedArrivals:
    """A table staged for replay: its folder, schema and arrival batch count."""

    folder: str
    schema: StructType
    batch_column: str
    batch_values: tuple[int, ...]
    shards: int = 1
    at_once: int = 1  # arrival batches per micro-batch

    @property
    def batches(self) -> int:
        return len(self.batch_values)

    def batch_of(self, micro_batch_id: int) -> int | None:
        """The first arrival batch replayed in micro-batch ``micro_batch_id``."""
        if 0 <= micro_batch_id * self.at_once < len(self.batch_values):
            return self.batch_values[micro_batch_id * self.at_once]
        return None


def hadoop_path(spark: SparkSession, folder: str):
    """The JVM, the file system of ``folder`` and its path there."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    return jvm, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def stage_arrivals(df: DataFrame, batch_column: str, folder: str, shards: int | None = None, together: bool = False) -> StagedArrivals:
    """Write ``df`` under ``folder`` as ``shards`` Parquet files per micro-batch.

    A micro-batch is one value of ``batch_column`` or, ``together``, as many in a row as give
    at most ``MICRO_BATCHES``.  The batch column must be an integer; rows with a null batch are
    not staged.  Every file opens with a marker row, so that no file is missing.  Modification
    times are set one second apart in ascending order.  A folder staged before is used as it is.
    """
    spark = df.sparkSession
    jvm, fs, root = hadoop_path(spark, folder)
    names = [f.name for f in df.schema.fields if f.name != batch_column]
    schema = StructType([df.schema[name] for name in names] + [df.schema[batch_column]])
    if not fs.exists(jvm.org.apache.hadoop.fs.Path(root, "_SUCCESS")):
        sizes = dict(df.where(df[batch_column].isNotNull()).groupBy(batch_column).count().collect())
        values = sorted(sizes)
        at_once = _at_once(values, together)
        most = max((sum(sizes[v] for v in values[i : i + at_once]) for i in range(0, len(values), at_once)), default=0)
        shards = shards or int(spark.conf.get("spark.scorestream.replayShards", "0")) or _shards(most, spark.sparkContext.defaultParallelism)
        places = number_table(spark, [(v, i // at_once) for i, v in enumerate(values)], f"{batch_column} long, {MICRO_BATCH} int")
        marks = places.select(MICRO_BATCH).distinct().withColumn(SHARD, F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
        dealt = df.join(F.broadcast(places), batch_column).select(*schema.names, MICRO_BATCH)
        dealt = dealt.withColumns({SHARD: F.pmod(F.xxhash64(*names), F.lit(shards)).cast("int"), IS_ROW: F.lit(True)})
        (
            dealt.unionByName(marks.withColumn(IS_ROW, F.lit(False)), allowMissingColumns=True)
            .repartition(MICRO_BATCH, SHARD)
            .write.partitionBy(MICRO_BATCH, SHARD)
            .parquet(folder)
        )
    prefix = f"{MICRO_BATCH}="
    found = [s.getPath() for s in fs.listStatus(root) if s.getPath().getName().startswith(prefix)]
    batches = sorted((int(path.getName()[len(prefix):]), path) for path in found)
    if batches:  # a folder staged before keeps its number of files
        shards = len(fs.listStatus(batches[0][1]))
    for index, (_, batch) in enumerate(batches):
        stamp = FIRST_FILE_MS + 1000 * index
        files = [s.getPath() for shard in fs.listStatus(batch) for s in fs.listStatus(shard.getPath())]
        files = [path for path in files if not path.getName().startswith((".", "_"))]
        for path in files:
            fs.setTimes(path, stamp, -1)
        if len(files) != shards or any(fs.getFileStatus(path).getModificationTime() != stamp for path in files):
            raise RuntimeError(f"cannot replay in order: {batch} needs {shards} files whose times can be set")
    staged = StagedArrivals(folder, schema, batch_column, (), shards or 1)
    values = sorted(r[0] for r in staged_rows(spark, staged).select(batch_column).distinct().collect())
    return replace(staged, batch_values=tuple(values), at_once=_at_once(values, together))


def _at_once(values: list[int], together: bool) -> int:
    return max(1, -(-len(values) // MICRO_BATCHES)) if together else 1


def _shards(rows: int, cores: int) -> int:
    """Files for a micro-batch of ``rows``."""
    return max(1, -(-rows // ROWS_PER_SHARD), min(cores, rows // ROWS_PER_TASK))


ROWS_PER_SHARD = 200_000
ROWS_PER_TASK = 10_000
MICRO_BATCHES = 24
MICRO_BATCH = "replay_batch"
SHARD, IS_ROW = "replay_shard", "replay_row"
FIRST_FILE_MS = 1_000_000_000_000  # any fixed time: only the order of file times counts


def state_partitions(spark: SparkSession, staged: StagedArrivals) -> int:
    """Tasks that hold a replayed stream's state: one per file of a micro-batch, unless set otherwise."""
    return int(spark.conf.get("spark.scorestream.statePartitions", "0")) or staged.shards


def _rows(reader, staged: StagedArrivals) -> DataFrame:
    extra = [StructField(IS_ROW, BooleanType()), StructField(MICRO_BATCH, IntegerType()), StructField(SHARD, IntegerType())]
    table = reader.schema(StructType([*staged.schema.fields, *extra])).option("basePath", staged.folder).parquet(staged.folder)
    return table.where(IS_ROW).select(*[F.col(name) for name in staged.schema.names])


def staged_rows(spark: SparkSession, staged: StagedArrivals) -> DataFrame:
    """All staged rows as a plain table."""
    return _rows(spark.read, staged)


def replay_stream(spark: SparkSession, staged: StagedArrivals, at_once: bool = False) -> DataFrame:
    """A streaming DataFrame that delivers the staged micro-batches one by one, or all new ones at once."""
    reader = spark.readStream if at_once else spark.readStream.option("maxFilesPerTrigger", staged.shards)
    return _rows(reader, staged)
