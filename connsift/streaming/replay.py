"""Replay stored tables through a streaming job for backfills or testing."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from connsift.operators.joins import estimated_bytes
from connsift.session import session_settings
from connsift.sources.raw_files import stream_lines, write_lines
from connsift.sources.storage import list_folder, make_folder, move
from connsift.streaming.jobs import StreamingJob

NUM_DELIVERIES = 3
# Target input size per core in each micro-batch.
BYTES_PER_TASK = 64 << 20
# Target input size per state store partition, summed over all batches.
BYTES_PER_STATE_PARTITION = 4 << 30
# Below this input size per partition, opening and committing the state store costs more than processing.
MIN_BYTES_PER_TASK = 1 << 20


@dataclass(frozen=True)
class ReplaySource:
    """A streaming source over stored rows, some of which may be staged in ``inbox`` for later delivery."""

    stream: DataFrame
    size_bytes: int
    inbox: str


def create_table_replay_source(
    spark: SparkSession, path: str, schema: str, staging_dir: str
) -> ReplaySource:
    """Create a source that replays a Parquet table in multiple micro-batches.

    A table with enough files is streamed in place. A file cannot span micro-batches, so any other
    table is first partitioned into deliveries under ``staging_dir``, the first available immediately.
    """
    df = spark.read.schema(schema).parquet(path)
    size_bytes = estimated_bytes(df)
    reader = spark.readStream.schema(schema)
    if len(df._jdf.inputFiles()) >= NUM_DELIVERIES:
        batch_bytes = min(_batch_bytes(spark), math.ceil(size_bytes / NUM_DELIVERIES))
        return ReplaySource(
            reader.option("maxBytesPerTrigger", batch_bytes).parquet(path),
            size_bytes,
            staging_dir,
        )

    _with_delivery_id(df).write.partitionBy("delivery").parquet(
        f"{staging_dir}/waiting"
    )
    if not _deliver_next_files(spark, staging_dir):
        # Trigger one batch even for an empty table, so that the job writes its empty result.
        df.write.parquet(f"{staging_dir}/landed/empty")
    reader = reader.options(
        maxBytesPerTrigger=_batch_bytes(spark), recursiveFileLookup=True
    )
    return ReplaySource(
        reader.parquet(f"{staging_dir}/landed"), size_bytes, staging_dir
    )


def create_line_replay_source(lines: DataFrame, staging_dir: str) -> ReplaySource:
    """Create a source that replays archived lines as deliveries of plain and gzip files in ``staging_dir``."""
    spark = lines.sparkSession
    write_lines(_with_delivery_id(lines), f"{staging_dir}/waiting", ["delivery"])
    _deliver_next_files(spark, staging_dir)
    stream = stream_lines(
        spark, f"{staging_dir}/landed", maxBytesPerTrigger=_batch_bytes(spark)
    )
    return ReplaySource(stream, estimated_bytes(lines), staging_dir)


def replay(job: StreamingJob, *sources: ReplaySource) -> DataFrame:
    """Run ``job`` until its sources are exhausted, resuming it for each delivery, and return its result."""
    spark = job.spark
    total_bytes = sum(source.size_bytes for source in sources)
    parallelism = min(
        spark.sparkContext.defaultParallelism,
        math.ceil(total_bytes / MIN_BYTES_PER_TASK),
    )
    # The shuffle partition count cannot change later: the first run fixes it in the checkpoint.
    num_partitions = max(
        1, parallelism, math.ceil(total_bytes / BYTES_PER_STATE_PARTITION)
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": str(num_partitions)}):
        job.catch_up()
        while sum(_deliver_next_files(spark, source.inbox) for source in sources):
            job.catch_up()
    return job.result()


def _batch_bytes(spark: SparkSession) -> int:
    return BYTES_PER_TASK * spark.sparkContext.defaultParallelism


def _with_delivery_id(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", f"pmod(monotonically_increasing_id(), {NUM_DELIVERIES}) AS delivery"
    )


def _deliver_next_files(spark: SparkSession, staging_dir: str) -> bool:
    """Move the next pending delivery to the landing directory and return whether there was one."""
    make_folder(spark, f"{staging_dir}/landed")
    pending = list_folder(spark, f"{staging_dir}/waiting", "delivery=")
    if pending:
        move(
            spark,
            f"{staging_dir}/waiting/{pending[0]}",
            f"{staging_dir}/landed/{pending[0]}",
        )
    return bool(pending)
