"""File system helpers for the cluster's shared storage.

All access goes through the Hadoop FileSystem API, so a path may be local, on HDFS or in an object
store. Caller-supplied paths are never overwritten or deleted.
"""

import json
import tempfile
import uuid
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_temp_table_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``); only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="connsift-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/connsift/{prefix}-{uuid.uuid4().hex}"


def materialize_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new Parquet table and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_temp_table(df: DataFrame, prefix: str) -> tuple[DataFrame, str]:
    """Materialize ``df`` at a unique path starting with ``prefix``; call :func:`release` to delete it.

    Returns the materialized DataFrame and its path.
    """
    path = f"{prefix}{uuid.uuid4().hex}"
    materialized_df = materialize_table(df, path)
    _temp_table_paths[materialized_df] = path
    return materialized_df, path


def snapshot(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a temporary table that is deleted when the application exits.

    This truncates the lineage, survives executor loss and gives the planner accurate size statistics.
    """
    materialized_df, path = materialize_temp_table(
        df, f"{get_checkpoint_dir(df.sparkSession)}/connsift/scratch-"
    )
    file_system, hadoop_path = _resolve_hadoop_path(df.sparkSession, path)
    file_system.deleteOnExit(hadoop_path)
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete tables from :func:`snapshot` or :func:`materialize_temp_table`; they must not be read afterwards."""
    for df in dfs:
        file_system, hadoop_path = _resolve_hadoop_path(
            df.sparkSession, _temp_table_paths.pop(df)
        )
        file_system.cancelDeleteOnExit(hadoop_path)
        file_system.delete(hadoop_path, True)


def write_report(report: DataFrame, path: str, *, header: bool = True) -> None:
    """Write a small report (one row per class or feature) as a directory with a single CSV file."""
    report.coalesce(1).write.csv(
        path,
        header=header,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a new JSON file atomically by renaming a temporary file."""
    parent_dir, _, name = path.rpartition("/")
    temp_path = f"{parent_dir}/_{uuid.uuid4().hex}-{name}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, temp_path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(json.dumps(document, indent=2).encode())
    finally:
        stream.close()
    move(spark, temp_path, path)


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a file written by :func:`write_json`."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def list_folder(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Return the sorted entry names in ``path`` that start with ``prefix``; empty if ``path`` does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    entries = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else ()
    )
    names = (entry.getPath().getName() for entry in entries)
    return sorted(name for name in names if name.startswith(prefix))


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, failing if ``target`` already exists."""
    file_system, source_path = _resolve_hadoop_path(spark, source)
    _, target_path = _resolve_hadoop_path(spark, target)
    if file_system.exists(target_path):
        raise FileExistsError(target)
    if not file_system.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
