"""Read Parquet tables from a data directory and create small in-memory DataFrames."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from connsift.layout import ATTACK_NAMES, PROBABILITY_COLUMNS, RECORD_SCHEMA

_FEATURES_DDL = ", ".join(
    f"`{field.name}` {field.dataType.typeName()}" for field in RECORD_SCHEMA[:-1]
)
_PROBABILITIES_DDL = ", ".join(
    f"{name} double" for name in PROBABILITY_COLUMNS.values()
)

SCHEMAS = {
    "connections": f"conn_id bigint, {_FEATURES_DDL}, label string",
    "training_connections": f"conn_id bigint, {_FEATURES_DDL}, label string",
    "connection_lines": "line_id bigint, file_name string, raw_line string",
    "connection_feed": f"conn_id bigint, seen_at timestamp, {_FEATURES_DDL}",
    "feed_labels": "conn_id bigint, labelled_at timestamp, label string",
    "score_log": (
        f"score_id bigint, seen_at timestamp, service string, label string, {_PROBABILITIES_DDL}"
    ),
    "attack_classes": "label string, attack string",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir``, using its declared schema if it has one."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(data_dir, name))


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few local rows via Arrow, so that reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def default_attack_classes(spark: SparkSession) -> DataFrame:
    """Return the built-in lookup table mapping each raw ``label`` to its ``attack`` class."""
    rows = [
        (label, attack) for attack, labels in ATTACK_NAMES.items() for label in labels
    ]
    return create_small_dataframe(spark, rows, SCHEMAS["attack_classes"])
