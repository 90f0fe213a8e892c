"""The ingest stage: parse raw lines into a table of valid connections."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from connsift.functions.rules import VALID_CONNECTION
from connsift.layout import RECORD_FIELDS
from connsift.operators.ordering import with_content_ids
from connsift.sources.raw_files import VALIDATION_ERROR_COLUMNS, parse_lines_with_errors
from connsift.sources.tables import create_small_dataframe

_COUNT_AGGREGATES = {
    "lines_read": "count(*)",
    "invalid_lines": "count_if(NOT valid)",
    "rows_kept": f"count_if(valid AND {VALID_CONNECTION})",
}


def ingest_stage(lines_df: DataFrame, output_dir: str) -> dict:
    """Read lines once, write ``kind=record`` and ``kind=quarantine`` to ``<output_dir>/lines``, and return counts.

    Every record gets a deterministic, content-based ``conn_id``. Later stages use it for splitting and
    bagging, so their results do not depend on line order, compression or file layout.
    """
    observation = Observation()
    parsed_df = parse_lines_with_errors(
        with_content_ids(
            lines_df.select("file_name", "raw_line"), "raw_line", "conn_id"
        )
    )
    observed_df = parsed_df.observe(
        observation,
        *(expr(f"{sql} AS {name}") for name, sql in _COUNT_AGGREGATES.items()),
    )
    output_df = observed_df.filter(f"NOT valid OR {VALID_CONNECTION}").withColumn(
        "kind", expr("IF(valid, 'record', 'quarantine')")
    )
    output_df.drop("valid").write.partitionBy("kind").parquet(f"{output_dir}/lines")
    return dict.fromkeys(_COUNT_AGGREGATES, 0) | observation.get


def read_ingested_records(spark: SparkSession, stage_dir: str) -> DataFrame:
    """Read the valid records written by :func:`ingest_stage`."""
    return _read_partition(spark, stage_dir, "record").select(
        "file_name", "conn_id", *RECORD_FIELDS
    )


def read_quarantined_lines(spark: SparkSession, stage_dir: str) -> DataFrame:
    """Read the lines quarantined by :func:`ingest_stage`, with their validation errors."""
    return _read_partition(spark, stage_dir, "quarantine").select(
        "file_name", *VALIDATION_ERROR_COLUMNS
    )


def _read_partition(spark: SparkSession, stage_dir: str, kind: str) -> DataFrame:
    """Read one ``kind`` partition with an explicit schema, since there may be no files to infer it from."""
    schema = parse_lines_with_errors(
        create_small_dataframe(
            spark, [], "file_name string, raw_line string, conn_id long"
        )
    ).schema
    return (
        spark.read.schema(schema.add("kind", "string"))
        .parquet(f"{stage_dir}/lines")
        .filter(f"kind = '{kind}'")
    )
