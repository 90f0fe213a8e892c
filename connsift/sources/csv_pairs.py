"""Read and write features and class labels as two CSV datasets aligned only by row position."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from connsift.functions.expressions import quoted
from connsift.operators.ordering import with_row_numbers_by_block
from connsift.session import run_concurrently

# Multiline CSV files are not splittable, so this caps the number of records a task must read.
RECORDS_PER_FILE = 1_000_000

_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Spark names its files part-<task>-<job>-c<file>. Both numbers can exceed their zero padding in large
# outputs, so they are sorted numerically. Other files are sorted by path.
_FILE_ORDER = r"""struct(
    try_cast(regexp_extract(_block, '/part-(\\d+)[^/]*$') AS BIGINT),
    try_cast(regexp_extract(_block, '[-.]c(\\d+)\\.csv[^/]*$') AS BIGINT),
    _block
)"""


def write_csv_pair(
    rows: DataFrame, order: str, features: Sequence[str], target: str, folder: str
) -> None:
    """Write ``<folder>/features`` and ``<folder>/classes``, sorted by the unique column ``order``."""
    run_concurrently(
        rows.sparkSession,
        lambda: _write_sorted(rows, order, features, f"{folder}/features"),
        lambda: _write_sorted(rows, order, [target], f"{folder}/classes"),
    )


def read_csv_with_row_numbers(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read ordered CSV files with headers and add a global row number, ``row_no``.

    The job fails if a header or record does not match ``schema``.
    """
    records = spark.read.options(**_DIALECT).csv(
        path,
        schema=schema,
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
        # Use a unique sentinel so that only unquoted empty fields are null and "" stays an empty string.
        nullValue=uuid.uuid4().hex,
    )
    return with_row_numbers_by_block(records, "_metadata.file_path", _FILE_ORDER)


def read_csv_pair(
    spark: SparkSession,
    folder: str,
    feature_schema: StructType | str,
    class_schema: StructType | str,
) -> DataFrame:
    """Read the output of :func:`write_csv_pair` and join features to classes by row number."""
    features, classes = run_concurrently(
        spark,
        lambda: read_csv_with_row_numbers(spark, f"{folder}/features", feature_schema),
        lambda: read_csv_with_row_numbers(spark, f"{folder}/classes", class_schema),
    )
    return join_by_row_number(features, classes)


def join_by_row_number(features: DataFrame, classes: DataFrame) -> DataFrame:
    """Join two results of :func:`read_csv_with_row_numbers` on ``row_no``; their row counts must match."""
    feature_row_count, class_row_count = run_concurrently(
        features.sparkSession, features.count, classes.count
    )
    if feature_row_count != class_row_count:
        raise ValueError(
            f"cannot pair {feature_row_count} feature records with {class_row_count} classes"
        )
    return features.join(classes, "row_no")


def _write_sorted(
    rows: DataFrame, order: str, columns: Sequence[str], path: str
) -> None:
    sorted_df = rows.orderBy(order).selectExpr(*map(quoted, columns))
    sorted_df.write.options(maxRecordsPerFile=RECORDS_PER_FILE, **_DIALECT).csv(path)
