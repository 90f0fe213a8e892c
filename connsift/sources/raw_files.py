"""Read and write headerless record files: one connection per line, 42 fields, no quoting, plain or gzip.

Lines are read as text and validated here, because Spark's CSV reader skips blank lines, trims
numbers and accepts values such as ``1d`` that the record format forbids.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from connsift.functions.expressions import (
    array_of,
    finite,
    quoted,
    text,
    wide_projection,
)
from connsift.functions.rules import VALID_CONNECTION
from connsift.layout import NUMERIC_FEATURES, RECORD_FIELDS

_NUMBER_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
# Matches numeric fields that need no further validation: missing, or with too few digits to overflow.
_SHORT_NUMBER_PATTERN = r"(?>[+-]?\d{1,30}+(?:\.\d*+)?+(?:[eE][+-]?\d{1,2}+)?+|NaN|)"
_FAST_PATH_LINE_PATTERN = r"\A{}\z".format(
    ",".join(
        _SHORT_NUMBER_PATTERN if name in NUMERIC_FEATURES else "[^,]*+"
        for name in RECORD_FIELDS
    )
)

_NUMERIC_NAMES = array_of(
    text(n) if n in NUMERIC_FEATURES else "NULL" for n in RECORD_FIELDS
)
_IS_VALID_FIELD = (
    f"field IN ('', 'NaN') OR (field RLIKE {text(_NUMBER_PATTERN)} "
    f"AND {finite('try_cast(field AS DOUBLE)')} IS NOT NULL)"
)
_FIRST_INVALID_FIELD = (
    f"get(array_compact(zip_with(split(raw_line, ','), {_NUMERIC_NAMES}, "
    f"(field, name) -> IF({_IS_VALID_FIELD}, NULL, name))), 0)"
)
_FIELD_COUNT = "octet_length(raw_line) - octet_length(replace(raw_line, ',')) + 1"
# The fast-path regex accepts nearly every line; only the rest are validated field by field.
_IS_VALID_LINE = (
    f"(raw_line RLIKE {text(_FAST_PATH_LINE_PATTERN)} "
    f"OR ({_FIELD_COUNT} = {len(RECORD_FIELDS)} AND {_FIRST_INVALID_FIELD} IS NULL))"
)
# Diagnostic columns recorded for each malformed line.
VALIDATION_ERROR_COLUMNS = {
    "reason": f"""CASE WHEN raw_line = '' THEN 'blank'
                       WHEN {_FIELD_COUNT} < {len(RECORD_FIELDS)} THEN 'too_few_fields'
                       WHEN {_FIELD_COUNT} > {len(RECORD_FIELDS)} THEN 'too_many_fields'
                       ELSE 'bad_number' END""",
    "field_count": _FIELD_COUNT,
    "bad_field": f"IF({_FIELD_COUNT} = {len(RECORD_FIELDS)}, {_FIRST_INVALID_FIELD}, NULL)",
    "raw_line": "raw_line",
}


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read record files as one (``file_name``, ``raw_line``) row per line, decompressing ``.gz`` files.

    A record file is either a regular file or a ``file_name=<name>`` partition directory written by
    :func:`write_lines`.
    """
    return _with_file_name(spark.read.text(path))


def stream_lines(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Stream the files that arrive in ``input_dir``, with the same columns as :func:`read_lines`."""
    return _with_file_name(spark.readStream.options(**options).text(input_dir))


def write_lines(
    lines: DataFrame, output_dir: str, partition_by: Sequence[str] = ()
) -> None:
    """Write archived lines (``file_name``, ``raw_line``) back to plain and gzip record files.

    Each file becomes a directory of part files, so no task has to write or decompress an entire large file.
    """
    is_gzip = col("file_name").endswith(".gz")
    output_df = lines.select(*partition_by, "file_name", "raw_line")
    for condition, codec in ((is_gzip, "gzip"), (~is_gzip, "none")):
        writer = output_df.filter(condition).write.mode("append")
        writer.partitionBy(*partition_by, "file_name").text(
            output_dir, compression=codec
        )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Replace ``raw_line`` with the 42 typed fields and a ``valid`` flag.

    The fields are only meaningful when ``valid`` is true. Empty fields and numeric NaN become null;
    other strings are unchanged.
    """
    passthrough_cols = [quoted(name) for name in lines.columns if name != "raw_line"]
    # Wrap the split in a generator so that Spark does not duplicate it in every filter that reads a field.
    split_df = lines.selectExpr(
        *passthrough_cols,
        f"inline(array(struct({_IS_VALID_LINE} AS valid, split(raw_line, ',') AS fields)))",
    )
    field_exprs = {
        name: (
            f"nanvl(try_cast(get(fields, {index}) AS DOUBLE), NULL)"
            if name in NUMERIC_FEATURES
            else f"nullif(get(fields, {index}), '')"
        )
        for index, name in enumerate(RECORD_FIELDS)
    }
    return split_df.selectExpr(
        *passthrough_cols, *wide_projection(field_exprs), "valid"
    )


def parse_usable_records(lines: DataFrame) -> DataFrame:
    """Return typed records for the well-formed lines that pass connection validation."""
    return parse_lines(lines).filter(f"valid AND {VALID_CONNECTION}").drop("valid")


def invalid_lines(lines: DataFrame) -> DataFrame:
    """Return the malformed lines with their ``reason``, ``field_count`` and ``bad_field``."""
    passthrough_cols = (quoted(name) for name in lines.columns if name != "raw_line")
    return lines.filter(f"NOT {_IS_VALID_LINE}").selectExpr(
        *passthrough_cols,
        *(f"{sql} AS {name}" for name, sql in VALIDATION_ERROR_COLUMNS.items()),
    )


def parse_lines_with_errors(lines: DataFrame) -> DataFrame:
    """Apply :func:`parse_lines` and add the error columns of :func:`invalid_lines` (null for valid lines)."""
    parsed_df = parse_lines(
        lines.withColumn("_line", col("raw_line"))
    ).withColumnRenamed("_line", "raw_line")
    return parsed_df.withColumns(
        {
            name: expr(f"IF(valid, NULL, {sql})")
            for name, sql in VALIDATION_ERROR_COLUMNS.items()
        }
    )


def audit_lines(lines: DataFrame) -> DataFrame:
    """Count the total, invalid, filtered and retained lines per file."""
    return (
        parse_lines(lines)
        .groupBy("file_name")
        .agg(
            expr("count(*) AS line_count"),
            expr("count_if(NOT valid) AS invalid_lines"),
            expr(
                f"count_if(valid AND ({VALID_CONNECTION}) IS NOT TRUE) AS filtered_rows"
            ),
            expr(f"count_if(valid AND {VALID_CONNECTION}) AS kept_rows"),
        )
    )


def _with_file_name(lines: DataFrame) -> DataFrame:
    if "file_name" in lines.columns:
        file_name_expr = "string(file_name)"
    else:
        # Spark URI-encodes the name. Escape literal plus signs so that they are not decoded as spaces.
        file_name_expr = "url_decode(replace(_metadata.file_name, '+', '%2B'))"
    return lines.selectExpr(f"{file_name_expr} AS file_name", "value AS raw_line")
