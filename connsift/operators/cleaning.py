"""Clean, filter, flag and align connection records. None of these transformations requires a shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import DoubleType, NumericType, StructField, StructType

from connsift.functions.expressions import array_of, finite, quoted, ratio, text
from connsift.functions.rules import RULES, VALID_CONNECTION, VALID_PROTOCOL
from connsift.layout import FEATURES, RECORD_SCHEMA

FEATURE_SCHEMA = StructType([RECORD_SCHEMA[name] for name in FEATURES])


def filter_valid_connections(df: DataFrame) -> DataFrame:
    """Keep the TCP and UDP connections that transferred bytes in both directions."""
    return df.filter(VALID_CONNECTION)


def with_rule_flags(df: DataFrame) -> DataFrame:
    """Add one 0/1 column per rule. A condition that evaluates to null gives 0."""
    return df.selectExpr(
        "*", *(f"IF({rule.condition}, 1, 0) AS {rule.name}" for rule in RULES)
    )


def find_missing_columns(
    df: DataFrame, schema: StructType = FEATURE_SCHEMA
) -> list[str]:
    """Return the ``schema`` columns missing from ``df``, which :func:`align_to_schema` has to add."""
    existing_columns = set(df.columns)
    return [name for name in schema.names if name not in existing_columns]


def align_to_schema(
    df: DataFrame, schema: StructType = FEATURE_SCHEMA, keep: Sequence[str] = ()
) -> DataFrame:
    """Select the ``keep`` columns, then the ``schema`` columns, matched by name and cast; drop the rest.

    Missing double columns are filled with 0, and non-finite doubles become null.
    Any other missing column raises ``ValueError``, since it has no sensible default.
    """
    missing_columns = find_missing_columns(df, schema)
    missing_required = [
        name for name in missing_columns if schema[name].dataType != DoubleType()
    ]
    if missing_required:
        raise ValueError(f"the records lack the columns {missing_required}")

    def build_field_expr(field: StructField) -> str:
        if field.name in missing_columns:
            return "0D"
        if field.dataType == DoubleType():
            return finite(quoted(field.name))
        return f"CAST({quoted(field.name)} AS {field.dataType.simpleString()})"

    field_exprs = (
        f"{build_field_expr(field)} AS {quoted(field.name)}" for field in schema
    )
    return df.selectExpr(*map(quoted, keep), *field_exprs)


def require_columns(df: DataFrame, required_columns: Sequence[str]) -> None:
    """Raise ``ValueError`` if any required columns are missing, listing all of them."""
    existing_columns = set(df.columns)
    missing_columns = [
        name for name in required_columns if name not in existing_columns
    ]
    if missing_columns:
        raise ValueError(f"the rows lack the features {missing_columns}")


def count_filter_outcomes(df: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Count, per group, the rows dropped by the protocol filter, then by the byte filter, and the rows kept."""
    return df.groupBy(*group_by).agg(
        expr("count(*) AS rows_in"),
        expr(f"count_if(({VALID_PROTOCOL}) IS NOT TRUE) AS dropped_protocol"),
        expr(
            f"count_if({VALID_PROTOCOL}) - count_if({VALID_CONNECTION}) AS dropped_bytes"
        ),
        expr(f"count_if({VALID_CONNECTION}) AS rows_kept"),
    )


def missing_cells(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Count null and non-finite values per feature, plus a total row named ``all``."""
    numeric_columns = {
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    }
    null_checks = [
        f"{finite(quoted(name)) if name in numeric_columns else quoted(name)} IS NULL"
        for name in features
    ]
    counts_df = df.selectExpr(
        "count(*) AS row_count",
        f"{array_of(f'count_if({check})' for check in null_checks)} AS missing",
        f"count_if({' OR '.join(null_checks)}) AS incomplete",
    )
    per_feature_sql = f"""zip_with({array_of(map(text, features))}, missing, (name, gaps) -> named_struct(
        'feature', name, 'cells', row_count, 'missing_cells', gaps, 'rows_affected', gaps))"""
    total_sql = f"""named_struct(
        'feature', 'all', 'cells', row_count * {len(features)},
        'missing_cells', aggregate(missing, 0L, (total, gaps) -> total + gaps),
        'rows_affected', incomplete)"""
    summary_df = counts_df.selectExpr(
        f"inline(concat({per_feature_sql}, array({total_sql})))"
    )
    return summary_df.selectExpr(
        "*", f"{ratio('missing_cells', 'cells')} AS missing_share"
    )
