"""Helpers for building SQL expressions.

Projections over dozens of features are written as SQL strings: Spark parses a string in one call,
whereas building the same expression from Column objects costs one JVM call per operator.
"""

from collections.abc import Iterable, Mapping


def quoted(name: str) -> str:
    """Quote a column name so that dots, spaces and backticks are safe in SQL."""
    return "`" + name.replace("`", "``") + "`"


def unique_column_name(name: str, existing_columns: Iterable[str]) -> str:
    """Return a temporary column name that does not collide with ``existing_columns``, ignoring case."""
    used_names = {column.lower() for column in existing_columns}
    name = f"_{name}"
    while name.lower() in used_names:
        name = f"_{name}"
    return name


def text(value: str) -> str:
    """Return an escaped SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def number(value: float | None) -> str:
    """Return a SQL double literal that preserves the full precision of ``value``."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def array_of(expressions: Iterable[str]) -> str:
    """Build a SQL array from the given expressions."""
    return f"array({', '.join(expressions)})"


def finite(expression: str) -> str:
    """Cast to double, replacing NaN and infinities with null (Spark orders NaN above infinity)."""
    return f"IF(abs(double({expression})) < double('inf'), double({expression}), NULL)"


def ratio(numerator: str, denominator: str) -> str:
    """Return the quotient as a double, or 0 if the denominator is 0 or null."""
    return f"coalesce(try_divide(double({numerator}), {denominator}), 0D)"


def wide_projection(columns: Mapping[str, str]) -> list[str]:
    """Build aliased expressions for a projection with dozens of computed columns.

    Whole-stage codegen would emit a single method that is too large for the JVM to JIT-compile and
    runs about three times slower. Wrapping the last column in an identity lambda makes Spark
    split the projection into many small methods instead.
    """
    *leading, (last_name, last_expr) = columns.items()
    wrapped = [*leading, (last_name, f"transform(array({last_expr}), same -> same)[0]")]
    return [f"{expression} AS {quoted(name)}" for name, expression in wrapped]
