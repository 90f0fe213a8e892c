"""DuckDB SQL fragments shared by several jobs."""

from connsift.layout import CATEGORICAL_FEATURES, FEATURES, NUMERIC_FEATURES

FEATURE_LIST = ", ".join(FEATURES)
USABLE = "protocol_type IN ('tcp', 'udp') AND src_bytes > 0 AND dst_bytes > 0"
FLAGS = """
    coalesce(src_bytes > 1e6 OR dst_bytes > 1e6, false)::INT AS high_traffic,
    coalesce(srv_count > 50 AND same_srv_rate < 0.1e0, false)::INT AS port_scan,
    coalesce(duration < 1 AND dst_bytes > 1000, false)::INT AS short_connection,
    coalesce(service IN ('http', 'ftp', 'smtp'), false)::INT AS service_diversity"""

# Features missing from the legacy exporter's schema.
LEGACY_MISSING_FEATURES = FEATURES[
    FEATURES.index("hot") : FEATURES.index("is_guest_login") + 1
]


def clean(table: str, absent: str = "0e0") -> str:
    """Build SQL that replaces non-finite values with null and fills missing feature columns with ``absent``."""
    missing_features = LEGACY_MISSING_FEATURES if table == "legacy_connections" else ()
    finite_exprs = ", ".join(
        f"CASE WHEN isfinite({name}::DOUBLE) THEN {name}::DOUBLE END AS {name}"
        for name in NUMERIC_FEATURES
        if name not in missing_features
    )
    return f"(SELECT * REPLACE ({finite_exprs}){''.join(f', {absent} AS {name}' for name in missing_features)} FROM {table})"


def with_class_sql(relation: str) -> str:
    return f"""(SELECT r.*, coalesce(c.attack, 'other') AS attack
                FROM {relation} r LEFT JOIN attack_classes c ON r.label = c.label)"""


def labelled(table: str) -> str:
    return with_class_sql(clean(table))


def usable(table: str) -> str:
    return f"(SELECT * FROM {labelled(table)} WHERE {USABLE})"


def cells(relation: str, keep: str = "", features=NUMERIC_FEATURES) -> str:
    """Build SQL that unpivots ``features`` into (``feature``, ``value``) rows, with the ``keep`` columns first."""
    return f"""(SELECT {keep + "," if keep else ""} unnest({list(features)}) AS feature,
                       unnest([{", ".join(features)}]) AS value FROM {relation})"""


def categories(relation: str, keep: str = "") -> str:
    return cells(relation, keep, CATEGORICAL_FEATURES)


def rate(numerator: str, denominator: str) -> str:
    return f"coalesce(({numerator})::DOUBLE / nullif({denominator}, 0), 0)"


def union_tables(
    select_list: str, tables: tuple[str, ...], build_relation=clean
) -> str:
    """Build SQL that unions the same projection of several tables, tagging each row with its ``source_table``."""
    queries = (
        f"SELECT '{name}' AS source_table, {select_list} FROM {build_relation(name)}"
        for name in tables
    )
    return f"({' UNION ALL '.join(queries)})"


TWO_CAPTURES = ("training_connections", "connections")
THREE_CAPTURES = (*TWO_CAPTURES, "legacy_connections")

DECISIONS = f"""(
    SELECT *, CASE WHEN p_dos >= 0.3e0 THEN 'DoS' WHEN p_probe >= 0.3e0 THEN 'Probe'
                   ELSE top_class END AS predicted
    FROM (SELECT *, ['DoS', 'Probe', 'R2L', 'U2R', 'normal'][list_position(
                        [p_dos, p_probe, p_r2l, p_u2r, p_normal],
                        greatest(p_dos, p_probe, p_r2l, p_u2r, p_normal))] AS top_class
          FROM {with_class_sql("score_log")}))"""

LATEST_LABELS = with_class_sql(
    """(
    SELECT * FROM feed_labels
    QUALIFY row_number() OVER (PARTITION BY conn_id
                               ORDER BY labelled_at DESC NULLS LAST, label DESC NULLS LAST) = 1)"""
)

_FIELD_POSITIONS = {
    name: position for position, name in enumerate((*FEATURES, "label"), start=1)
}
_BAD_FIELD = " ".join(
    f"""WHEN fields[{_FIELD_POSITIONS[name]}] NOT IN ('', 'NaN') AND NOT (
            regexp_full_match(fields[{_FIELD_POSITIONS[name]}], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
            AND coalesce(isfinite(try_cast(fields[{_FIELD_POSITIONS[name]}] AS DOUBLE)), false)) THEN '{name}'"""
    for name in NUMERIC_FEATURES
)
_FIELDS = ", ".join(
    (
        f"try_cast(nullif(fields[{position}], 'NaN') AS DOUBLE) AS {name}"
        if name in NUMERIC_FEATURES
        else f"nullif(fields[{position}], '') AS {name}"
    )
    for name, position in _FIELD_POSITIONS.items()
)
PARSED_LINES = f"""(
    SELECT *, CASE WHEN raw_line = '' THEN 'blank' WHEN field_count < 42 THEN 'too_few_fields'
                   WHEN field_count > 42 THEN 'too_many_fields'
                   WHEN bad_field IS NOT NULL THEN 'bad_number' END AS reason
    FROM (SELECT *, len(fields)::INT AS field_count, {_FIELDS},
                 CASE WHEN len(fields) != 42 THEN NULL {_BAD_FIELD} END AS bad_field
          FROM (SELECT *, string_split(raw_line, ',') AS fields FROM connection_lines)))"""
USABLE_LINES = f"""(
    SELECT file_name, {FEATURE_LIST}, label FROM {PARSED_LINES} WHERE reason IS NULL AND {USABLE})"""
