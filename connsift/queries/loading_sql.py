"""DuckDB SQL for the jobs in :mod:`connsift.queries.loading`."""

from connsift.queries.inputs_sql import (
    FEATURE_LIST,
    USABLE_LINES,
    PARSED_LINES,
    THREE_CAPTURES,
    USABLE,
    LATEST_LABELS,
    clean,
    union_tables,
    usable,
)

INGEST_RAW_FILES = f"SELECT * FROM {USABLE_LINES}"

QUARANTINE_MALFORMED_LINES = f"""
SELECT line_id, file_name, reason, field_count, bad_field, raw_line
FROM {PARSED_LINES} WHERE reason IS NOT NULL"""

RAW_FILE_AUDIT = f"""
SELECT file_name, count(*) AS line_count, count(reason) AS invalid_lines,
       count(*) FILTER (reason IS NULL AND NOT coalesce({USABLE}, false)) AS filtered_rows,
       count(*) FILTER (reason IS NULL AND {USABLE}) AS kept_rows
FROM {PARSED_LINES} GROUP BY file_name"""

COMBINE_FILTERED_SOURCES = f"""
SELECT * FROM {union_tables(f"conn_id, {FEATURE_LIST}, label", THREE_CAPTURES)} WHERE {USABLE}"""

ALIGN_LEGACY_SCHEMA = (
    f"SELECT conn_id, {FEATURE_LIST}, label FROM {clean('legacy_connections')}"
)

EXPORT_AND_PAIR_CSV_FILES = f"""
SELECT row_number() OVER (ORDER BY conn_id) AS row_no, {FEATURE_LIST}, attack FROM {usable("connections")}"""

ATTACH_FEED_LABELS = f"""
SELECT DISTINCT conn_id, {FEATURE_LIST}, label, labelled_at, attack
FROM {clean("connection_feed")} JOIN {LATEST_LABELS} USING (conn_id)"""
