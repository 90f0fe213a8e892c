"""DuckDB SQL for the expected results of the :mod:`connsift.queries.streams` jobs after all input is processed."""

from connsift.queries.gains_sql import gains
from connsift.queries.inputs_sql import (
    DECISIONS,
    FLAGS,
    USABLE_LINES,
    USABLE,
    LATEST_LABELS,
    cells,
    clean,
    rate,
    usable,
    with_class_sql,
)

STREAM_RAW_FILE_INGEST = f"""
SELECT file_name, attack, count(*) AS row_count FROM {with_class_sql(USABLE_LINES)} GROUP BY ALL"""

STREAM_RULE_FLAGS = f"""
SELECT DISTINCT conn_id, seen_at, {FLAGS} FROM {clean("connection_feed")} WHERE {USABLE}"""

STREAM_CONFUSION_COUNTS = f"""
SELECT attack AS actual, predicted, count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY attack) AS actual_share
FROM {DECISIONS} GROUP BY attack, predicted"""

STREAM_HOURLY_DETECTION_RATES = f"""
SELECT to_timestamp(floor(epoch_us(seen_at) / 3600000000) * 3600) AS hour_start, focus AS attack,
       count(*) AS row_count, count(*) FILTER (actual = focus) AS support,
       count(*) FILTER (actual = focus AND predicted = focus) AS true_positives,
       count(*) FILTER (actual != focus AND predicted = focus) AS false_positives,
       {rate("true_positives", "support")} AS detection_rate,
       {rate("false_positives", "row_count - support")} AS false_alarm_rate
FROM (SELECT seen_at, attack AS actual, predicted, unnest(['DoS', 'Probe']) AS focus FROM {DECISIONS})
WHERE seen_at IS NOT NULL GROUP BY hour_start, focus"""

STREAM_LABEL_UPSERT = f"""
SELECT DISTINCT conn_id, seen_at, service, label, labelled_at, attack
FROM connection_feed LEFT JOIN {LATEST_LABELS} USING (conn_id)"""

STREAM_INFORMATION_GAIN = f"""
SELECT feature, row_count, information_gain FROM {gains(cells(usable("training_connections"), "attack"))}"""
