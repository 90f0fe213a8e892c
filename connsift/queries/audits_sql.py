"""DuckDB reference queries for the jobs in :mod:`connsift.queries.audits`."""

from connsift.layout import FEATURES, NUMERIC_FEATURES
from connsift.queries.inputs_sql import (
    FLAGS,
    THREE_CAPTURES,
    TWO_CAPTURES,
    USABLE,
    categories,
    cells,
    labelled,
    union_tables,
    rate,
    usable,
)

_FILTER_COUNTS = f"""
    count(*) AS rows_in,
    count(*) FILTER (protocol_type IS NULL OR protocol_type NOT IN ('tcp', 'udp')) AS dropped_protocol,
    count(*) FILTER (protocol_type IN ('tcp', 'udp') AND NOT coalesce({USABLE}, false)) AS dropped_bytes,
    count(*) FILTER ({USABLE}) AS rows_kept"""

FILTER_AUDIT = f"SELECT * FROM {union_tables(_FILTER_COUNTS, THREE_CAPTURES)}"

FILTER_LOSS_BY_ATTACK = f"""
SELECT *, (dropped_protocol + dropped_bytes) / rows_in AS lost_share
FROM (SELECT label, attack, {_FILTER_COUNTS} FROM {labelled("connections")} GROUP BY label, attack)"""

_NULL_INDICATORS = f"""conn_id, unnest({list(FEATURES)}) AS name,
            unnest([{", ".join(f"{name} IS NULL" for name in FEATURES)}]) AS gap"""

MISSING_VALUE_AUDIT = f"""
SELECT source_table, coalesce(name, 'all') AS feature, count(*) AS cells,
       count(*) FILTER (gap) AS missing_cells, count(DISTINCT conn_id) FILTER (gap) AS rows_affected,
       avg(gap::INT) AS missing_share
FROM {union_tables(_NULL_INDICATORS, TWO_CAPTURES)} GROUP BY GROUPING SETS ((source_table, name), (source_table))"""

UNKNOWN_LABEL_AUDIT = f"""
SELECT source_table, label, count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY source_table) AS table_share, min(conn_id) AS first_conn_id
FROM {union_tables("conn_id, label, attack", THREE_CAPTURES, labelled)}
GROUP BY source_table, label, attack QUALIFY attack = 'other'"""

UNSEEN_CATEGORY_AUDIT = f"""
SELECT feature, value AS category, count(*) AS row_count, count(*) FILTER (attack != 'normal') AS attack_rows
FROM {categories(usable("connections"), "attack")} scored
ANTI JOIN (SELECT DISTINCT * FROM {categories(usable("training_connections"))}) fitted
    ON scored.feature = fitted.feature AND scored.value IS NOT DISTINCT FROM fitted.value
GROUP BY feature, value"""

_SAFE_STDDEV = "CASE WHEN min(value) = max(value) THEN 1 ELSE stddev_pop(value) END"

FEATURE_RANGE_DRIFT = f"""
WITH fitted AS (
    SELECT feature, min(value) AS train_min, max(value) AS train_max, avg(value) AS centre, {_SAFE_STDDEV} AS unit
    FROM {cells(usable("training_connections"))} GROUP BY feature)
SELECT feature, train_min, train_max, min(value) AS test_min, max(value) AS test_max,
       count(*) FILTER (value < train_min) AS below_range, count(*) FILTER (value > train_max) AS above_range,
       CASE WHEN abs(avg(value) - centre) / unit < 1e-9 THEN 0
            ELSE (avg(value) - centre) / unit END AS mean_shift
FROM {cells(usable("connections"))} JOIN fitted USING (feature)
GROUP BY feature, train_min, train_max, centre, unit"""

_FLAGGED = f"(SELECT attack, {FLAGS} FROM {usable('connections')})"

FLAG_RATES_BY_CLASS = f"""
SELECT attack, count(*) AS row_count, avg(high_traffic) AS high_traffic_rate,
       avg(port_scan) AS port_scan_rate, avg(short_connection) AS short_connection_rate,
       avg(service_diversity) AS service_diversity_rate
FROM {_FLAGGED} GROUP BY attack"""

RULE_FLAG_DETECTION_RATES = f"""
SELECT rule_name, target, count(*) FILTER (fired = 1 AND attack = target) AS true_positives,
       count(*) FILTER (fired = 1 AND attack != target) AS false_positives,
       {rate("true_positives", "count(*) FILTER (attack = target)")} AS detection_rate,
       {rate("false_positives", "count(*) FILTER (attack != target)")} AS false_alarm_rate,
       {rate("true_positives", "sum(fired)")} AS "precision"
FROM (SELECT attack, unnest(['DoS', 'Probe', 'DoS', 'Probe']) AS target,
             unnest(['high_traffic', 'port_scan', 'short_connection', 'service_diversity']) AS rule_name,
             unnest([high_traffic, port_scan, short_connection, service_diversity]) AS fired
      FROM {_FLAGGED})
GROUP BY rule_name, target"""

SERVICE_ATTACK_PROFILE = f"""
SELECT service, count(*) AS row_count, avg((attack != 'normal')::INT) AS attack_share,
       first(attack ORDER BY support DESC, attack) FILTER (attack != 'normal') AS top_attack,
       median(src_bytes) AS median_src_bytes, median(dst_bytes) AS median_dst_bytes
FROM (SELECT *, count(*) OVER (PARTITION BY service, attack) AS support FROM {labelled("connections")})
GROUP BY service"""

CLASS_FEATURE_PROFILE = f"""
WITH cells AS {cells(usable("connections"), "attack")},
overall AS (SELECT feature, avg(value) AS centre, {_SAFE_STDDEV} AS unit FROM cells GROUP BY feature)
SELECT attack, feature, count(value) AS value_count, avg(value) AS mean_value,
       CASE WHEN abs(mean_value - centre) / unit < 1e-9 THEN 0 ELSE (mean_value - centre) / unit END AS mean_z
FROM cells JOIN overall USING (feature) GROUP BY attack, feature, centre, unit"""

FEATURE_CORRELATIONS = f"""
    WITH placed AS (
        SELECT *, list_position({list(NUMERIC_FEATURES)}, feature) AS place
        FROM {cells(usable("connections"), "conn_id")}
    ), paired AS (
        SELECT a.feature AS feature_a, b.feature AS feature_b,
               CASE WHEN b.value IS NOT NULL THEN a.value END AS x,
               CASE WHEN a.value IS NOT NULL THEN b.value END AS y
        FROM placed a JOIN placed b ON a.conn_id = b.conn_id AND a.place < b.place
    ), measured AS (
        SELECT feature_a, feature_b, count(x) AS pair_rows,
               CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS r
        FROM paired GROUP BY feature_a, feature_b
    )
    SELECT * EXCLUDE (r), CASE WHEN abs(r) < 1e-9 THEN 0 ELSE r END AS correlation FROM measured"""
