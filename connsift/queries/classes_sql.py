"""DuckDB reference queries for the jobs in :mod:`connsift.queries.classes`."""

from connsift.queries.inputs_sql import TWO_CAPTURES, labelled, union_tables, usable

MAP_ATTACK_CLASSES = f"""
SELECT conn_id, label, attack, (attack = 'DoS')::INT AS is_dos, (attack = 'Probe')::INT AS is_probe
FROM {labelled("connections")}"""

CLASS_DISTRIBUTION = f"""
SELECT *, row_count / sum(row_count) OVER (PARTITION BY source_table) AS class_share,
       row_number() OVER (PARTITION BY source_table ORDER BY row_count DESC, attack)::INT AS class_rank
FROM (SELECT source_table, attack, count(*) AS row_count
      FROM {union_tables("attack", TWO_CAPTURES, usable)} GROUP BY ALL)"""

TRAINING_ROW_WEIGHTS = f"""
WITH records AS {usable("training_connections")},
weights AS (
    SELECT attack, sum(count(*)) OVER () / (count(*) OVER () * count(*)) AS balanced_weight,
           CASE attack WHEN 'DoS' THEN 25e0 WHEN 'Probe' THEN 20e0 WHEN 'R2L' THEN 3e0
                       WHEN 'U2R' THEN 5e0 ELSE 1e0 END AS custom_weight
    FROM records WHERE attack != 'other' GROUP BY attack)
SELECT conn_id, attack, custom_weight, balanced_weight, custom_weight * balanced_weight AS row_weight
FROM records LEFT JOIN weights USING (attack)"""

SPLIT_SIZE_REPORT = f"""
WITH classes AS (
    SELECT attack, count(*) AS c, sum(count(*)) OVER () AS n
    FROM {usable("training_connections")} GROUP BY attack),
shares AS (SELECT *, 4 * n // 5 AS t, c * t // n AS sure, c * t % n AS remainder FROM classes),
quotas AS (
    SELECT attack, c,
           sure + (row_number() OVER (ORDER BY remainder DESC, attack) <= t - sum(sure) OVER ())::INT AS quota
    FROM shares),
sizes AS (
    SELECT 'train' AS split, attack, quota::BIGINT AS row_count FROM quotas
    UNION ALL SELECT 'val', attack, (c - quota)::BIGINT FROM quotas
    UNION ALL SELECT 'test', attack, count(*) FROM {usable("connections")} GROUP BY attack)
SELECT *, row_count / sum(row_count) OVER (PARTITION BY split) AS split_share
FROM sizes WHERE row_count > 0"""
