"""DuckDB SQL for the jobs in :mod:`connsift.queries.gains`."""

from connsift.operators.preparation import BASE_FEATURES
from connsift.queries.inputs_sql import (
    FLAGS,
    TWO_CAPTURES,
    categories,
    cells,
    labelled,
    union_tables,
    usable,
)

_FULL = labelled("connections")
_TRAINING = usable("training_connections")


def gains(
    relation: str,
    group_by: str = "feature",
    target: str = "attack",
    size: str = "count(*)",
) -> str:
    """Build SQL for the information gain of ``value`` with respect to ``target`` per ``group_by`` group.

    Uses the definition directly: H(target) - H(target | value).
    """
    return f"""(
        WITH counts AS (SELECT {group_by}, value, {target} AS outcome, {size} AS n FROM {relation} GROUP BY ALL),
        overall AS (
            SELECT {group_by}, -sum(p * log2(p + 1e-10)) AS entropy
            FROM (SELECT {group_by}, sum(n) / sum(sum(n)) OVER (PARTITION BY {group_by}) AS p
                  FROM counts GROUP BY {group_by}, outcome) GROUP BY ALL),
        inside AS (
            SELECT {group_by}, sum(n)::BIGINT AS row_count, count(DISTINCT [value]) AS distinct_values,
                   -sum(n * log2(p + 1e-10)) / sum(n) AS conditional_entropy
            FROM (SELECT *, n / sum(n) OVER (PARTITION BY {group_by}, value) AS p FROM counts WHERE n > 0)
            GROUP BY ALL)
        SELECT *, CASE WHEN entropy - conditional_entropy < 1e-9 THEN 0
                       ELSE entropy - conditional_entropy END AS information_gain
        FROM overall JOIN inside USING ({group_by}))"""


def _median_impute_sql(unpivoted_relation: str) -> str:
    return f"""(
        SELECT * REPLACE (coalesce(value, fill_value) AS value)
        FROM {unpivoted_relation}
        JOIN (SELECT feature, median(value) AS fill_value FROM {unpivoted_relation} GROUP BY feature)
        USING (feature))"""


_TARGETS = """unnest(['attack', 'DoS', 'Probe']) AS target,
              unnest([attack, (attack = 'DoS')::TEXT, (attack = 'Probe')::TEXT]) AS outcome"""

LABEL_ENTROPY = f"""
SELECT source_table, target, count(*)::INT AS class_count, -sum(p * log2(p + 1e-10)) AS entropy,
       -log2(1 / count(*) + 1e-10) AS balanced_entropy
FROM (SELECT source_table, target, count(*) / sum(count(*)) OVER (PARTITION BY source_table, target) AS p
      FROM {union_tables(_TARGETS, TWO_CAPTURES, labelled)} GROUP BY source_table, target, outcome)
GROUP BY source_table, target"""

INFORMATION_GAIN = f"""
SELECT feature, distinct_values, conditional_entropy, information_gain
FROM ({gains(cells(_FULL, "attack"))} UNION ALL {gains(categories(_FULL, "attack"))})"""

_BATCHES = f"(SELECT *, (row_number() OVER (ORDER BY conn_id) - 1) // 10000 AS batch FROM {_FULL})"
_BATCH_VALUES = f"""(
    SELECT feature, attack, [batch, value] AS value FROM {_median_impute_sql(cells(_BATCHES, "attack, batch"))})"""

BATCHED_INFORMATION_GAIN = f"""
SELECT feature, ceil(row_count / 10000)::BIGINT AS batch_count, information_gain AS batched_gain
FROM {gains(_BATCH_VALUES)}"""

_BINS = f"""(
    SELECT feature, attack, CASE WHEN value IS NOT NULL THEN floor(
        32 * (rank() OVER (PARTITION BY feature ORDER BY value NULLS LAST) - 1
              + count(*) OVER (PARTITION BY feature, value) / 2)
        / count(value) OVER (PARTITION BY feature)) END AS value
    FROM {cells(_FULL, "attack")})"""

BINNED_INFORMATION_GAIN = f"""
SELECT feature, distinct_values::INT AS bin_count, information_gain FROM {gains(_BINS)}"""

_PER_CLASS = f"""(
    SELECT *, unnest((SELECT list(DISTINCT attack) FROM {_FULL})) AS focus FROM {cells(_FULL, "attack")})"""

ONE_VS_REST_GAIN = f"""
SELECT focus AS attack, feature, information_gain,
       row_number() OVER (PARTITION BY focus
                          ORDER BY round(information_gain, 9) DESC, feature)::INT AS feature_rank
FROM {gains(_PER_CLASS, "focus, feature", "attack = focus")}"""

CATEGORY_INDICATOR_GAIN = f"""
WITH seen AS (SELECT *, dense_rank() OVER (ORDER BY feature, value) AS id FROM {categories(_FULL, "attack")}),
indicators AS (SELECT id, feature, value AS category, count(*) AS members FROM seen GROUP BY ALL),
classes AS (SELECT attack, count(*) AS weight FROM {_FULL} GROUP BY attack),
sides AS (
    SELECT id, unnest([true, false]) AS value, attack, unnest([1, -1]) AS weight FROM seen
    UNION ALL
    SELECT id, false, unnest((SELECT list(classes) FROM classes), recursive := true) FROM indicators)
SELECT feature, category, members AS row_count, information_gain
FROM indicators JOIN {gains("sides", "id", size="sum(weight)")} USING (id)"""

_IMPUTED_TRAINING_VALUES = _median_impute_sql(cells(_TRAINING, "attack"))

TOP_FEATURES_BY_GAIN = f"""
SELECT feature, row_number() OVER (ORDER BY round(information_gain, 9) DESC, feature)::INT AS feature_rank,
       information_gain, fill_value
FROM {gains(_IMPUTED_TRAINING_VALUES)}
JOIN (SELECT DISTINCT feature, fill_value FROM {_IMPUTED_TRAINING_VALUES}) USING (feature)
QUALIFY feature_rank <= 25"""

PROJECT_SELECTED_FEATURES = f"""
SELECT conn_id, attack, list(coalesce(value, fill_value) ORDER BY feature_rank) AS selected_values
FROM {cells(_FULL, "conn_id, attack")} JOIN ({TOP_FEATURES_BY_GAIN}) USING (feature)
GROUP BY conn_id, attack"""

SELECT_FEATURES = f"""
WITH filled AS {_median_impute_sql(cells(f"(SELECT *, {FLAGS} FROM {_TRAINING})", "attack", BASE_FEATURES))},
scores AS (
    SELECT unnest(['z_' || feature, 'mm_' || feature]) AS feature, whole.information_gain,
           dos.information_gain AS dos_importance, probe.information_gain AS probe_importance,
           sqrt(whole.information_gain * (dos_importance + 1e-3) * (probe_importance + 1e-3))
               AS combined_score
    FROM {gains("filled")} whole
    JOIN {gains("filled", target="attack = 'DoS'")} dos USING (feature)
    JOIN {gains("filled", target="attack = 'Probe'")} probe USING (feature))
SELECT *, row_number() OVER (ORDER BY round(combined_score, 9) DESC, feature)::INT AS feature_rank,
       feature_rank <= 25 AS selected
FROM scores"""
