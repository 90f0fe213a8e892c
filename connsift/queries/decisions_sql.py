"""DuckDB SQL for the jobs in :mod:`connsift.queries.decisions`."""

from connsift.queries.inputs_sql import DECISIONS, rate


def _expand_by_class(*columns: str) -> str:
    """Build SQL that repeats each decision once per distinct class (``focus``) found in ``columns``."""
    names_sql = f"SELECT unnest([{', '.join(columns)}]) AS name FROM {DECISIONS}"
    classes_sql = f"SELECT list_sort(list(DISTINCT name)) FROM ({names_sql})"
    return f"(SELECT *, unnest(classes) AS focus FROM (SELECT *, ({classes_sql}) AS classes FROM {DECISIONS}))"


THRESHOLD_DECISIONS = f"""
SELECT score_id, top_class, predicted,
       CASE WHEN p_dos >= 0.3e0 THEN 'dos_threshold' WHEN p_probe >= 0.3e0 THEN 'probe_threshold'
            ELSE 'top_class' END AS decided_by
FROM {DECISIONS}"""

CONFUSION_MATRIX = f"""
SELECT focus AS actual, answer AS predicted, list_position(classes, focus) - 1 AS actual_index,
       list_position(classes, answer) - 1 AS predicted_index,
       count(*) FILTER (attack = focus AND decided = answer) AS row_count
FROM (SELECT attack, predicted AS decided, focus, classes, unnest(classes) AS answer
      FROM {_expand_by_class("attack", "predicted")})
GROUP BY ALL"""

EVALUATE_LOGGED_SCORES = f"""
SELECT * RENAME (focus AS attack),
       {rate("true_positives", "true_positives + false_negatives")} AS detection_rate,
       {rate("false_positives", "false_positives + true_negatives")} AS false_alarm_rate
FROM (SELECT focus, count(*) FILTER (attack = focus AND predicted = focus) AS true_positives,
             count(*) FILTER (attack = focus AND predicted != focus) AS false_negatives,
             count(*) FILTER (attack != focus AND predicted = focus) AS false_positives,
             count(*) FILTER (attack != focus AND predicted != focus) AS true_negatives
      FROM {_expand_by_class("attack", "predicted")} GROUP BY focus)"""

CLASSIFICATION_REPORT = f"""
WITH classes AS (
    SELECT attack AS entry, {rate("true_positives", "true_positives + false_positives")} AS "precision",
           detection_rate AS recall,
           {rate("2 * true_positives", "2 * true_positives + false_positives + false_negatives")} AS f1,
           true_positives + false_negatives AS support
    FROM ({EVALUATE_LOGGED_SCORES}))
SELECT * FROM classes
UNION ALL SELECT 'accuracy', correct, correct, correct, n
          FROM (SELECT avg((attack = predicted)::INT) AS correct, count(*) AS n FROM {DECISIONS})
UNION ALL SELECT 'macro avg', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT FROM classes
UNION ALL SELECT 'weighted avg', weighted_avg("precision", support), weighted_avg(recall, support),
                 weighted_avg(f1, support), sum(support)::BIGINT FROM classes"""

THRESHOLD_RULE_EFFECT = f"""
SELECT * RENAME (focus AS attack)
FROM (SELECT focus, count(*) FILTER (attack = focus) AS support,
             count(*) FILTER (attack = focus AND top_class = focus) AS plain_hits,
             count(*) FILTER (attack = focus AND predicted = focus) AS rule_hits,
             count(*) FILTER (attack = focus AND predicted = focus AND top_class != focus) AS gained,
             plain_hits + gained - rule_hits AS lost,
             count(*) FILTER (attack != focus AND top_class = focus) AS plain_false_alarms,
             count(*) FILTER (attack != focus AND predicted = focus) AS rule_false_alarms
      FROM {_expand_by_class("attack", "predicted", "top_class")} GROUP BY focus)"""

THRESHOLD_SWEEP = f"""
SELECT dos_percent, probe_percent, avg((answer = attack)::INT) AS accuracy,
       coalesce(avg((answer = 'DoS')::INT) FILTER (attack = 'DoS'), 0) AS dos_detection_rate,
       coalesce(avg((answer = 'DoS')::INT) FILTER (attack != 'DoS'), 0) AS dos_false_alarm_rate,
       coalesce(avg((answer = 'Probe')::INT) FILTER (attack = 'Probe'), 0) AS probe_detection_rate,
       coalesce(avg((answer = 'Probe')::INT) FILTER (attack != 'Probe'), 0) AS probe_false_alarm_rate
FROM (SELECT *, CASE WHEN p_dos >= dos_percent / 100 THEN 'DoS'
                     WHEN p_probe >= probe_percent / 100 THEN 'Probe' ELSE top_class END AS answer
      FROM (SELECT *, unnest(range(5, 100, 5))::INT AS probe_percent
            FROM (SELECT *, unnest(range(5, 100, 5))::INT AS dos_percent FROM {DECISIONS})))
GROUP BY dos_percent, probe_percent"""

_CURVES = f"""(
    SELECT DISTINCT focus AS attack, threshold,
           count(*) FILTER (own) OVER flagged AS true_positives,
           count(*) FILTER (NOT own) OVER flagged AS false_positives,
           count(*) FILTER (own) OVER (PARTITION BY focus) AS positives,
           count(*) FILTER (NOT own) OVER (PARTITION BY focus) AS negatives
    FROM (SELECT focus, threshold, attack = focus AS own
          FROM (SELECT attack, unnest(['DoS', 'Probe', 'R2L', 'U2R', 'normal']) AS focus,
                       unnest([p_dos, p_probe, p_r2l, p_u2r, p_normal]) AS threshold FROM {DECISIONS}))
    WINDOW flagged AS (PARTITION BY focus ORDER BY threshold DESC))"""

DETECTION_CURVES = f"""
SELECT * EXCLUDE (positives, negatives), {rate("true_positives", "positives")} AS detection_rate,
       {rate("false_positives", "negatives")} AS false_alarm_rate
FROM {_CURVES}"""

THRESHOLD_FOR_FALSE_ALARM_BUDGET = f"""
SELECT wanted.attack, budget_per_mille, threshold, coalesce(curve.true_positives, 0) AS true_positives,
       coalesce(curve.false_positives, 0) AS false_positives,
       {rate("curve.true_positives", "positives")} AS detection_rate
FROM (SELECT *, unnest([1, 10, 50]) AS budget_per_mille
      FROM (SELECT unnest(['DoS', 'Probe', 'R2L', 'U2R']) AS attack)) wanted
LEFT JOIN {_CURVES} curve
    ON wanted.attack = curve.attack AND 1000 * curve.false_positives <= budget_per_mille * negatives
QUALIFY row_number() OVER (PARTITION BY wanted.attack, budget_per_mille ORDER BY threshold) = 1"""

DETECTION_BY_ATTACK_NAME = f"""
SELECT label, attack, coalesce(label IN (SELECT label FROM training_connections), false) AS in_training,
       count(*) AS row_count, count(*) FILTER (predicted = attack) AS correct_rows,
       count(*) FILTER (predicted != 'normal') AS alarm_rows, correct_rows / row_count AS detection_rate
FROM {DECISIONS} GROUP BY label, attack"""

ALARM_RATES_BY_SERVICE = f"""
SELECT service, count(*) FILTER (attack = 'normal') AS normal_rows,
       count(*) FILTER (attack = 'normal' AND predicted != 'normal') AS false_alarms,
       count(*) FILTER (attack != 'normal') AS attack_rows,
       count(*) FILTER (attack != 'normal' AND predicted = 'normal') AS missed_attacks,
       {rate("false_alarms", "normal_rows")} AS false_alarm_rate,
       {rate("missed_attacks", "attack_rows")} AS miss_rate
FROM {DECISIONS} GROUP BY service"""
