"""DuckDB SQL for the jobs in :mod:`connsift.queries.features`."""

from connsift.layout import NUMERIC_FEATURES
from connsift.operators.preparation import BASE_FEATURES
from connsift.queries.inputs_sql import FLAGS, categories, cells, clean, usable

_TRAINING = clean("training_connections")
_FULL = clean("connections")
_SUMMARY = """
    count(value) AS value_count, avg(value) AS mean_value,
    CASE WHEN min(value) = max(value) THEN 0 ELSE stddev_pop(value) END AS std_value,
    min(value) AS min_value, max(value) AS max_value"""


def _vocabulary_sql(relation: str) -> str:
    return f"""(
        SELECT feature,
               row_number() OVER (PARTITION BY feature ORDER BY value NULLS LAST)::INT - 1 AS slot,
               value AS category, feature || '_' || coalesce(value, 'nan') AS indicator_name,
               count(*) AS row_count,
               row_number() OVER (ORDER BY list_position(['protocol_type', 'service', 'flag'], feature),
                                           value NULLS LAST)::INT - 1 AS place
        FROM {categories(relation)} GROUP BY feature, value)"""


def _feature_transform_sql(
    fit_relation: str, prefix: str, expr_template: str, extra_columns: str = ""
) -> str:
    """Build SQL that applies ``expr_template`` to each numeric feature of the full dataset.

    In the template, ``{0}`` is the feature and ``{0}_fit`` holds its statistics from ``fit_relation``.
    """
    stats_columns = ", ".join(
        f"""struct_pack(low := min({name}), high := max({name}), mean := avg({name}),
                        std := stddev_pop({name}), middle := median({name})) AS {name}_fit"""
        for name in NUMERIC_FEATURES
    )
    columns = ", ".join(
        f"{expr_template.format(name)} AS {prefix}{name}" for name in NUMERIC_FEATURES
    )
    return f"""
        WITH fits AS (SELECT {stats_columns} FROM {fit_relation})
        SELECT conn_id, {columns} {extra_columns}
        FROM (SELECT *, fit.* FROM (SELECT *, (SELECT fits FROM fits) AS fit FROM {_FULL}))"""


RULE_FLAGS = f"SELECT conn_id, {FLAGS} FROM {_FULL}"

CATEGORY_VOCABULARY = f"SELECT * EXCLUDE (place) FROM {_vocabulary_sql(_TRAINING)}"

ONE_HOT_ENCODE = f"""
WITH known AS {_vocabulary_sql(_TRAINING)}
SELECT conn_id, (SELECT count(*)::INT FROM known) AS vector_size,
       coalesce(list(place ORDER BY place) FILTER (place IS NOT NULL), []) AS active_positions
FROM {categories(_FULL, "conn_id")} seen
LEFT JOIN known ON seen.feature = known.feature AND value IS NOT DISTINCT FROM category
GROUP BY conn_id"""

FEATURE_CATALOG = f"""
WITH base AS (SELECT unnest({list(BASE_FEATURES)}) AS name, unnest(range(1, 43))::INT AS place)
SELECT place AS ordinal, 'z_' || name AS feature, 'zscore' AS block, name AS base_feature, true AS selectable
FROM base
UNION ALL SELECT 42 + place, 'mm_' || name, 'minmax', name, true FROM base
UNION ALL SELECT 85 + place, indicator_name, 'one_hot', feature, false
          FROM {_vocabulary_sql(usable("training_connections"))}"""

SCALER_STATISTICS = f"""
SELECT feature, {_SUMMARY}, median(value) AS median_value FROM {cells(_TRAINING)} GROUP BY feature"""

UPDATE_SCALER_STATISTICS = f"""
SELECT load_no, feature, {_SUMMARY}
FROM (SELECT unnest([1, 2, 3]) AS load_no, * FROM {cells(_TRAINING)}
      UNION ALL SELECT unnest([2, 3]), * FROM {cells(clean("legacy_connections", "NULL::DOUBLE"))}
      UNION ALL SELECT 3, * FROM {cells(_FULL)})
GROUP BY load_no, feature"""

ZSCORE_WITH_TRAINING_STATS = _feature_transform_sql(
    _TRAINING,
    "z_",
    "CASE WHEN {0}_fit.low = {0}_fit.high THEN {0} - {0}_fit.low ELSE ({0} - {0}_fit.mean) / {0}_fit.std END",
)

_MINMAX = """CASE WHEN {0}_fit.low = {0}_fit.high THEN {0} - {0}
                  ELSE ({0} - {0}_fit.low) / ({0}_fit.high - {0}_fit.low) END"""

MINMAX_WITH_TRAINING_RANGE = _feature_transform_sql(_TRAINING, "mm_", _MINMAX)

MINMAX_REFIT = _feature_transform_sql(_FULL, "mm_", _MINMAX)

_IMPUTED_COUNT = " + ".join(
    f"({name} IS NULL AND {name}_fit.middle IS NOT NULL)::INT"
    for name in NUMERIC_FEATURES
)

MEDIAN_IMPUTE = _feature_transform_sql(
    _TRAINING,
    "",
    "coalesce({0}, {0}_fit.middle)",
    f", {_IMPUTED_COUNT} AS imputed_cells",
)
