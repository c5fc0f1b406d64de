"""DuckDB SQL equivalents of the saved model jobs."""

from priceloom.defaults import PROBE_FEATURES
from priceloom.plans.common_sql import (
    DEFAULT_MODEL,
    FEATURE_NAMES,
    KEYED_PRODUCTS,
    TEST_EXAMPLES,
    DEFAULT_MODEL_JOIN,
    scoring_sql,
)

_LOSS = "pow((output - target_price) / label_scale, 2)"
_IS_CURRENT = (
    "model_version = max(model_version) OVER (PARTITION BY model_key) AS is_current"
)

_PROBE_COLUMNS = ", ".join(
    f"{value}::DOUBLE AS {name}"
    for name, value in zip(FEATURE_NAMES, PROBE_FEATURES, strict=True)
)
REGISTER_MODEL_VERSIONS = f"""
    SELECT model_key, model_version,
        lag(model_version) OVER (PARTITION BY model_key ORDER BY model_version) AS previous_version,
        {_IS_CURRENT}, output AS probe_price
    FROM {scoring_sql(f"SELECT *, {_PROBE_COLUMNS} FROM saved_models")}
"""

RESOLVE_PRODUCT_MODELS = f"""
    SELECT product_id, model_key <> '0000' AS own_model, model_key,
        max(model_version) AS model_version, count(model_version) AS version_count
    FROM {KEYED_PRODUCTS} LEFT JOIN saved_models USING (model_key) GROUP BY product_id, model_key
"""

EVALUATE_SAVED_MODELS = f"""
    SELECT model_key, model_version, {_IS_CURRENT}, count(row_id) AS test_rows,
        avg({_LOSS}) AS mse, sqrt(avg(pow(output - target_price, 2))) AS rmse
    FROM {scoring_sql(f"SELECT * FROM saved_models LEFT JOIN {TEST_EXAMPLES} USING (model_key)")}
    GROUP BY model_key, model_version
"""

_BATCHED_TEST_EXAMPLES = f"SELECT *, (row_number() OVER (ORDER BY row_id) - 1) // 128 AS batch_no FROM {TEST_EXAMPLES}"
EVALUATION_BATCH_LOSSES = f"""
    SELECT batch_no, count(*) AS row_count, min(row_id) AS first_row_id, max(row_id) AS last_row_id,
        sum({_LOSS}) AS loss
    FROM {scoring_sql(f"{_BATCHED_TEST_EXAMPLES} {DEFAULT_MODEL_JOIN}")} GROUP BY batch_no
"""

_TEST_EXAMPLES_WITH_MODEL = f"{TEST_EXAMPLES} JOIN {DEFAULT_MODEL} ON true"
_MASKED_EXAMPLES = " UNION ALL ".join(
    f"SELECT '{name}' AS feature_name, * REPLACE (feature_means[{index}] AS {name}) FROM {_TEST_EXAMPLES_WITH_MODEL}"
    for index, name in enumerate(FEATURE_NAMES, 1)
)
FEATURE_IMPORTANCE = f"""
    SELECT feature_name, count(*) AS test_rows,
        (SELECT avg({_LOSS}) FROM {scoring_sql(f"SELECT * FROM {_TEST_EXAMPLES_WITH_MODEL}")}) AS base_mse, avg({_LOSS}) AS masked_mse
    FROM {scoring_sql(_MASKED_EXAMPLES)} GROUP BY feature_name
"""

RESTORE_BETTER_MODELS = f"""
    SELECT model_key, max(e.model_version) AS replaced_version, arg_max(e.rmse, e.model_version) AS replaced_rmse,
        first(e.model_version ORDER BY e.rmse, e.model_version) AS model_version, min(e.rmse) AS rmse
    FROM ({EVALUATE_SAVED_MODELS}) e WHERE e.rmse IS NOT NULL
    GROUP BY model_key HAVING min(e.rmse) < 0.95 * replaced_rmse
"""
