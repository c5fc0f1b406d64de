"""DuckDB SQL equivalents of the scoring request jobs."""

from priceloom.plans.common_sql import (
    CURRENT_MODELS,
    FEATURE_NAMES,
    FEATURES,
    global_limits_sql,
    model_key_or_default_sql,
    scoring_sql,
)


def _get_finite_element(array_column: str) -> str:
    return (
        f"CASE WHEN isfinite({array_column}[item_no]) THEN {array_column}[item_no] END"
    )


_HAS_EQUAL_LENGTHS = " AND ".join(
    f"len(features.{name}) = len(features.initial_price)" for name in FEATURE_NAMES
)

REQUESTS = f"""(
    SELECT DISTINCT * REPLACE ({model_key_or_default_sql("model_key")} AS model_key), coalesce({_HAS_EQUAL_LENGTHS}, false) AS valid
    FROM price_requests
)"""

_ITEMS = f"""(
    SELECT request_id, model_key, requested_at, item_no, {_get_finite_element("caller_prices")} AS caller_price,
        {", ".join(f"{_get_finite_element(f'features.{name}')} AS {name}" for name in FEATURE_NAMES)}
    FROM (SELECT *, unnest(range(1, len(features.initial_price) + 1))::INTEGER AS item_no FROM {REQUESTS} WHERE valid)
)"""

SCORED_ITEMS = scoring_sql(
    f"SELECT * FROM {_ITEMS} LEFT JOIN {CURRENT_MODELS} USING (model_key)"
)

UNPACK_PRICE_REQUESTS = (
    f"SELECT request_id, item_no, {FEATURES}, caller_price FROM {_ITEMS}"
)

SCORE_PRICE_REQUESTS = f"""
    SELECT request_id, item_no, model_key, model_version, {global_limits_sql("output")} AS predicted_price FROM {SCORED_ITEMS}
"""

COMPARE_WITH_CALLER_PRICES = f"""
    SELECT request_id, item_no, model_key, caller_price, output AS predicted_price, output - caller_price AS residual
    FROM {SCORED_ITEMS} WHERE {" AND ".join(f"{name} IS NOT NULL" for name in [*FEATURE_NAMES, "caller_price"])}
"""
