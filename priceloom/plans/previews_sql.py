"""DuckDB SQL equivalents of the repricing previews and backtests."""

from priceloom.plans.common_sql import (
    BY_PRECEDENCE,
    CURRENT_MODELS,
    FEATURE_NAMES,
    FEATURES,
    KEYED_PRODUCTS,
    LATEST_ORDER,
    PRODUCTS,
    RECENT_ORDERS,
    TIMED_ORDERS,
    USABLE_ORDER,
    DEFAULT_MODEL_JOIN,
    global_limits_sql,
    pricing_sql,
    scoring_sql,
)
from priceloom.plans.features_sql import FEATURES_FROM_LATEST_ORDER
from priceloom.plans.repricing_sql import CATALOGUE_FEATURES

REPRICE_IMPACT_BY_SELLER = f"""
    SELECT user_id, count(*) AS product_count, count(target_price) AS priced,
        count(*) FILTER (target_price > current_price) AS raised,
        count(*) FILTER (target_price < current_price) AS lowered,
        count(*) FILTER (predicted_price > highest_price) AS capped,
        count(*) FILTER (predicted_price < lowest_price AND (predicted_price > highest_price) IS NOT TRUE) AS floored,
        count(*) FILTER (target_price < cost_price) AS below_cost, avg(target_price) AS mean_target_price
    FROM {pricing_sql(CATALOGUE_FEATURES)} WHERE user_id IS NOT NULL GROUP BY user_id
"""

REPRICE_SKIP_REASONS = f"""
    SELECT product_id, order_id, CASE
        WHEN product_id NOT IN (SELECT product_id FROM product_orders WHERE product_id IS NOT NULL) THEN 'no_orders'
        WHEN order_id IS NULL THEN 'no_timed_order'
        WHEN (active_time_left >= 0) IS NOT TRUE THEN 'no_time_left'
        WHEN product_id NOT IN (SELECT product_id FROM {RECENT_ORDERS}) THEN 'not_recent'
        WHEN {" OR ".join(f"{name} IS NULL" for name in FEATURE_NAMES)} THEN 'missing_feature'
        ELSE 'repriced' END AS reason
    FROM {PRODUCTS} LEFT JOIN {LATEST_ORDER} USING (product_id)
"""

_STOCK_LEVELS = f"""
    SELECT * REPLACE (stock_percent / 100 AS inventory_rate)
    FROM (SELECT *, unnest(range(0, 101, 10))::INTEGER AS stock_percent FROM ({CATALOGUE_FEATURES}))
"""
PRICE_RESPONSE_CURVES = f"""
    SELECT product_id, stock_percent, predicted_price, target_price FROM {pricing_sql(_STOCK_LEVELS)}
    WHERE b3 IS NOT NULL AND {" AND ".join(f"{name} IS NOT NULL" for name in FEATURE_NAMES)}
"""

_LAST_TWO_VERSIONS = f"""
    SELECT * FROM {KEYED_PRODUCTS} JOIN {USABLE_ORDER} USING (product_id) JOIN (
        SELECT * FROM saved_models QUALIFY row_number() OVER (PARTITION BY model_key ORDER BY model_version DESC) <= 2
    ) USING (model_key)
"""
COMPARE_MODEL_VERSIONS = f"""
    SELECT product_id, model_key, min(model_version) AS previous_version, max(model_version) AS newest_version,
        arg_min({global_limits_sql("output")}, model_version) AS previous_price,
        arg_max({global_limits_sql("output")}, model_version) AS newest_price
    FROM {scoring_sql(_LAST_TWO_VERSIONS)} GROUP BY product_id, model_key HAVING count(output) = 2
"""

_NIGHTLY_FEATURES = f"""
    WITH seen AS (
        SELECT * FROM (SELECT DISTINCT order_time::DATE AS run_date FROM {TIMED_ORDERS})
        JOIN {TIMED_ORDERS} ON order_time::DATE <= run_date
        QUALIFY row_number() OVER (PARTITION BY run_date, product_id ORDER BY order_time DESC, order_id DESC) = 1
    ), chosen AS (
        SELECT * FROM seen WHERE active_time_left >= 0
        QUALIFY row_number() OVER (PARTITION BY run_date ORDER BY order_time DESC, product_id) <= 1000
    ), promoted AS (
        SELECT c.*, lowest_price, highest_price
        FROM chosen c LEFT JOIN promotions p ON c.product_id = p.product_id AND effect_time::DATE <= run_date
        QUALIFY row_number() OVER (PARTITION BY run_date, c.product_id {BY_PRECEDENCE}) = 1
    )
    SELECT * FROM promoted JOIN {PRODUCTS} USING (product_id) {DEFAULT_MODEL_JOIN}
"""
BACKTEST_DAILY_REPRICING = f"""
    SELECT run_date, product_id, order_time, predicted_price, target_price FROM {pricing_sql(_NIGHTLY_FEATURES)}
"""

_ORDER_HISTORY_FEATURES = f"""
    WITH promoted AS (
        SELECT o.*, promotion_id, lowest_price, highest_price FROM {TIMED_ORDERS} o
        LEFT JOIN promotions p ON o.product_id = p.product_id AND order_time BETWEEN effect_time AND expire_time
        WHERE active_time_left >= 0 QUALIFY row_number() OVER (PARTITION BY order_id {BY_PRECEDENCE}) = 1
    )
    SELECT * FROM promoted JOIN {PRODUCTS} USING (product_id)
    ASOF LEFT JOIN (SELECT * FROM saved_models WHERE model_key = '0000') ON epoch(order_time) >= model_version
"""
SCORE_ORDER_HISTORY = f"""
    SELECT order_id, product_id, model_version, promotion_id, predicted_price, target_price FROM {pricing_sql(_ORDER_HISTORY_FEATURES)}
"""

_UNPRICED_FEATURES = f"SELECT * EXCLUDE (target_price) FROM ({FEATURES_FROM_LATEST_ORDER}) {DEFAULT_MODEL_JOIN}"
PRICE_UNDER_EACH_PROMOTION = f"""
    SELECT product_id, order_id, promotion_id, lowest_price, highest_price, predicted_price, target_price
    FROM {pricing_sql(_UNPRICED_FEATURES)}
"""

_MASKED_FEATURE_COLUMNS = ", ".join(
    f"if(held & {1 << i} > 0, {name}, feature_means[{i + 1}]) AS {name}"
    for i, name in enumerate(FEATURE_NAMES)
)
_FEATURE_SETS = f"""
    SELECT * REPLACE ({_MASKED_FEATURE_COLUMNS}), [{FEATURES}] AS feature_values
    FROM {KEYED_PRODUCTS} JOIN {USABLE_ORDER} USING (product_id) JOIN {CURRENT_MODELS} USING (model_key),
        range(64) AS sets(held)
    WHERE list_count([{FEATURES}]) = 6
"""
PRICE_EXPLANATIONS = f"""
    WITH worths AS MATERIALIZED (
        SELECT product_id, model_key, feature_values, held, output FROM {scoring_sql(_FEATURE_SETS)}
    )
    SELECT product_id, {FEATURE_NAMES}[place + 1] AS feature_name, before.model_key,
        any_value(before.feature_values[place + 1]) AS feature_value,
        arg_min(before.output, before.held) AS base_price, arg_max(after.output, after.held) AS predicted_price,
        sum((after.output - before.output) * factorial(bit_count(before.held))
            * factorial(5 - bit_count(before.held)) / 720) AS contribution
    FROM worths before JOIN worths after USING (product_id), range(6) AS places(place)
    WHERE before.held & (1 << place) = 0 AND after.held = before.held + (1 << place)
    GROUP BY product_id, place, before.model_key
"""
