"""DuckDB SQL queries for the prices set by each repricing job."""

from priceloom.plans.common_sql import (
    CURRENT_MODELS,
    ELAPSED_FRACTION,
    KEYED_PRODUCTS,
    LATEST_PROMOTION,
    MIDYEAR,
    ORDER_SUMMARIES,
    PRODUCTS,
    RECENT_ORDERS,
    ACTIVE_PROMOTION,
    USABLE_ORDER,
    DEFAULT_MODEL_JOIN,
    pricing_sql,
)

_RECENT_PRODUCT_FEATURES = f"""
    SELECT * FROM {RECENT_ORDERS} JOIN {PRODUCTS} USING (product_id)
    LEFT JOIN {LATEST_PROMOTION} USING (product_id) {DEFAULT_MODEL_JOIN}
"""
REPRICE_RECENT_PRODUCTS = f"SELECT product_id, order_time, predicted_price, target_price FROM {pricing_sql(_RECENT_PRODUCT_FEATURES)}"

_PROMOTED_PRODUCT_FEATURES = f"""
    SELECT * FROM {PRODUCTS} JOIN {ACTIVE_PROMOTION} USING (product_id)
    LEFT JOIN {USABLE_ORDER} USING (product_id) {DEFAULT_MODEL_JOIN} WHERE user_id = 1
"""
REPRICE_SELLER_PROMOTIONS = f"SELECT product_id, promotion_id, predicted_price, target_price FROM {pricing_sql(_PROMOTED_PRODUCT_FEATURES)}"

_MOST_ORDERED_PRODUCT_FEATURES = f"""
    SELECT * REPLACE (product_score / 5 AS product_score, shop_score / 5 AS shop_score), {ELAPSED_FRACTION} AS active_time_left
    FROM (SELECT * FROM {ORDER_SUMMARIES} ORDER BY order_count DESC, product_id LIMIT 1000)
    JOIN {PRODUCTS} USING (product_id) LEFT JOIN {ACTIVE_PROMOTION} USING (product_id) {DEFAULT_MODEL_JOIN}
    WHERE product_id IN (SELECT product_id FROM promotions WHERE expire_time >= {MIDYEAR})
"""
REPRICE_FROM_AVERAGES = f"SELECT product_id, predicted_price, target_price FROM {pricing_sql(_MOST_ORDERED_PRODUCT_FEATURES)}"

PRODUCTS_AFTER_REPRICING = f"""
    SELECT product_id, user_id, initial_price, cost_price, coalesce(target_price, current_price) AS current_price,
        target_price IS NOT NULL AS repriced
    FROM products LEFT JOIN ({REPRICE_RECENT_PRODUCTS}) USING (product_id)
"""

_LISTED_PRODUCT_FEATURES = f"""
    SELECT * FROM (SELECT DISTINCT product_id FROM price_updates)
    LEFT JOIN (SELECT *, true AS known FROM {PRODUCTS}) USING (product_id) LEFT JOIN {USABLE_ORDER} USING (product_id)
    LEFT JOIN {LATEST_PROMOTION} USING (product_id) {DEFAULT_MODEL_JOIN}
"""
REPRICE_LISTED_PRODUCTS = f"""
    SELECT product_id,
        CASE WHEN known IS NULL THEN 'unknown' WHEN target_price IS NULL THEN 'skipped' ELSE 'repriced' END AS status,
        coalesce(target_price, current_price) AS current_price
    FROM {pricing_sql(_LISTED_PRODUCT_FEATURES)}
"""

CATALOGUE_FEATURES = f"""
    SELECT * FROM {KEYED_PRODUCTS} LEFT JOIN {USABLE_ORDER} USING (product_id)
    LEFT JOIN {ACTIVE_PROMOTION} USING (product_id) LEFT JOIN {CURRENT_MODELS} USING (model_key)
"""
REPRICE_CATALOGUE = f"""
    SELECT product_id, model_key, promotion_id, predicted_price, target_price,
        coalesce(target_price, current_price) AS current_price
    FROM {pricing_sql(CATALOGUE_FEATURES)}
"""
