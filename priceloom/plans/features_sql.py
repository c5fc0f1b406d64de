"""DuckDB SQL reference queries for the pricing feature jobs."""

from priceloom.plans.common_sql import (
    ACTIVE,
    ELAPSED_FRACTION,
    FEATURES,
    LATEST_ORDER_ROWS,
    MIDYEAR,
    ORDER_SUMMARIES,
    PRODUCTS,
    RECENT_ORDERS,
)

FEATURES_FROM_LATEST_ORDER = f"""
    SELECT product_id, order_id, promotion_id, {FEATURES}, highest_price, lowest_price, 0::DOUBLE AS target_price
    FROM {PRODUCTS}
    LEFT JOIN (SELECT * FROM {LATEST_ORDER_ROWS} WHERE active_time_left >= 0) USING (product_id)
    LEFT JOIN promotions USING (product_id)
"""

FEATURES_OF_RECENT_PRODUCTS = f"""
    {FEATURES_FROM_LATEST_ORDER} WHERE product_id IN (SELECT product_id FROM {RECENT_ORDERS})
"""

FEATURES_FROM_AVERAGES = f"""
    SELECT product_id, promotion_id, initial_price, inventory_rate, product_score, shop_score,
        {ELAPSED_FRACTION} AS elapsed_fraction, product_cost, highest_price, lowest_price, 0::DOUBLE AS target_price
    FROM {PRODUCTS} JOIN {ORDER_SUMMARIES} USING (product_id)
    LEFT JOIN (SELECT * FROM promotions WHERE {ACTIVE}) USING (product_id)
    WHERE product_id IN (SELECT product_id FROM promotions WHERE expire_time >= {MIDYEAR})
"""
