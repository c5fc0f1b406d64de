"""DuckDB SQL equivalents of the order reports."""

from priceloom.plans.common_sql import LATEST_ORDER_ROWS, ORDER_SUMMARIES

LATEST_ORDERS = f"""
    SELECT product_id, order_id, order_time, inventory_rate, product_score, shop_score,
        active_time_left AS effect_time_left
    FROM {LATEST_ORDER_ROWS}
"""

RECENTLY_TRADED_PRODUCTS = f"""
    SELECT row_number() OVER (ORDER BY order_time DESC, product_id, order_id)::INTEGER AS place,
        product_id, order_id, order_time
    FROM {LATEST_ORDER_ROWS} WHERE active_time_left >= 0 QUALIFY place <= 1000
"""

MOST_ORDERED_PRODUCTS = f"""
    SELECT product_id, row_number() OVER (ORDER BY order_count DESC, product_id)::INTEGER AS place,
        order_count, last_order_time
    FROM {ORDER_SUMMARIES} QUALIFY place <= 1000
"""

ORDERS_WITH_PRODUCT_PRICES = """
    SELECT order_id, o.product_id, order_time, p.product_id IS NOT NULL AS known_product,
        user_id, initial_price, cost_price
    FROM product_orders o LEFT JOIN products p ON o.product_id = p.product_id
"""
