"""DuckDB SQL reference query for the result of all monthly repricing runs."""

from priceloom.plans.common_sql import (
    LATEST_PROMOTION,
    PRODUCTS,
    TIMED_ORDERS,
    DEFAULT_MODEL_JOIN,
    pricing_sql,
)

# Orders that were the latest for their product as of the end of the month in which they were logged.
_RUNS = f"""
    SELECT * FROM (
        SELECT DISTINCT *, date_trunc('month', logged_at) AS run FROM {TIMED_ORDERS}
        QUALIFY (order_time, order_id) = max((order_time, order_id)) OVER (PARTITION BY product_id ORDER BY run)
    )
    JOIN {PRODUCTS} USING (product_id) LEFT JOIN {LATEST_PROMOTION} USING (product_id) {DEFAULT_MODEL_JOIN}
    WHERE active_time_left >= 0
"""

REPRICE_INCREMENTALLY = f"""
    SELECT product_id, count(run) AS times_repriced, arg_max(order_id, run) AS order_id,
        coalesce(arg_max(target_price, run), p.current_price) AS current_price
    FROM products p LEFT JOIN (SELECT * FROM {pricing_sql(_RUNS)} WHERE target_price IS NOT NULL) USING (product_id)
    GROUP BY product_id, p.current_price
"""
