"""DuckDB reference SQL for the order streams' output after all orders have been processed."""

from priceloom.plans.common_sql import LATEST_ORDER, ORDER_SUMMARIES, number
from priceloom.plans.sales_sql import SALES

INGESTED_ORDERS = f"""
    SELECT DISTINCT order_id, product_id, order_time, inventory_rate,
        {number("o.product_score")} AS product_score, {number("o.vendor_score")} AS vendor_score, effect_time_left,
        CASE WHEN product_id IS NULL THEN 'no_product' WHEN order_time IS NULL THEN 'no_time'
             WHEN o.product_score IS NOT NULL AND {number("o.product_score")} IS NULL THEN 'bad_rating'
             WHEN o.vendor_score IS NOT NULL AND {number("o.vendor_score")} IS NULL THEN 'bad_rating'
             ELSE 'ok' END AS status
    FROM product_orders o
"""

LATEST_ORDER_FEATURES = f"""
    SELECT product_id, order_id, order_time, inventory_rate, product_score, shop_score, active_time_left
    FROM {LATEST_ORDER}
"""

ORDER_AVERAGES = f"SELECT * FROM {ORDER_SUMMARIES}"

DAILY_PAY_COUNTS = f"""
    SELECT user_id, order_time::DATE AS count_date, count(*) AS pay_count,
        count(*) FILTER (logged_at::DATE > order_time::DATE) AS late_count
    FROM {SALES} GROUP BY ALL
"""
