"""DuckDB SQL equivalents of the daily sales metrics jobs."""

from priceloom.plans.prices_sql import PRICES_BY_INSTANT

SALES = """(
    SELECT DISTINCT * FROM product_orders JOIN products USING (product_id)
    WHERE order_time IS NOT NULL AND user_id IS NOT NULL
)"""

EXPORT_DAILY_PAY_COUNTS = f"""
    SELECT user_id, order_time::DATE AS count_date, count(*) AS pay_count FROM {SALES} GROUP BY ALL
"""

SELLER_DAILY_REVENUE = f"""
    WITH valued_sales AS (
        SELECT user_id, order_time, cost_price, coalesce(price, initial_price) AS paid,
            paid IS NOT NULL AND cost_price IS NOT NULL AS valued
        FROM {SALES} s ASOF LEFT JOIN {PRICES_BY_INSTANT} p ON s.product_id = p.product_id AND order_time >= sent_at
    )
    SELECT user_id, order_time::DATE AS order_date, count(*) AS order_count, count(*) FILTER (valued) AS valued_orders,
        coalesce(sum(paid) FILTER (valued), 0) AS revenue, coalesce(sum(cost_price) FILTER (valued), 0) AS total_cost
    FROM valued_sales GROUP BY ALL
"""

DAILY_CONVERSION = """
    SELECT user_id, count_date, pay_count, view_count, pay_count / nullif(view_count, 0) AS conversion
    FROM (SELECT user_id, count_date, max(pay_count) AS pay_count FROM pay_counts WHERE pay_count >= 0 GROUP BY ALL)
    FULL JOIN (
        SELECT user_id, count_date, max(view_count) AS view_count FROM view_counts WHERE view_count >= 0 GROUP BY ALL
    ) USING (user_id, count_date)
    WHERE count_date IS NOT NULL
"""
