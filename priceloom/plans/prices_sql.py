"""DuckDB SQL equivalents of the price update jobs."""

from priceloom.plans.common_sql import (
    BY_PRECEDENCE,
    MIDYEAR,
    promotion_limits_sql,
    global_limits_sql,
)

LATEST_UPDATES = """(
    SELECT * FROM price_updates WHERE isfinite(new_price)
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY sent_at DESC, update_id DESC) = 1
)"""

UPDATE_CURRENT_PRICES = f"""
    SELECT product_id, user_id, initial_price, cost_price, coalesce(new_price, current_price) AS current_price
    FROM products LEFT JOIN {LATEST_UPDATES} USING (product_id)
"""

BOUND_PROPOSED_PRICES = f"""
    SELECT update_id, u.product_id, promotion_id,
        CASE WHEN isfinite(new_price) THEN {global_limits_sql("new_price")} END AS global_price,
        {promotion_limits_sql("global_price")} AS target_price,
        {promotion_limits_sql("target_price", otherwise="target_price")} AS strict_price
    FROM price_updates u
    LEFT JOIN promotions p ON u.product_id = p.product_id AND sent_at BETWEEN effect_time AND expire_time
    QUALIFY row_number() OVER (PARTITION BY update_id {BY_PRECEDENCE}) = 1
"""

PRICES_BY_INSTANT = """(
    SELECT product_id, sent_at, arg_max(new_price, update_id) AS price
    FROM price_updates WHERE isfinite(new_price) GROUP BY ALL
)"""

PRICE_HISTORY = f"""
    WITH changes AS (
        SELECT * FROM {PRICES_BY_INSTANT}
        QUALIFY price IS DISTINCT FROM lag(price) OVER (PARTITION BY product_id ORDER BY sent_at)
    )
    SELECT product_id, sent_at AS valid_from, lead(sent_at) OVER by_time AS valid_to,
        price, lag(price) OVER by_time AS previous_price
    FROM changes WINDOW by_time AS (PARTITION BY product_id ORDER BY sent_at)
"""

PRICES_ROLLED_BACK_TO_JUNE = """
    WITH usable AS (SELECT *, sent_at > TIMESTAMP '2025-06-01' AS undone FROM price_updates WHERE isfinite(new_price))
    SELECT product_id, update_id, coalesce(new_price, current_price) AS restored_price
    FROM products LEFT JOIN (SELECT * FROM usable WHERE NOT undone) USING (product_id)
    WHERE product_id IN (SELECT product_id FROM usable WHERE undone)
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY sent_at DESC, update_id DESC) = 1
"""

PRICE_CHANGE_ELASTICITY = f"""
    WITH counted AS (
        SELECT h.product_id, valid_from AS changed_at, previous_price, price,
            count(DISTINCT order_id) FILTER (order_time < valid_from) AS orders_before,
            count(DISTINCT order_id) FILTER (order_time >= valid_from) AS orders_after
        FROM ({PRICE_HISTORY}) h LEFT JOIN product_orders o ON h.product_id = o.product_id
            AND order_time >= valid_from - INTERVAL 7 DAY AND order_time < valid_from + INTERVAL 7 DAY
        WHERE previous_price > 0 AND price > 0 AND valid_from + INTERVAL 7 DAY <= {MIDYEAR}
        GROUP BY ALL
    )
    SELECT *, ((orders_after - orders_before) / nullif(orders_after + orders_before, 0))
        / ((price - previous_price) / (price + previous_price)) AS elasticity
    FROM counted
"""
