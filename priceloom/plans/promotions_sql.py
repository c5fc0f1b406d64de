"""DuckDB SQL equivalents of the promotion jobs."""

from priceloom.plans.common_sql import (
    ACTIVE,
    BY_PRECEDENCE,
    ELAPSED_FRACTION,
    PROMOTION_DURATION,
    MIDYEAR,
)


def _parse_feed_time(column: str) -> str:
    text = f"trim({column}, ' ')"
    return f"""CASE
        WHEN regexp_full_match({text}, '\\d\\d[A-Za-z]{{3}}\\d{{4}}:([01]\\d|2[0-3]):[0-5]\\d:[0-5]\\d[.]\\d{{1,6}}')
            AND {text}[6:9] <> '0000' THEN try_strptime(rpad({text}, 25, '0'), '%d%b%Y:%H:%M:%S.%f')
        WHEN regexp_full_match({text}, '\\d{{4}}-\\d\\d-\\d\\d') AND {text}[1:4] <> '0000'
            THEN try_strptime({text}, '%Y-%m-%d') END"""


_PARSED_FEED = f"""(
    SELECT DISTINCT *, {_parse_feed_time("effect_text")} AS effect_time, {_parse_feed_time("expire_text")} AS expire_time,
        CASE WHEN promotion_id IS NULL THEN 'no_id'
             WHEN effect_time IS NULL OR expire_time IS NULL THEN 'bad_time' ELSE 'ok' END AS status
    FROM promotion_feed
)"""

PARSE_PROMOTION_FEED = f"SELECT feed_id, promotion_id, effect_time, expire_time, status FROM {_PARSED_FEED}"

MERGE_PROMOTION_FEED = f"""
    WITH winners AS (
        SELECT promotion_id, product_id, highest_price, lowest_price, effect_time, expire_time
        FROM {_PARSED_FEED} WHERE status = 'ok' QUALIFY feed_id = max(feed_id) OVER (PARTITION BY promotion_id)
    )
    SELECT *, if(promotion_id IN (SELECT promotion_id FROM promotions), 'updated', 'inserted') AS outcome FROM winners
    UNION ALL
    SELECT *, 'kept' FROM promotions ANTI JOIN winners USING (promotion_id)
"""

PROMOTED_PRODUCTS_BY_SELLER = f"""
    SELECT user_id, product_id, count(*) AS active_promotions
    FROM products JOIN promotions USING (product_id) WHERE user_id IS NOT NULL AND {ACTIVE} GROUP BY ALL
"""

PROMOTION_PROGRESS = f"""
    SELECT promotion_id, product_id, coalesce(effect_time <= {MIDYEAR}, false) AS is_active,
        CASE WHEN is_active THEN {ELAPSED_FRACTION} END AS elapsed_fraction,
        CASE WHEN is_active THEN (epoch_us(expire_time) - epoch_us({MIDYEAR})) / {PROMOTION_DURATION} END AS remaining_fraction
    FROM promotions WHERE expire_time >= {MIDYEAR}
"""

PRICE_BOUND_VIOLATIONS = f"""
    SELECT promotion_id, product_id, user_id, current_price,
        if(current_price > highest_price, 'above_cap', 'below_floor') AS violation,
        if(current_price > highest_price, highest_price, lowest_price) AS limit_price
    FROM promotions JOIN products USING (product_id)
    WHERE {ACTIVE} AND (current_price > highest_price OR current_price < lowest_price)
"""

PROMOTION_OVERLAPS = """
    SELECT *, coalesce(lowest_price > highest_price, false) AS conflicting FROM (
        SELECT a.promotion_id AS first_id, b.promotion_id AS second_id, a.product_id,
            greatest(a.effect_time, b.effect_time) AS overlap_from, least(a.expire_time, b.expire_time) AS overlap_to,
            greatest(a.lowest_price, b.lowest_price) AS lowest_price,
            least(a.highest_price, b.highest_price) AS highest_price
        FROM promotions a JOIN promotions b ON a.product_id = b.product_id AND a.promotion_id < b.promotion_id
        WHERE a.effect_time <= a.expire_time AND b.effect_time <= b.expire_time
    ) WHERE overlap_from <= overlap_to
"""

PROMOTION_BOUNDS_TIMELINE = f"""
    WITH instants AS (
        SELECT DISTINCT product_id, unnest([effect_time, expire_time + INTERVAL 1 MICROSECOND]) AS since
        FROM promotions WHERE effect_time <= expire_time
    ), pieces AS (
        SELECT *, lead(since) OVER by_time - INTERVAL 1 MICROSECOND AS through, row_number() OVER by_time AS piece
        FROM instants WINDOW by_time AS (PARTITION BY product_id ORDER BY since)
    ), ruled AS (
        SELECT * FROM pieces JOIN promotions USING (product_id) WHERE since BETWEEN effect_time AND expire_time
        QUALIFY row_number() OVER (PARTITION BY product_id, since {BY_PRECEDENCE}) = 1
    )
    SELECT product_id, min(since) AS valid_from, max(through) AS valid_to, promotion_id, lowest_price, highest_price
    FROM (SELECT *, piece - row_number() OVER (PARTITION BY promotion_id ORDER BY since) AS stretch FROM ruled)
    GROUP BY product_id, promotion_id, lowest_price, highest_price, stretch
"""

PROMOTION_ORDER_LIFT = f"""
    SELECT promotion_id, product_id,
        count(DISTINCT order_id) FILTER (
            epoch_us(order_time) >= 2 * epoch_us(effect_time) - epoch_us(expire_time) AND order_time < effect_time
        ) AS orders_before,
        count(DISTINCT order_id) FILTER (order_time BETWEEN effect_time AND expire_time) AS orders_during,
        orders_during / nullif(orders_before, 0) AS lift
    FROM promotions LEFT JOIN product_orders USING (product_id)
    WHERE product_id IS NOT NULL AND effect_time < expire_time AND expire_time < {MIDYEAR}
    GROUP BY promotion_id, product_id
"""
