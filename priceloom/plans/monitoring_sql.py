"""DuckDB SQL equivalents of the monitoring jobs that return exact results."""

from priceloom.plans.common_sql import (
    DEFAULT_MODEL,
    FEATURE_NAMES,
    FEATURES,
    PRODUCTS,
    TIMED_ORDERS,
    number,
)


def _count_failures(condition: str) -> str:
    return f"count(*) FILTER ({condition})"


_UNKNOWN_PRODUCT_COUNT = _count_failures(
    "(product_id IN (SELECT product_id FROM products)) IS NOT TRUE"
)
_HAS_VALID_RATINGS = f"{number('product_score')} BETWEEN 0 AND 5 AND {number('vendor_score')} BETWEEN 0 AND 5"
_CHECKS = [
    (
        "products",
        "null_price",
        _count_failures("initial_price IS NULL OR cost_price IS NULL"),
    ),
    ("products", "cost_above_price", _count_failures("cost_price > initial_price")),
    ("product_orders", "repeated_row", "count(*) - count(DISTINCT order_id)"),
    ("product_orders", "unknown_product", _UNKNOWN_PRODUCT_COUNT),
    ("product_orders", "null_time", _count_failures("order_time IS NULL")),
    ("product_orders", "null_time_left", _count_failures("effect_time_left IS NULL")),
    (
        "product_orders",
        "bad_inventory",
        _count_failures("(inventory_rate BETWEEN 0 AND 1) IS NOT TRUE"),
    ),
    (
        "product_orders",
        "bad_rating",
        _count_failures(f"({_HAS_VALID_RATINGS}) IS NOT TRUE"),
    ),
    ("promotions", "unknown_product", _UNKNOWN_PRODUCT_COUNT),
    ("promotions", "crossed_bounds", _count_failures("lowest_price > highest_price")),
    (
        "promotions",
        "bad_period",
        _count_failures("(expire_time > effect_time) IS NOT TRUE"),
    ),
]
AUDIT_PRICING_INPUTS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{check}' AS check_name, {count_expr} AS failing_rows, count(*) AS total_rows
        FROM {table}"""
    for table, check, count_expr in _CHECKS
)

FEATURE_DRIFT = f"""
    SELECT month_start, feature_name, count(z) AS value_count, avg(z) AS mean_z, stddev_samp(z) AS deviation_z
    FROM (
        SELECT date_trunc('month', order_time)::DATE AS month_start, unnest({FEATURE_NAMES}) AS feature_name,
            (unnest([{FEATURES}]) - unnest(feature_means)) / unnest(feature_scales) AS z
        FROM (SELECT DISTINCT * FROM {TIMED_ORDERS}) JOIN {PRODUCTS} USING (product_id) JOIN {DEFAULT_MODEL} ON true
        WHERE active_time_left >= 0
    )
    GROUP BY ALL HAVING value_count > 0
"""
