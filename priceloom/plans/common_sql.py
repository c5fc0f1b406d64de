"""DuckDB SQL fragments shared by the ``_sql`` modules, written for clarity rather than performance."""

FEATURES = "initial_price, inventory_rate, product_score, shop_score, active_time_left, product_cost"
FEATURE_NAMES = FEATURES.split(", ")
EXAMPLE_NAMES = [*FEATURE_NAMES, "target_price"]

MIDYEAR = "TIMESTAMP '2025-07-01 00:00:00'"
ACTIVE = f"{MIDYEAR} BETWEEN effect_time AND expire_time"
PROMOTION_DURATION = "nullif(epoch_us(expire_time) - epoch_us(effect_time), 0)"
ELAPSED_FRACTION = (
    f"(epoch_us({MIDYEAR}) - epoch_us(effect_time)) / {PROMOTION_DURATION}"
)


def number(text: str) -> str:
    """Return SQL that parses a string as a finite double, or null if it is invalid."""
    return f"""CASE WHEN regexp_full_match(trim({text}, ' '), '[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?')
        AND isfinite(TRY_CAST({text} AS DOUBLE)) THEN TRY_CAST({text} AS DOUBLE) END"""


def global_limits_sql(price: str) -> str:
    """Return SQL that clamps a price to the global limits."""
    return (
        f"CASE WHEN {price} > 1000 THEN 1000 WHEN {price} < 0 THEN 0 ELSE {price} END"
    )


def promotion_limits_sql(price: str, otherwise: str | None = None) -> str:
    """Return SQL that clamps a price to the promotion limits. By default, in-range prices round half to even."""
    return f"""CASE WHEN {price} > highest_price THEN highest_price WHEN {price} < lowest_price THEN lowest_price
        ELSE {otherwise or f"round_even({price}, 0)"} END"""


def scoring_sql(query: str) -> str:
    """Add the model prediction as ``output`` to a query with the six features and the saved model columns."""
    return f"""(
        SELECT *, CASE WHEN {" AND ".join(f"isfinite({name})" for name in FEATURE_NAMES)}
            THEN (b3 + list_sum([g[k] * w3[k] FOR k IN range(1, 11)])) * label_scale + label_mean END AS output
        FROM (SELECT *, [greatest(0, b2[k] + list_sum([h[j] * w2[j][k] FOR j IN range(1, 11)]))
                         FOR k IN range(1, 11)] AS g
        FROM (SELECT *, [greatest(0, b1[j] + list_sum([z[i] * w1[i][j] FOR i IN range(1, 7)]))
                         FOR j IN range(1, 11)] AS h
        FROM (SELECT *, [([{FEATURES}][i] - feature_means[i]) / feature_scales[i] FOR i IN range(1, 7)] AS z
        FROM ({query}))))
    )"""


def pricing_sql(query: str) -> str:
    """Add ``predicted_price`` and ``target_price`` to a query with feature, model and price limit columns."""
    return f"""(
        SELECT *, {promotion_limits_sql("predicted_price")} AS target_price
        FROM (SELECT *, {global_limits_sql("output")} AS predicted_price FROM {scoring_sql(query)})
    )"""


def model_key_or_default_sql(key: str) -> str:
    """Return SQL that falls back to the default model key if `key` has no saved model."""
    return f"CASE WHEN {key} IN (SELECT model_key FROM saved_models) THEN {key} ELSE '0000' END"


def csv_lines_sql(table: str) -> str:
    """Return SQL that splits each CSV line into ``fields`` and parses those into ``numbers``."""
    return f"""(
        SELECT *, [{number("field")} FOR field IN fields] AS numbers
        FROM (SELECT *, [regexp_replace(trim(raw, ' '), '^"(.*)"$', '\\1') FOR raw IN string_split(line_text, ',')]
                  AS fields FROM {table})
    )"""


PRODUCTS = "(SELECT *, cost_price AS product_cost FROM products)"
KEYED_PRODUCTS = f"(SELECT *, {model_key_or_default_sql('product_id::VARCHAR')} AS model_key FROM {PRODUCTS})"

ORDERS = f"""(
    SELECT order_id, product_id, order_time, logged_at, inventory_rate, effect_time_left AS active_time_left,
        {number("product_score")} / 5 AS product_score, {number("vendor_score")} / 5 AS shop_score
    FROM product_orders
)"""
TIMED_ORDERS = (
    f"(SELECT * FROM {ORDERS} WHERE product_id IS NOT NULL AND order_time IS NOT NULL)"
)
LATEST_ORDER = f"""(
    SELECT * FROM {TIMED_ORDERS}
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY order_time DESC, order_id DESC) = 1
)"""
LATEST_ORDER_ROWS = f"""(
    SELECT * FROM {TIMED_ORDERS} QUALIFY order_time = max(order_time) OVER (PARTITION BY product_id)
)"""
USABLE_ORDER = f"(SELECT * FROM {LATEST_ORDER} WHERE active_time_left >= 0)"
RECENT_ORDERS = (
    f"(SELECT * FROM {USABLE_ORDER} ORDER BY order_time DESC, product_id LIMIT 1000)"
)
ORDER_SUMMARIES = f"""(
    SELECT product_id, count(order_time) AS order_count, max(order_time) AS last_order_time,
        avg(inventory_rate) AS inventory_rate, avg({number("product_score")}) AS product_score,
        avg({number("vendor_score")}) AS shop_score
    FROM product_orders WHERE product_id IS NOT NULL GROUP BY product_id
)"""

BY_PRECEDENCE = "ORDER BY effect_time DESC NULLS LAST, promotion_id DESC"
_FIRST_PER_PRODUCT = (
    f"QUALIFY row_number() OVER (PARTITION BY product_id {BY_PRECEDENCE}) = 1"
)
LATEST_PROMOTION = f"(SELECT * FROM promotions {_FIRST_PER_PRODUCT})"
ACTIVE_PROMOTION = f"(SELECT * FROM promotions WHERE {ACTIVE} {_FIRST_PER_PRODUCT})"

CURRENT_MODELS = "(SELECT * FROM saved_models QUALIFY model_version = max(model_version) OVER (PARTITION BY model_key))"
DEFAULT_MODEL = (
    f"(SELECT * EXCLUDE (model_key) FROM {CURRENT_MODELS} WHERE model_key = '0000')"
)
DEFAULT_MODEL_JOIN = f"LEFT JOIN {DEFAULT_MODEL} ON true"

COMPLETE_EXAMPLES = f"""(
    SELECT * REPLACE (coalesce(model_key, '0000') AS model_key) FROM training_rows
    WHERE {" AND ".join(f"isfinite({name})" for name in EXAMPLE_NAMES)}
)"""
TEST_EXAMPLES = f"(SELECT * FROM {COMPLETE_EXAMPLES} WHERE split_name = 'test')"
