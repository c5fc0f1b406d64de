"""DuckDB reference SQL for the price streams' output after all input has been processed."""

from priceloom.plans.common_sql import (
    LATEST_ORDER,
    LATEST_PROMOTION,
    PRODUCTS,
    DEFAULT_MODEL_JOIN,
    pricing_sql,
)
from priceloom.plans.prices_sql import LATEST_UPDATES

_TRADED_PRODUCT_FEATURES = f"""
    SELECT * FROM {LATEST_ORDER} JOIN {PRODUCTS} USING (product_id)
    LEFT JOIN {LATEST_PROMOTION} USING (product_id) {DEFAULT_MODEL_JOIN}
"""
LIVE_PRICES = f"""
    SELECT product_id, order_id, if(active_time_left >= 0, predicted_price, NULL) AS predicted_price,
        if(active_time_left >= 0, target_price, NULL) AS target_price
    FROM {pricing_sql(_TRADED_PRODUCT_FEATURES)}
"""

UPDATED_CATALOGUE = f"""
    SELECT product_id, coalesce(new_price, current_price) AS current_price, update_id, sent_at
    FROM products LEFT JOIN {LATEST_UPDATES} USING (product_id)
"""
