"""DuckDB reference SQL for the attributed sales after all orders and promotions have been processed."""

PROMOTED_SALES = """
    SELECT DISTINCT order_id, promotion_id, product_id, order_time, lowest_price, highest_price
    FROM product_orders JOIN promotions USING (product_id) WHERE order_time BETWEEN effect_time AND expire_time
"""
