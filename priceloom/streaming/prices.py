"""Streaming jobs that update prices from the order and price update streams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from priceloom.defaults import DEFAULT_MODEL_KEY
from priceloom.runtime.scratch import materialize
from priceloom.shop.catalogue import CATALOGUE_SCHEMA, apply_newer_updates
from priceloom.shop.orders import has_time_left, latest_order_per_product
from priceloom.shop.price_updates import get_latest_updates
from priceloom.shop.pricing import PRICES, price_orders
from priceloom.sources.catalogue import (
    Report,
    catalogue_rows,
    log_outcome,
    publish_prices,
)
from priceloom.sources.model_store import ModelStore
from priceloom.sources.published import KeyedTable
from priceloom.sources.warehouse import Warehouse
from priceloom.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    read_stream,
    write_stream_to_table,
)


def stream_reprice(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_key: str = DEFAULT_MODEL_KEY,
    pace: Pace = AVAILABLE_NOW,
    write_back: bool = False,
    report: Report = log_outcome,
) -> DataFrame:
    """Upsert each product's target price, computed from its latest order, into ``live_prices``.

    Each batch reprices only the affected products, using the current model for `model_key`. If a product's
    latest order cannot be priced, its previous price is cleared. With `write_back`, each batch also publishes
    its prices to the stored catalogue, where a product that cannot be priced keeps its existing price.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    latest_orders = latest_order_per_product(
        read_stream(warehouse, "product_orders", pace)
    )
    orders_to_price = latest_orders.withColumn(
        "effect_time_left", F.when(has_time_left(), F.col("effect_time_left"))
    )

    def reprice_batch(batch_df: DataFrame, _batch_id: int) -> DataFrame:
        batch_orders = materialize(batch_df, spark)
        model = ModelStore(warehouse).load(model_key)
        products = warehouse.read_input("products")
        promotions = warehouse.read("promotions")
        priced_orders = price_orders(
            products, batch_orders, promotions, model, batch_orders.count()
        )
        prices = priced_orders.select("product_id", "order_id", *PRICES)
        if write_back:
            prices = materialize(prices)
            report(publish_prices(warehouse, prices))
        return prices

    return write_stream_to_table(
        KeyedTable(spark, warehouse.output_path("live_prices"), ["product_id"]),
        orders_to_price,
        pace,
        reprice_batch,
    )


def stream_apply_price_updates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Apply price updates to the stored catalogue, recording the latest applied update for each product.

    A late update never overwrites a newer one, and updates for unknown products are ignored.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)

    def apply_batch_updates(batch_df: DataFrame, _batch_id: int) -> DataFrame:
        latest_updates = materialize(get_latest_updates(batch_df), spark)
        return apply_newer_updates(catalogue_rows(warehouse, latest_updates)).select(
            CATALOGUE_SCHEMA.names
        )

    catalogue_df = write_stream_to_table(
        warehouse.catalogue(),
        read_stream(warehouse, "price_updates", pace),
        pace,
        apply_batch_updates,
    )
    products = warehouse.read("products").join(
        catalogue_df.select("product_id", "last_update.*"), "product_id", "left"
    )
    return products.select("product_id", "current_price", "update_id", "sent_at")
