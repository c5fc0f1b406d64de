"""Streaming jobs that maintain tables derived from the order stream.

Late orders are never dropped, and results do not depend on micro-batch boundaries.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from priceloom.runtime.scratch import materialize
from priceloom.shop.features import with_order_features
from priceloom.shop.orders import (
    ORDER_STATE,
    RATINGS,
    validate_orders,
    count_daily_purchases,
    latest_order_per_product,
    summarize_orders,
    filter_timed_orders,
)
from priceloom.sources.published import (
    DailyTotals,
    KeyedTable,
    ScreenedTable,
    with_validation_status,
)
from priceloom.sources.warehouse import Warehouse
from priceloom.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    read_deduplicated_stream,
    read_stream,
    write_stream_to_table,
)


def stream_ingest_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Append deduplicated orders to ``ingested_orders``, with ratings parsed as numbers.

    Orders with a missing product or timestamp, or an unparseable rating, are quarantined with their raw rating strings.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    table = ScreenedTable(spark, warehouse.output_path("ingested_orders"))
    validated = validate_orders(
        read_deduplicated_stream(warehouse, "product_orders", pace)
    )
    ingested = write_stream_to_table(
        table,
        with_validation_status(
            validated, F.col("status") == "ok", [f"{name}_text" for name in RATINGS]
        ),
        pace,
    )
    return ingested.select(
        "order_id", "product_id", "order_time", *ORDER_STATE, "status"
    )


def stream_latest_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert each product's latest order into ``latest_order_features``. A late order never overwrites a newer one."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    latest_orders = with_order_features(
        latest_order_per_product(read_stream(warehouse, "product_orders", pace))
    ).select(
        "product_id",
        "order_id",
        "order_time",
        "inventory_rate",
        "product_score",
        "shop_score",
        "active_time_left",
    )
    return write_stream_to_table(
        KeyedTable(
            spark, warehouse.output_path("latest_order_features"), ["product_id"]
        ),
        latest_orders,
        pace,
    )


def stream_feature_averages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert each product's order count, last order time, and mean inventory and ratings into ``order_averages``."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    averages = summarize_orders(read_stream(warehouse, "product_orders", pace))
    return write_stream_to_table(
        KeyedTable(spark, warehouse.output_path("order_averages"), ["product_id"]),
        averages,
        pace,
    )


def stream_daily_pay_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain daily purchase counts per seller in ``daily_pay_counts``. Late orders count towards their order date."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    table = DailyTotals(
        spark, warehouse.output_path("daily_pay_counts"), "user_id", "count_date"
    )
    orders = filter_timed_orders(
        read_deduplicated_stream(warehouse, "product_orders", pace)
    )

    def count_batch_purchases(batch_df: DataFrame, _batch_id: int) -> DataFrame:
        products = warehouse.read_input("products")
        return materialize(
            count_daily_purchases(
                materialize(batch_df, spark), products, drop_copies=False
            )
        )

    return write_stream_to_table(
        table,
        orders.select("order_id", "product_id", "order_time", "logged_at"),
        pace,
        count_batch_purchases,
    )
