"""Jobs that aggregate daily sales metrics per seller."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from priceloom.schemas import TABLES
from priceloom.shop.orders import (
    RECENCY_COLUMNS,
    count_daily_purchases,
    filter_timed_orders,
)
from priceloom.shop.price_updates import with_effective_price
from priceloom.sources.csv_files import CSV_OPTIONS
from priceloom.sources.published import PublishedTable
from priceloom.sources.warehouse import Warehouse


def export_daily_pay_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish daily purchase counts per seller to ``pay_count_export``, as CSV input for `expand_daily_purchases`.

    Returns the counts read back from the exported files.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    counts = count_daily_purchases(
        warehouse.read("product_orders"), warehouse.read("products")
    )
    export = PublishedTable(
        spark, warehouse.output_path("pay_count_export"), "csv", CSV_OPTIONS
    )
    export.replace(counts.select(*TABLES["pay_counts"].names))
    return export.read()


def seller_daily_revenue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate revenue and cost per seller and day, using the price in effect at order time.

    The list price applies until a product's first price update. Only orders with both a price and
    a cost contribute to the revenue and cost totals.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    orders = filter_timed_orders(warehouse.read("product_orders")).select(
        "product_id", *RECENCY_COLUMNS
    )
    products = warehouse.read("products").dropna(subset="user_id").drop("current_price")
    price, cost = F.col("price"), F.col("cost_price")
    has_price_and_cost = price.isNotNull() & cost.isNotNull()
    return (
        with_effective_price(orders, products, warehouse.read("price_updates"))
        .groupBy("user_id", F.to_date("order_time").alias("order_date"))
        .agg(
            F.count("*").alias("order_count"),
            F.count_if(has_price_and_cost).alias("valued_orders"),
            F.sum(F.when(has_price_and_cost, price).otherwise(0.0)).alias("revenue"),
            F.sum(F.when(has_price_and_cost, cost).otherwise(0.0)).alias("total_cost"),
        )
    )


def daily_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily purchases, page views and conversion rate per seller, taking the maximum of repeated counts.

    A day present in only one of the two tables is kept, with a null conversion rate.
    """
    warehouse = Warehouse(spark, data_dir)
    purchases = warehouse.read("pay_counts").filter(F.col("pay_count") >= 0)
    views = warehouse.read("view_counts").filter(F.col("view_count") >= 0)
    return (
        purchases.unionByName(views, allowMissingColumns=True)
        .filter(F.col("count_date").isNotNull())
        .groupBy("user_id", "count_date")
        .agg(
            F.max("pay_count").alias("pay_count"),
            F.max("view_count").alias("view_count"),
        )
        .withColumn("conversion", F.try_divide("pay_count", "view_count"))
    )
