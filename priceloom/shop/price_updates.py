"""Price updates sent for write-back and the price history derived from them."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from priceloom.functions.numbers import is_finite
from priceloom.functions.times import as_of_timestamp
from priceloom.operators.ranking import max_row_per_key
from priceloom.operators.slicing import SlicedOrder
from priceloom.operators.temporal import asof_join, collapse_unchanged_readings
from priceloom.runtime.scratch import materialize
from priceloom.shop.orders import RECENCY_COLUMNS

# Sort columns that determine a product's latest update.
UPDATE_SORT_COLUMNS = ("sent_at", "update_id")


def filter_valid_updates(updates: DataFrame) -> DataFrame:
    """Keep updates with a finite price, including zero and negative prices."""
    return updates.filter(is_finite("new_price"))


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return each product's latest valid update, regardless of arrival order. Supports streaming DataFrames."""
    return max_row_per_key(
        filter_valid_updates(updates), ["product_id"], UPDATE_SORT_COLUMNS
    )


def get_rollback_updates(updates: DataFrame, cutoff: Column) -> DataFrame:
    """For each product with valid updates after `cutoff`, return its latest one as of `cutoff`, or nulls if none."""
    is_after_cutoff = F.col("sent_at") > cutoff
    rollback_update = F.max(
        F.when(~is_after_cutoff, F.struct(*UPDATE_SORT_COLUMNS, "new_price"))
    )
    summary = (
        filter_valid_updates(updates)
        .groupBy("product_id")
        .agg(F.bool_or(is_after_cutoff).alias("changed"), rollback_update.alias("kept"))
    )
    return summary.filter("changed").select("product_id", "kept.*")


def build_price_periods(updates: DataFrame) -> DataFrame:
    """Build contiguous constant-price periods per product, with the update that started each period.

    ``valid_to`` is exclusive, and null for the last period.
    """
    updates = (
        filter_valid_updates(updates)
        .filter(F.col("product_id").isNotNull())
        .withColumnRenamed("new_price", "price")
    )
    ordering = SlicedOrder.measure(updates, ["product_id"], ["sent_at"])
    prices = ordering.winners(updates, tiebreak=["update_id"])
    return collapse_unchanged_readings(prices, ordering, "price").select(
        "product_id",
        F.col("sent_at").alias("valid_from"),
        F.col("next_change").alias("valid_to"),
        "price",
        "previous_price",
        "update_id",
    )


def with_effective_price(
    orders: DataFrame, products: DataFrame, updates: DataFrame
) -> DataFrame:
    """Return deduplicated orders for listed products, with product columns and the ``price`` as of order time.

    The list price applies until a product's first valid update. Product columns are denormalized
    into the price history so that the orders are shuffled only once.
    """
    listed_products = products.withColumnRenamed("initial_price", "price")
    initial_prices = listed_products.withColumn(
        "sent_at", as_of_timestamp(datetime.min)
    )
    updated_prices = (
        filter_valid_updates(updates)
        .withColumnRenamed("new_price", "price")
        .join(listed_products.drop("price"), "product_id")
    )
    history = initial_prices.unionByName(
        updated_prices, allowMissingColumns=True
    ).withColumn("listed", F.lit(True))
    sales = asof_join(
        orders,
        materialize(history),
        ["product_id"],
        RECENCY_COLUMNS,
        UPDATE_SORT_COLUMNS,
    )
    return sales.filter("listed").drop("listed")
