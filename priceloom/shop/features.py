"""Build pricing DataFrames with each product's six model features and its promotion price limits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from priceloom.functions.numbers import scaled_rating
from priceloom.operators.fan_out import join_combinations
from priceloom.operators.joins import KeyList, balanced_join, lookup_join
from priceloom.runtime.scratch import materialize
from priceloom.schemas import FEATURES
from priceloom.shop.orders import (
    has_time_left,
    latest_orders_with_ties,
    summarize_orders,
)
from priceloom.shop.promotions import (
    LIMIT_COLUMNS,
    elapsed_fraction,
    is_active,
    is_unexpired,
)


def with_order_features(orders: DataFrame) -> DataFrame:
    """Derive the four order-level model features."""
    ratings = {
        name: scaled_rating(F.col(name)) for name in ("product_score", "vendor_score")
    }
    column_renames = {
        "vendor_score": "shop_score",
        "effect_time_left": "active_time_left",
    }
    return orders.withColumns(ratings).withColumnsRenamed(column_renames)


def with_product_features(products: DataFrame) -> DataFrame:
    """Rename ``cost_price`` so that the product columns match the model's feature names."""
    return products.withColumnRenamed("cost_price", "product_cost")


def join_features(
    products: DataFrame, orders: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join product and order features, assuming few orders per product. ``left`` keeps products without orders."""
    return with_product_features(products).join(
        with_order_features(orders), "product_id", how
    )


def build_all_order_features(
    products: DataFrame, orders: DataFrame, drop_copies: bool
) -> DataFrame:
    """Build all six features for every order with a matching product, using a skew-tolerant join."""
    orders = with_order_features(orders)
    products = with_product_features(products)
    return balanced_join(
        orders, products, "product_id", "order_id", drop_copies=drop_copies
    )


def build_latest_order_features(
    products: DataFrame,
    orders: DataFrame,
    promotions: DataFrame,
    product_ids: DataFrame | None = None,
) -> DataFrame:
    """Build one row per combination of product, eligible latest order and promotion of any date.

    Order or promotion columns are null when the product has no match on that side.
    """
    products, orders, promotions = _filter_by_product_ids(
        products, orders, promotions, product_ids
    )
    eligible_orders = with_order_features(
        latest_orders_with_ties(orders).filter(has_time_left())
    )
    # Duplicate orders are identical in every column, so a surrogate key is needed to distribute them across tasks.
    eligible_orders = materialize(
        eligible_orders.withColumn("serial", F.monotonically_increasing_id())
    )
    row_id_columns = "serial", "promotion_id"
    return join_combinations(
        with_product_features(products),
        eligible_orders,
        promotions,
        "product_id",
        row_id_columns,
    ).select(
        "product_id",
        "order_id",
        "promotion_id",
        *FEATURES,
        "highest_price",
        "lowest_price",
        _placeholder_target_price()
    )


def build_average_features(
    products: DataFrame,
    orders: DataFrame,
    promotions: DataFrame,
    now: Column,
    product_ids: DataFrame | None = None,
) -> DataFrame:
    """Build one row of average order features per product and active promotion, for products with orders.

    A product with only upcoming promotions gets one row with null promotion columns. Ratings stay on
    their original five-point scale.
    """
    products, orders, promotions = _filter_by_product_ids(
        products, orders, promotions, product_ids
    )
    active_promotions = promotions.filter(is_active(now)).select(
        "product_id",
        "promotion_id",
        *LIMIT_COLUMNS,
        elapsed_fraction(now).alias("elapsed_fraction")
    )
    upcoming_only_products = (
        promotions.filter(is_unexpired(now))
        .groupBy("product_id")
        .agg(F.count_if(is_active(now)).alias("running"))
        .filter(F.col("running") == 0)
        .select("product_id")
    )
    averages = with_product_features(products).join(
        summarize_orders(orders), "product_id"
    )
    return lookup_join(
        active_promotions.unionByName(upcoming_only_products, allowMissingColumns=True),
        averages,
        "product_id",
    ).select(
        "product_id",
        "promotion_id",
        "initial_price",
        "inventory_rate",
        "product_score",
        "shop_score",
        "elapsed_fraction",
        "product_cost",
        "highest_price",
        "lowest_price",
        _placeholder_target_price(),
    )


def _filter_by_product_ids(
    products: DataFrame,
    orders: DataFrame,
    promotions: DataFrame,
    product_ids: DataFrame | None,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    if product_ids is None:
        return products, orders, promotions
    product_keys = KeyList.counted(product_ids, "product_id")
    return (
        product_keys.matching(products),
        product_keys.narrow(orders),
        product_keys.narrow(promotions),
    )


def _placeholder_target_price() -> Column:
    return F.lit(0.0).alias("target_price")
