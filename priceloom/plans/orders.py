"""Order reports that select the candidates for repricing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from priceloom.defaults import SELECTION_LIMIT
from priceloom.functions.numbers import scaled_rating
from priceloom.operators.joins import balanced_join
from priceloom.operators.ranking import sort_descending_if
from priceloom.shop.orders import (
    latest_orders_with_ties,
    get_most_ordered,
    get_recently_traded,
)
from priceloom.sources.warehouse import Warehouse


def latest_orders(
    spark: SparkSession, data_dir: str, *, newest_first: bool = False
) -> DataFrame:
    """Return each product's latest order rows, including ties and duplicates, with ratings scaled for the model.

    This is the last known state of each product, whether or not it is still listed or on offer.
    """
    latest = latest_orders_with_ties(Warehouse(spark, data_dir).read("product_orders"))
    return sort_descending_if(newest_first, latest, "order_time").select(
        "product_id",
        "order_id",
        "order_time",
        "inventory_rate",
        scaled_rating(F.col("product_score")).alias("product_score"),
        scaled_rating(F.col("vendor_score")).alias("shop_score"),
        "effect_time_left",
    )


def recently_traded_products(
    spark: SparkSession, data_dir: str, *, limit: int = SELECTION_LIMIT
) -> DataFrame:
    """Return the repricing candidates: the `limit` most recent of the products' latest orders with offer time left.

    ``place`` is the row number, newest first. Ties and duplicates each count towards the limit.
    """
    candidates = get_recently_traded(
        Warehouse(spark, data_dir).read("product_orders"),
        limit,
        latest_orders_with_ties,
    )
    return candidates.select("place", "product_id", "order_id", "order_time")


def most_ordered_products(
    spark: SparkSession,
    data_dir: str,
    *,
    limit: int = SELECTION_LIMIT,
    fewest_first: bool = False
) -> DataFrame:
    """Return the products with the most (or fewest) orders, with their last order time.

    Counts every row with a timestamp, including duplicates. Ties are broken by ascending product id.
    """
    ranked = get_most_ordered(
        Warehouse(spark, data_dir).read("product_orders"), limit, fewest_first
    )
    return ranked.select("product_id", "place", "order_count", "last_order_time")


def orders_with_product_prices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enrich every order row with its product's seller, list price and cost, keeping orders for deleted products.

    The base table for margin analysis. ``known_product`` distinguishes a deleted product from one with null prices.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    orders = warehouse.read("product_orders").select(
        "order_id", "product_id", "order_time"
    )
    products = warehouse.read("products").withColumn("listed", F.lit(True))
    is_known_product = F.col("listed").isNotNull().alias("known_product")
    joined = balanced_join(orders, products, "product_id", "order_id", "left")
    return joined.select(
        *orders.columns, is_known_product, "user_id", "initial_price", "cost_price"
    )
