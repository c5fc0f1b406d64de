"""Repricing jobs: select products, build features, predict prices, apply limits, and write back.

Each job publishes its prices to the stored catalogue atomically, is safe to rerun, and passes its outcome to the
`report` callback. A failed run raises an exception, and a run that reprices no products publishes nothing.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from priceloom.defaults import DEFAULT_MODEL_KEY, DEFAULT_SELLER, SELECTION_LIMIT
from priceloom.functions.times import as_of_timestamp
from priceloom.operators.joins import KeyList
from priceloom.operators.ranking import sort_descending_if
from priceloom.runtime.scratch import materialize
from priceloom.shop.pricing import (
    PRICES,
    price_catalogue,
    price_listed_products,
    price_most_ordered,
    price_promoted_products,
    price_recent_products,
)
from priceloom.sources.catalogue import Report, log_outcome, publish_prices
from priceloom.sources.model_store import ModelStore
from priceloom.sources.warehouse import Warehouse


def reprice_recent_products(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_key: str = DEFAULT_MODEL_KEY,
    model_version: int | None = None,
    limit: int = SELECTION_LIMIT,
    report: Report = log_outcome,
) -> DataFrame:
    """Reprice the most recently ordered products, within the limits of each product's latest promotion.

    This is the routine job, since a product's inventory and ratings are only up to date just after a sale. It
    selects the `limit` most recently ordered products whose latest order had offer time remaining; deleted products
    count towards `limit`. The promotion with the latest start sets the price limits, even if it is inactive. A
    product with a missing feature is returned with null prices and keeps its current price.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    model = ModelStore(warehouse).load(model_key, model_version)
    priced = price_recent_products(*warehouse.read_shop(), model, limit)
    return _publish_prices(
        warehouse, priced.select("product_id", "order_time", *PRICES), report
    )


def reprice_seller_promotions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    seller: int = DEFAULT_SELLER,
    model_key: str = DEFAULT_MODEL_KEY,
    as_of: datetime | None = None,
    report: Report = log_outcome,
) -> DataFrame:
    """Reprice one seller's promoted products, within the active promotion's limits.

    Intended for on-demand repricing, regardless of when the products last sold. A product whose latest order
    is missing or had no offer time remaining is returned with null prices and keeps its current price.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    model = ModelStore(warehouse).load(model_key)
    products, orders, promotions = warehouse.read_shop()
    seller_products = products.filter(F.col("user_id") == seller)
    priced = price_promoted_products(
        seller_products, orders, promotions, model, as_of_timestamp(as_of)
    )
    return _publish_prices(
        warehouse, priced.select("product_id", "promotion_id", *PRICES), report
    )


def reprice_from_averages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_key: str = DEFAULT_MODEL_KEY,
    limit: int = SELECTION_LIMIT,
    as_of: datetime | None = None,
    report: Report = log_outcome,
) -> DataFrame:
    """Reprice top-selling products that have a promotion, using features averaged over their orders.

    Averaging over all of a product's orders gives more stable prices than using only the latest order. Of the `limit`
    most ordered products, those with an unexpired promotion are returned. The time feature is the elapsed
    fraction of the active promotion, so a product whose promotion has not started is not priced.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    model = ModelStore(warehouse).load(model_key)
    priced = price_most_ordered(
        *warehouse.read_shop(), model, limit, as_of_timestamp(as_of)
    )
    return _publish_prices(warehouse, priced.select("product_id", *PRICES), report)


def reprice_catalogue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: datetime | None = None,
    report: Report = log_outcome,
) -> DataFrame:
    """Reprice every product with its own model or the default model, within its active promotion's limits.

    Run this full repricing after registering new models. Every product is returned; one that cannot be
    priced has a null ``target_price`` and keeps its ``current_price``.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    priced = price_catalogue(
        *warehouse.read_shop(), ModelStore(warehouse).versions(), as_of_timestamp(as_of)
    )
    new_price = F.coalesce("target_price", "current_price").alias("current_price")
    return _publish_prices(
        warehouse,
        priced.select("product_id", "model_key", "promotion_id", *PRICES, new_price),
        report,
    )


def reprice_listed_products(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    product_ids: DataFrame | None = None,
    model_key: str = DEFAULT_MODEL_KEY,
    descending: bool = False,
    report: Report = log_outcome,
) -> DataFrame:
    """Reprice any number of products by ID, within their latest promotion's limits, and return a status per ID.

    `product_ids` defaults to every product with a price update. ``status`` is ``unknown`` if the ID is not in the
    product table, ``skipped`` if a valid latest order, any of the six features or the model is missing, and otherwise
    ``repriced``. ``current_price`` is read back after the write. Set `descending` to sort by ID in descending order.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    requested = warehouse.read("price_updates") if product_ids is None else product_ids
    ids = materialize(requested.select("product_id").distinct())
    model = ModelStore(warehouse).load(model_key)
    priced = price_listed_products(
        *warehouse.read_shop(), model, KeyList.counted(ids, "product_id")
    )
    prices = _publish_prices(
        warehouse, priced.select("product_id", "target_price"), report
    )

    known_products = warehouse.read("products").withColumn("known", F.lit(True))
    status = (
        F.when(F.isnull("known"), "unknown")
        .when(F.isnull("target_price"), "skipped")
        .otherwise("repriced")
    )
    outcomes = ids.join(known_products, "product_id", "left").join(
        prices, "product_id", "left"
    )
    return sort_descending_if(
        descending,
        outcomes.select("product_id", status.alias("status"), "current_price"),
    )


def _publish_prices(
    warehouse: Warehouse, prices: DataFrame, report: Report
) -> DataFrame:
    """Publish the prices and return exactly the rows that were published."""
    prices = materialize(prices)
    report(publish_prices(warehouse, prices))
    return prices
