"""Jobs that build pricing features."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from priceloom.defaults import SELECTION_LIMIT
from priceloom.functions.times import as_of_timestamp
from priceloom.operators.ranking import sort_descending_if
from priceloom.shop.features import build_average_features, build_latest_order_features
from priceloom.shop.orders import get_recently_traded
from priceloom.sources.warehouse import Warehouse


def features_from_latest_order(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    product_ids: DataFrame | None = None,
    descending: bool = False,
) -> DataFrame:
    """Build pricing features from each product's latest order, with one row per promotion regardless of date.

    `product_ids` filters to the listed products, and `descending` sorts by product in descending order.
    """
    shop_tables = Warehouse(spark, data_dir, output_dir).read_shop()
    return sort_descending_if(
        descending, build_latest_order_features(*shop_tables, product_ids)
    )


def features_of_recent_products(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    limit: int = SELECTION_LIMIT,
) -> DataFrame:
    """Build pricing features for the products selected by `reprice_recent_products`, to inspect that job's input."""
    recent_products = get_recently_traded(
        Warehouse(spark, data_dir).read("product_orders"), limit
    )
    return features_from_latest_order(
        spark, data_dir, output_dir, product_ids=recent_products
    )


def features_from_averages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: datetime | None = None,
    product_ids: DataFrame | None = None,
    descending: bool = False,
) -> DataFrame:
    """Build pricing features for promoted products from their order averages and promotion progress.

    `product_ids` filters to the listed products, and `descending` sorts by product in descending order.
    """
    shop_tables = Warehouse(spark, data_dir, output_dir).read_shop()
    return sort_descending_if(
        descending,
        build_average_features(*shop_tables, as_of_timestamp(as_of), product_ids),
    )
