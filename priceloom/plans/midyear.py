"""Time-dependent jobs with the as-of time pinned to the end of the first half of 2025.

Pinning the time makes results reproducible, as required for audits of that period.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from priceloom.plans import features, previews, prices, promotions, repricing

MIDYEAR = datetime(2025, 7, 1)
LAST_MONTH = datetime(2025, 6, 1)


def reprice_seller_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprice the default seller's products that were on promotion at midyear."""
    return repricing.reprice_seller_promotions(spark, data_dir, as_of=MIDYEAR)


def reprice_from_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprice the most ordered products using their promotion progress at midyear."""
    return repricing.reprice_from_averages(spark, data_dir, as_of=MIDYEAR)


def reprice_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprice the catalogue within the limits of the promotions active at midyear."""
    return repricing.reprice_catalogue(spark, data_dir, as_of=MIDYEAR)


def reprice_impact_by_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the per-seller impact of repricing the catalogue at midyear."""
    return previews.reprice_impact_by_seller(spark, data_dir, as_of=MIDYEAR)


def price_response_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute prices by inventory level, within the limits of the promotions active at midyear."""
    return previews.price_response_curves(spark, data_dir, as_of=MIDYEAR)


def features_from_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build pricing features for products whose promotions had not expired by midyear."""
    return features.features_from_averages(spark, data_dir, as_of=MIDYEAR)


def promoted_products_by_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each seller's products that were on promotion at midyear."""
    return promotions.promoted_products_by_seller(spark, data_dir, as_of=MIDYEAR)


def promotion_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the progress of each unexpired promotion at midyear."""
    return promotions.promotion_progress(spark, data_dir, as_of=MIDYEAR)


def price_bound_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find promotions active at midyear whose limits are violated by the catalogue price."""
    return promotions.price_bound_violations(spark, data_dir, as_of=MIDYEAR)


def promotion_order_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the order lift of each promotion that had ended by midyear."""
    return promotions.promotion_order_lift(spark, data_dir, as_of=MIDYEAR)


def price_change_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute demand elasticity for price changes that were at least a week old at midyear."""
    return prices.price_change_elasticity(spark, data_dir, as_of=MIDYEAR)


def rollback_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back the price updates sent since the start of the month before midyear."""
    return prices.rollback_prices(spark, data_dir, to=LAST_MONTH)
