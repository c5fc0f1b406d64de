"""Repricing previews and backtests. None of these jobs modifies prices."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from priceloom.defaults import DEFAULT_MODEL_KEY, SELECTION_LIMIT
from priceloom.functions.numbers import all_finite
from priceloom.functions.prices import clamp_to_global_limits
from priceloom.functions.times import as_of_timestamp
from priceloom.learning.explanation import explain_by_row
from priceloom.learning.scoring import PREDICTION_COL, predict_by_row
from priceloom.learning.versions import (
    get_current_models,
    join_by_product_key,
    get_last_two_models,
    with_model_as_of,
)
from priceloom.operators.joins import broadcast_if_small
from priceloom.operators.ranking import max_row_per_key
from priceloom.runtime.scratch import materialize
from priceloom.schemas import FEATURES
from priceloom.session import get_shuffle_partition_count
from priceloom.shop.backtest import select_nightly_orders, with_limits_as_of_run_date
from priceloom.shop.features import (
    join_features,
    build_latest_order_features,
    with_order_features,
    with_product_features,
)
from priceloom.shop.orders import (
    ORDER_STATE,
    RECENCY_COLUMNS,
    has_time_left,
    latest_order_per_product,
    select_most_recent,
    filter_timed_orders,
)
from priceloom.shop.pricing import (
    PRICES,
    catalogue_frame,
    price_catalogue,
    price_frame,
    with_target_price,
)
from priceloom.shop.promotion_timeline import with_effective_promotion
from priceloom.shop.promotions import LIMIT_COLUMNS
from priceloom.sources.model_store import ModelStore
from priceloom.sources.warehouse import Warehouse

# A task holds six features and 64 Shapley coalition values for each product it explains, about 600 bytes per product.
_EXPLANATIONS_PER_TASK = 100_000


def reprice_impact_by_seller(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: datetime | None = None,
) -> DataFrame:
    """Count, per seller, the prices that a catalogue repricing would raise, lower, clamp or set below cost.

    Run it before `reprice_catalogue` to see who would be affected. Products without a seller are excluded.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    priced = price_catalogue(
        *warehouse.read_shop(), ModelStore(warehouse).versions(), as_of_timestamp(as_of)
    )
    predicted = F.col(PREDICTION_COL)
    target = F.col("target_price")
    clamp_type = F.when(predicted > F.col("highest_price"), "cap").when(
        predicted < F.col("lowest_price"), "floor"
    )
    return (
        priced.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count("*").alias("product_count"),
            F.count(target).alias("priced"),
            F.count_if(target > F.col("current_price")).alias("raised"),
            F.count_if(target < F.col("current_price")).alias("lowered"),
            F.count_if(clamp_type == "cap").alias("capped"),
            F.count_if(clamp_type == "floor").alias("floored"),
            F.count_if(target < F.col("product_cost")).alias("below_cost"),
            F.avg(target).alias("mean_target_price"),
        )
    )


def reprice_skip_reasons(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    limit: int = SELECTION_LIMIT,
) -> DataFrame:
    """Return the first reason each product is skipped when repricing recently traded products, or ``repriced``.

    Use it to explain to a seller why a price did not change. Reasons are checked in this order:
    ``no_orders``, ``no_timed_order``, ``no_time_left``, ``not_recent`` and ``missing_feature``.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    orders = (
        warehouse.read("product_orders")
        .dropna(subset="product_id")
        .select("product_id", *RECENCY_COLUMNS, *ORDER_STATE)
    )
    # Keep orders with a null timestamp to distinguish no_timed_order from no_orders.
    latest_orders = materialize(
        max_row_per_key(orders, ["product_id"], RECENCY_COLUMNS)
    )
    candidates = select_most_recent(filter_timed_orders(latest_orders), limit).select(
        "product_id", F.lit(True).alias("chosen")
    )
    has_order_time = F.col("order_time").isNotNull()
    reason = (
        F.when(F.col("order_id").isNull(), "no_orders")
        .when(~has_order_time, "no_timed_order")
        .when(
            F.col("active_time_left").isNull() | (F.col("active_time_left") < 0),
            "no_time_left",
        )
        .when(F.col("chosen").isNull(), "not_recent")
        .when(all_finite(FEATURES), "repriced")
        .otherwise("missing_feature")
    )
    return (
        join_features(warehouse.read("products"), latest_orders, "left")
        .join(broadcast_if_small(candidates, limit), "product_id", "left")
        .select(
            "product_id",
            F.when(has_order_time, F.col("order_id")).alias("order_id"),
            reason.alias("reason"),
        )
    )


def price_under_each_promotion(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_key: str = DEFAULT_MODEL_KEY,
    product_ids: DataFrame | None = None,
) -> DataFrame:
    """Compute each product's target price under each of its promotions, regardless of promotion dates.

    Predictions use the features of the latest orders. `product_ids` restricts the result to those products.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    features = build_latest_order_features(*warehouse.read_shop(), product_ids)
    priced = price_frame(features, ModelStore(warehouse).load(model_key))
    return priced.select(
        "product_id", "order_id", "promotion_id", *LIMIT_COLUMNS, *PRICES
    )


def price_response_curves(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: datetime | None = None,
    step_percent: int = 10,
) -> DataFrame:
    """Compute the price at each stock level for every product that can be priced.

    The other features are fixed at their latest order values, so the curve shows how the product's model
    and active promotion would change the price as stock runs out.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    stock_levels = F.explode(F.sequence(F.lit(0), F.lit(100), F.lit(step_percent)))
    features = (
        catalogue_frame(
            *warehouse.read_shop(),
            ModelStore(warehouse).versions(),
            as_of_timestamp(as_of),
        )
        .filter(F.col("order_id").isNotNull())
        .withColumn("stock_percent", stock_levels)
        .withColumn("inventory_rate", F.col("stock_percent") / 100)
    )
    priced = with_target_price(
        predict_by_row(features).filter(F.col(PREDICTION_COL).isNotNull())
    )
    return priced.select("product_id", "stock_percent", *PRICES)


def compare_model_versions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare each product's predicted price under the previous and latest versions of its model.

    To isolate the effect of retraining, only the global limits apply and prices are not rounded. Products
    that cannot be priced, or whose model has a single version, are excluded.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    active_orders = latest_order_per_product(warehouse.read("product_orders")).filter(
        has_time_left()
    )
    features = join_features(warehouse.read("products"), active_orders).filter(
        all_finite(FEATURES)
    )
    versions = get_last_two_models(ModelStore(warehouse).versions())
    comparison = join_by_product_key(features, versions).filter(
        F.col("previous").isNotNull()
    )
    for version_label in ("previous", "newest"):
        comparison = predict_by_row(comparison, f"{version_label}.model").withColumns(
            {
                f"{version_label}_version": F.col(f"{version_label}.model_version"),
                f"{version_label}_price": clamp_to_global_limits(F.col(PREDICTION_COL)),
            }
        )
    return comparison.select(
        "product_id",
        "model_key",
        "previous_version",
        "newest_version",
        "previous_price",
        "newest_price",
    )


def backtest_daily_repricing(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_key: str = DEFAULT_MODEL_KEY,
    limit: int = SELECTION_LIMIT,
) -> DataFrame:
    """Replay the nightly repricing of recently traded products for every past day, using the current model.

    Each run uses only the orders and promotions dated on or before its run date.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    model = ModelStore(warehouse).load(model_key)
    products, orders, promotions = warehouse.read_shop()
    features = join_features(
        products,
        with_limits_as_of_run_date(select_nightly_orders(orders, limit), promotions),
    )
    return price_frame(features, model).select(
        "run_date", "product_id", "order_time", *PRICES
    )


def score_order_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_key: str = DEFAULT_MODEL_KEY,
) -> DataFrame:
    """Price every historical order with the model version and promotion in effect at its order time.

    Use it to audit what the platform would have charged at the time. Each order of a listed product that had
    offer time left appears once. A model's version number is the time it takes effect, in epoch seconds.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    products, orders, promotions = warehouse.read_shop()
    order_features = with_order_features(
        filter_timed_orders(orders).filter(has_time_left()).drop("logged_at")
    )
    features = with_effective_promotion(
        order_features,
        promotions,
        *RECENCY_COLUMNS,
        products=with_product_features(products),
    )
    versions = ModelStore(warehouse).versions().filter(F.col("model_key") == model_key)
    priced = with_target_price(
        predict_by_row(with_model_as_of(features, versions, *RECENCY_COLUMNS))
    )
    return priced.select(
        "order_id", "product_id", "model_version", "promotion_id", *PRICES
    )


def explain_predicted_prices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Break down each product's predicted price into per-feature contributions for its seller.

    Covers products whose latest order has offer time left and that have all six features and a product-specific
    or default model. Contributions are exact Shapley values. Adding them to ``base_price``, the prediction at the
    feature means, gives the model's output before clamping or rounding.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    active_orders = latest_order_per_product(warehouse.read("product_orders")).filter(
        has_time_left()
    )
    products = warehouse.read_input("products")
    # Set the partition count explicitly: AQE would base it on the small row size before the feature subsets are scored.
    num_partitions = max(
        get_shuffle_partition_count(spark),
        products.count() // _EXPLANATIONS_PER_TASK + 1,
    )
    products, active_orders = (
        df.repartition(num_partitions, "product_id") for df in (products, active_orders)
    )
    # Partitions are now small enough to be the build side of both shuffle hash joins, so products and models need no sort.
    features = (
        join_features(products.hint("shuffle_hash"), active_orders)
        .filter(all_finite(FEATURES))
        .hint("shuffle_hash")
    )
    features_with_model = join_by_product_key(
        features, get_current_models(ModelStore(warehouse).versions())
    ).filter(F.col("model").isNotNull())
    explanations = explain_by_row(features_with_model, ["product_id", "model_key"])
    return explanations.select(
        "product_id",
        "feature_name",
        "model_key",
        "feature_value",
        "base_price",
        PREDICTION_COL,
        "contribution",
    )
