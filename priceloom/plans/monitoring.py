"""Jobs that monitor the input data for repricing."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from priceloom.defaults import DEFAULT_MODEL_KEY, MAX_RATING
from priceloom.functions.numbers import readable_number
from priceloom.functions.times import truncate_to_month
from priceloom.operators.sketches import (
    daily_distinct_counts,
    find_heavy_hitters,
    quantiles,
)
from priceloom.operators.statistics import column_stats
from priceloom.runtime.inline import from_columns
from priceloom.schemas import FEATURES
from priceloom.shop.features import build_all_order_features
from priceloom.shop.orders import has_time_left, filter_timed_orders
from priceloom.sources.model_store import ModelStore
from priceloom.sources.warehouse import Warehouse

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)


def audit_pricing_inputs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the product, order and promotion rows that fail the data quality checks for repricing.

    Raises `SchemaMismatch` if one of the tables lacks a declared column or type.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    products, orders, promotions = map(
        warehouse.read_checked, ("products", "product_orders", "promotions")
    )

    def is_null_or_out_of_range(value: Column, upper_bound: float) -> Column:
        return ~value.between(0, upper_bound).eqNullSafe(True)

    product_checks = {
        "null_price": F.col("initial_price").isNull() | F.col("cost_price").isNull(),
        "cost_above_price": F.col("cost_price") > F.col("initial_price"),
    }
    order_checks = {
        "null_time": F.col("order_time").isNull(),
        "null_time_left": F.col("effect_time_left").isNull(),
        "bad_inventory": is_null_or_out_of_range(F.col("inventory_rate"), 1),
        "bad_rating": is_null_or_out_of_range(
            readable_number(F.col("product_score")), MAX_RATING
        )
        | is_null_or_out_of_range(readable_number(F.col("vendor_score")), MAX_RATING),
    }
    promotion_checks = {
        "crossed_bounds": F.col("lowest_price") > F.col("highest_price"),
        "bad_period": ~(F.col("effect_time") < F.col("expire_time")).eqNullSafe(True),
    }
    return (
        _unpivot_check_counts(
            "products", products.agg(*_build_failure_counts(product_checks))
        )
        .unionByName(
            _unpivot_check_counts(
                "product_orders", _count_duplicates(orders, "order_id")
            )
        )
        .unionByName(
            _unpivot_check_counts(
                "product_orders",
                _count_failures_with_product_check(orders, order_checks, products),
            )
        )
        .unionByName(
            _unpivot_check_counts(
                "promotions",
                _count_failures_with_product_check(
                    promotions, promotion_checks, products
                ),
            )
        )
    )


def feature_drift(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_key: str = DEFAULT_MODEL_KEY,
) -> DataFrame:
    """Compute each feature's monthly mean and standard deviation over active orders, in the model's standardized units.

    Orders that match the training distribution have mean 0 and standard deviation 1.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    model = ModelStore(warehouse).load(model_key)
    names, means, scales = (
        (FEATURES, model.feature_means, model.feature_scales) if model else ((), (), ())
    )
    training_stats = from_columns(
        spark,
        {"column_name": names, "mean": means, "scale": scales},
        "column_name string, mean double, scale double",
    )
    active_orders = filter_timed_orders(warehouse.read("product_orders")).filter(
        has_time_left()
    )
    features = build_all_order_features(
        warehouse.read("products"), active_orders, drop_copies=True
    )
    return (
        column_stats(
            features.withColumn("month_start", truncate_to_month("order_time")),
            FEATURES,
            ["month_start"],
        )
        .filter(F.col("value_count") > 0)
        .join(F.broadcast(training_stats), "column_name")
        .select(
            "month_start",
            F.col("column_name").alias("feature_name"),
            "value_count",
            ((F.col("mean_value") - F.col("mean")) / F.col("scale")).alias("mean_z"),
            (F.col("deviation") / F.col("scale")).alias("deviation_z"),
        )
    )


def approx_traded_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct products traded per day and per trailing week, to size repricing runs.

    The estimates have a standard error below 1%; ``order_rows`` is exact.
    """
    orders = filter_timed_orders(Warehouse(spark, data_dir).read("product_orders"))
    counts = daily_distinct_counts(
        orders, F.to_date("order_time"), "product_id", trailing_days=7
    )
    return counts.toDF("order_date", "order_rows", "day_products", "week_products")


def approx_feature_quantiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate quantiles of the six features over all orders, to show the ranges a model must cover.

    Each estimate is an observed value, with a typical rank error below 0.03% of the value count.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    features = build_all_order_features(
        warehouse.read("products"), warehouse.read("product_orders"), drop_copies=False
    )
    return quantiles(features, FEATURES, PERCENTILES).withColumnRenamed(
        "column_name", "feature_name"
    )


def approx_best_sellers(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.001
) -> DataFrame:
    """Find products with at least `min_share` of all orders. Any false positives have at least half that share.

    These are the hot keys in every job keyed by product. Finding them does not shuffle the orders.
    """
    orders = filter_timed_orders(Warehouse(spark, data_dir).read("product_orders"))
    return find_heavy_hitters(orders, "product_id", min_share).toDF(
        "product_id", "estimated_orders", "total_orders"
    )


def _build_failure_counts(checks: dict[str, Column]) -> list[Column]:
    return [
        F.count("*").alias("total_rows"),
        *(F.count_if(condition).alias(name) for name, condition in checks.items()),
    ]


def _count_duplicates(df: DataFrame, id_column: str) -> DataFrame:
    """Count the duplicate rows beyond the first per id. Ids are shuffled as bitmaps of 64 consecutive ids each."""
    bit_mask = F.expr(f"shiftleft(1L, int({id_column} & 63))")
    bitmaps = df.groupBy(F.shiftright(id_column, 6)).agg(
        F.count("*").alias("rows"), F.bit_or(bit_mask).alias("ids")
    )
    return bitmaps.agg(
        F.sum("rows").alias("total_rows"),
        F.sum(F.col("rows") - F.bit_count("ids")).alias("repeated_row"),
    )


def _count_failures_with_product_check(
    df: DataFrame, checks: dict[str, Column], products: DataFrame
) -> DataFrame:
    """Count failures per check, plus ``unknown_product``. Pre-aggregating by product avoids a skewed join."""
    counts_by_product = df.groupBy("product_id").agg(*_build_failure_counts(checks))
    known_products = products.select("product_id", F.lit(True).alias("listed"))
    return counts_by_product.join(known_products, "product_id", "left").agg(
        *(F.sum(name).alias(name) for name in ("total_rows", *checks)),
        F.sum(F.when(F.col("listed").isNull(), F.col("total_rows"))).alias(
            "unknown_product"
        ),
    )


def _unpivot_check_counts(table: str, counts: DataFrame) -> DataFrame:
    """Unpivot a single row of counts into one row per check."""
    return counts.unpivot("total_rows", None, "check_name", "failing_rows").select(
        F.lit(table).alias("table_name"),
        "check_name",
        F.zeroifnull("failing_rows").alias("failing_rows"),
        F.zeroifnull("total_rows").alias("total_rows"),
    )
