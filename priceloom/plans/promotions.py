"""Jobs that maintain and analyse promotions."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from priceloom.functions.times import microsecond_interval, as_of_timestamp
from priceloom.shop.orders import count_orders_around_events
from priceloom.shop.promotion_timeline import build_effective_periods
from priceloom.shop.promotions import (
    elapsed_fraction,
    is_active,
    is_unexpired,
    upsert_changes,
    find_overlapping_promotions,
    parse_feed,
    get_promoted_products,
    remaining_fraction,
)
from priceloom.sources.published import ScreenedTable, with_validation_status
from priceloom.sources.warehouse import Warehouse


def parse_promotion_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the feed's timestamp strings and flag invalid rows.

    Publishes ``parsed_promotion_feed``, where invalid rows are quarantined with their raw timestamp strings.
    """
    feed = _validate_feed(Warehouse(spark, data_dir, output_dir))
    return feed.read().select(
        "feed_id", "promotion_id", "effect_time", "expire_time", "status"
    )


def merge_promotion_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed into ``promotions`` and mark each promotion as ``inserted``, ``updated`` or ``kept``.

    The merged table is published atomically. Later jobs using the same output directory read feed-sourced
    promotions from it, and all other promotions from the current contents of the data directory.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    promotions = warehouse.with_feed_changes(
        Warehouse(spark, data_dir).read_checked("promotions")
    )
    merged = upsert_changes(promotions, _validate_feed(warehouse).accepted())
    table = warehouse.output_table("promotions")
    table.replace(
        merged.withColumn(
            "from_feed", F.col("from_feed") | (F.col("outcome") != "kept")
        )
    )
    return table.read().drop("from_feed")


def promoted_products_by_seller(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: datetime | None = None,
    seller: int | None = None,
) -> DataFrame:
    """Return the products with an active promotion, for one seller or all sellers.

    These are the products that `reprice_seller_promotions` would select, each with its count of active
    promotions.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    seller_filter = (
        F.col("user_id").isNotNull() if seller is None else F.col("user_id") == seller
    )
    promoted = get_promoted_products(
        warehouse.read("products").filter(seller_filter),
        warehouse.read("promotions"),
        as_of_timestamp(as_of),
    )
    return promoted.select("user_id", "product_id", "active_promotions")


def promotion_progress(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: datetime | None = None,
) -> DataFrame:
    """Return unexpired promotions with the elapsed and remaining fractions of their duration.

    Both fractions are null for a promotion that has not started or has zero duration.
    """
    now = as_of_timestamp(as_of)
    return (
        Warehouse(spark, data_dir, output_dir)
        .read("promotions")
        .filter(is_unexpired(now))
        .select(
            "promotion_id",
            "product_id",
            F.coalesce(is_active(now), F.lit(False)).alias("is_active"),
            F.when(is_active(now), elapsed_fraction(now)).alias("elapsed_fraction"),
            F.when(is_active(now), remaining_fraction(now)).alias("remaining_fraction"),
        )
    )


def price_bound_violations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: datetime | None = None,
) -> DataFrame:
    """Find active promotions whose limits are violated by the product's current price.

    Prices set manually or before a promotion started can fall outside its limits. Limits are inclusive.
    If the floor exceeds the cap, the cap is checked first.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    above_cap = F.col("current_price") > F.col("highest_price")
    below_floor = F.col("current_price") < F.col("lowest_price")
    return (
        warehouse.read("promotions")
        .filter(is_active(as_of_timestamp(as_of)))
        .join(warehouse.read("products"), "product_id")
        .filter(above_cap | below_floor)
        .select(
            "promotion_id",
            "product_id",
            "user_id",
            "current_price",
            F.when(above_cap, "above_cap").otherwise("below_floor").alias("violation"),
            F.when(above_cap, F.col("highest_price"))
            .otherwise(F.col("lowest_price"))
            .alias("limit_price"),
        )
    )


def promotion_overlaps(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find pairs of overlapping promotions for the same product, flagging those where no price satisfies both.

    Only one promotion in a pair takes precedence, so the other's limits may be silently violated. Periods that
    share only an endpoint also overlap. The returned limits are the higher floor and the lower cap.
    """
    return find_overlapping_promotions(
        Warehouse(spark, data_dir, output_dir).read("promotions")
    )


def promotion_bounds_timeline(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten each product's promotions into non-overlapping periods with their effective price limits.

    Downstream systems can look up limits without implementing the precedence rule: the active promotion with the
    latest start applies, and an interrupted one resumes afterwards. Both endpoints are inclusive, to the microsecond.
    """
    return build_effective_periods(
        Warehouse(spark, data_dir, output_dir).read("promotions")
    )


def promotion_order_lift(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: datetime | None = None,
) -> DataFrame:
    """Compare each completed promotion's order count with that of the preceding period of equal length.

    A ``lift`` above 1 means that the product sold faster during the promotion; it is null if the preceding period
    had no orders. Duplicate orders count once, but an order counts towards every promotion that covers it.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    start = F.col("effect_time")
    end = F.col("expire_time")
    is_completed = (
        F.col("product_id").isNotNull() & (start < end) & (end < as_of_timestamp(as_of))
    )
    orders = warehouse.read("product_orders")
    promotions = warehouse.read("promotions").filter(is_completed)
    return (
        count_orders_around_events(
            orders,
            promotions,
            "promotion_id",
            start - (end - start),
            start,
            end + microsecond_interval(),
        )
        .withColumnRenamed("orders_after", "orders_during")
        .withColumn("lift", F.try_divide("orders_during", "orders_before"))
    )


def _validate_feed(warehouse: Warehouse) -> ScreenedTable:
    table = ScreenedTable(
        warehouse.spark, warehouse.output_path("parsed_promotion_feed")
    )
    parsed = parse_feed(warehouse.read("promotion_feed"))
    table.replace(
        with_validation_status(
            parsed, F.col("status") == "ok", ["effect_text", "expire_text"]
        )
    )
    return table
