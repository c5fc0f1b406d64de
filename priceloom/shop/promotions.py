"""Promotions: price limits for a product over a period."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from priceloom.functions.times import parse_feed_time, fraction_of_period
from priceloom.operators.intervals import interval_join
from priceloom.operators.ranking import max_row_per_key

LIMIT_COLUMNS = ("lowest_price", "highest_price")
PERIOD_COLUMNS = ("effect_time", "expire_time", "promotion_id")

# When several promotions apply, the one that sorts highest by these columns takes precedence.
PRECEDENCE_COLUMNS = ("effect_time", "promotion_id")


def is_active(now: Column) -> Column:
    """Check whether `now` is within the promotion period, inclusive. A promotion with a null bound is never active."""
    return now.between(F.col("effect_time"), F.col("expire_time"))


def is_unexpired(now: Column) -> Column:
    """Check whether a promotion is active or upcoming."""
    return F.col("expire_time") >= now


def elapsed_fraction(now: Column) -> Column:
    """Return the elapsed fraction of the promotion period, or null if the period has no duration."""
    return fraction_of_period(
        F.col("effect_time"), now, F.col("effect_time"), F.col("expire_time")
    )


def remaining_fraction(now: Column) -> Column:
    """Return the remaining fraction of the promotion period, or null if the period has no duration."""
    return fraction_of_period(
        now, F.col("expire_time"), F.col("effect_time"), F.col("expire_time")
    )


def get_effective_promotions(
    promotions: DataFrame, now: Column | None = None
) -> DataFrame:
    """Return each product's latest-starting promotion, considering only those active at `now` if it is given."""
    candidates = promotions.filter(F.col("product_id").isNotNull())
    if now is not None:
        candidates = candidates.filter(is_active(now))
    return max_row_per_key(candidates, ["product_id"], PRECEDENCE_COLUMNS)


def with_limits(
    products: DataFrame, promotions: DataFrame, now: Column | None = None
) -> DataFrame:
    """Add the ID and price limits of each product's effective promotion, or nulls if it has none."""
    effective_promotions = get_effective_promotions(promotions, now).select(
        "product_id", "promotion_id", *LIMIT_COLUMNS
    )
    return products.join(effective_promotions, "product_id", "left")


def get_promoted_products(
    products: DataFrame, promotions: DataFrame, now: Column
) -> DataFrame:
    """Return one row per product on promotion, with its ``active_promotions`` count."""
    counts = (
        promotions.filter(is_active(now))
        .groupBy("product_id")
        .agg(F.count("*").alias("active_promotions"))
    )
    return products.join(counts, "product_id")


def join_orders_to_promotions(orders: DataFrame, promotions: DataFrame) -> DataFrame:
    """Join each order to every promotion for its product that was active at order time."""
    pairs = interval_join(
        orders, ("order_time", "order_id"), promotions, PERIOD_COLUMNS, "product_id"
    )
    return pairs.select(
        "order_id", "promotion_id", "product_id", "order_time", *LIMIT_COLUMNS
    )


def find_overlapping_promotions(promotions: DataFrame) -> DataFrame:
    """Find overlapping promotion pairs per product, with the intersection of their periods and price limits.

    Two periods overlap if and only if the later one starts within the other, so only those pairs are generated.
    """
    later_promotions = promotions.filter(
        F.col("effect_time") <= F.col("expire_time")
    ).select(
        "product_id",
        *(
            F.col(name).alias(f"later_{name}")
            for name in (*PERIOD_COLUMNS, *LIMIT_COLUMNS)
        ),
    )
    pairs = interval_join(
        later_promotions,
        ("later_effect_time", "later_promotion_id"),
        promotions,
        PERIOD_COLUMNS,
        "product_id",
    )
    lower_bound = F.greatest("lowest_price", "later_lowest_price")
    upper_bound = F.least("highest_price", "later_highest_price")
    return pairs.filter(
        F.struct(*PRECEDENCE_COLUMNS)
        < F.struct("later_effect_time", "later_promotion_id")
    ).select(
        F.least("promotion_id", "later_promotion_id").alias("first_id"),
        F.greatest("promotion_id", "later_promotion_id").alias("second_id"),
        "product_id",
        F.col("later_effect_time").alias("overlap_from"),
        F.least("expire_time", "later_expire_time").alias("overlap_to"),
        lower_bound.alias("lowest_price"),
        upper_bound.alias("highest_price"),
        F.coalesce(lower_bound > upper_bound, F.lit(False)).alias("conflicting"),
    )


def parse_feed(feed: DataFrame) -> DataFrame:
    """Deduplicate the feed, parse its timestamps, and add a ``status`` of ``ok``, ``no_id`` or ``bad_time``."""
    status = (
        F.when(F.col("promotion_id").isNull(), "no_id")
        .when(F.col("effect_time").isNull() | F.col("expire_time").isNull(), "bad_time")
        .otherwise("ok")
    )
    timestamps = {
        "effect_time": parse_feed_time(F.col("effect_text")),
        "expire_time": parse_feed_time(F.col("expire_text")),
    }
    return feed.distinct().withColumns(timestamps).withColumn("status", status)


def upsert_changes(promotions: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert each promotion's latest change, including null values, and label every row with its ``outcome``."""
    value_cols = ["product_id", *LIMIT_COLUMNS, "effect_time", "expire_time"]
    latest_changes = changes.groupBy("promotion_id").agg(
        F.max_by(F.struct(*value_cols), "feed_id").alias("change")
    )
    change = F.col("change")
    merged_cols = {
        name: F.when(change.isNull(), F.col(name)).otherwise(change[name])
        for name in value_cols
    }
    outcome = (
        F.when(change.isNull(), "kept")
        .when(F.col("stored"), "updated")
        .otherwise("inserted")
    )
    return (
        promotions.withColumn("stored", F.lit(True))
        .join(latest_changes, "promotion_id", "full")
        .withColumns(merged_cols)
        .select(*promotions.columns, outcome.alias("outcome"))
    )
