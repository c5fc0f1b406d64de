"""Order filtering and aggregation."""

from collections.abc import Callable, Iterator
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from priceloom.functions.numbers import readable_number
from priceloom.operators.joins import balanced_join
from priceloom.operators.ranking import max_row_per_key, top_rows
from priceloom.operators.temporal import count_events_before
from priceloom.operators.ties import max_rows_with_ties
from priceloom.runtime.scratch import materialize

# Sort columns that determine a product's latest order.
RECENCY_COLUMNS = ("order_time", "order_id")

# Product attributes captured at order time.
RATINGS = ("product_score", "vendor_score")
ORDER_STATE = ("inventory_rate", *RATINGS, "effect_time_left")

# The lookback for recently traded products grows by this factor and falls back to the full history past this many days.
_LOOKBACK_GROWTH_FACTOR = 16
_LOOKBACK_DAYS = 31


def has_time_left() -> Column:
    """Check that the order's offer had not expired. Zero time left passes; null does not."""
    return F.col("effect_time_left") >= 0


def has_unreadable_rating() -> Column:
    """Check whether either rating is non-null but cannot be parsed as a number."""
    product_invalid, vendor_invalid = (
        F.col(name).isNotNull() & readable_number(F.col(name)).isNull()
        for name in RATINGS
    )
    return product_invalid | vendor_invalid


def validate_orders(orders: DataFrame) -> DataFrame:
    """Parse ratings as numbers, keep the raw strings in ``<rating>_text``, and add a ``status``.

    The status is the first match among ``no_product``, ``no_time``, ``bad_rating`` and ``ok``.
    """
    raw_ratings = {f"{name}_text": F.col(name) for name in RATINGS}
    parsed_ratings = {name: readable_number(F.col(name)) for name in RATINGS}
    status = (
        F.when(F.col("product_id").isNull(), "no_product")
        .when(F.col("order_time").isNull(), "no_time")
        .when(has_unreadable_rating(), "bad_rating")
        .otherwise("ok")
    )
    return orders.withColumns({**raw_ratings, **parsed_ratings, "status": status})


def filter_timed_orders(orders: DataFrame) -> DataFrame:
    """Keep orders with a non-null product ID and order time."""
    return orders.filter(
        F.col("product_id").isNotNull() & F.col("order_time").isNotNull()
    )


def latest_order_per_product(orders: DataFrame) -> DataFrame:
    """Return the single latest order for each product. Supports streaming DataFrames."""
    return max_row_per_key(
        filter_timed_orders(orders).select(
            "product_id", *RECENCY_COLUMNS, *ORDER_STATE
        ),
        ["product_id"],
        RECENCY_COLUMNS,
    )


def latest_orders_with_ties(orders: DataFrame) -> DataFrame:
    """Return all rows at each product's latest order time, including duplicates."""
    return max_rows_with_ties(filter_timed_orders(orders), "product_id", "order_time")


def select_most_recent(latest_orders: DataFrame, limit: int) -> DataFrame:
    """Return the `limit` most recent `latest_orders` with an unexpired offer, without falling back to older orders."""
    return top_rows(
        latest_orders.filter(has_time_left()),
        [F.desc("order_time"), "product_id", "order_id"],
        limit,
    )


def get_recently_traded(
    orders: DataFrame,
    limit: int,
    get_latest: Callable[[DataFrame], DataFrame] = latest_order_per_product,
) -> DataFrame:
    """Materialize `select_most_recent` over the output of `get_latest`, avoiding a full-history shuffle if possible.

    If the most recent days yield `limit` rows, older orders cannot change the result. The lookback
    window therefore starts small and expands only while there are fewer than `limit` rows.
    """
    for start_date in _iter_lookback_dates(orders, limit):
        recent_orders = materialize(
            select_most_recent(
                get_latest(orders.filter(F.col("order_time") >= start_date)), limit
            )
        )
        if recent_orders.count() == limit:
            return recent_orders
    return materialize(select_most_recent(get_latest(orders), limit))


def summarize_orders(orders: DataFrame) -> DataFrame:
    """Compute each product's timestamped order count, last order time, and mean inventory rate and raw ratings.

    Rows are not deduplicated. Supports streaming DataFrames.
    """
    return (
        orders.filter(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.count("order_time").alias("order_count"),
            F.max("order_time").alias("last_order_time"),
            F.avg("inventory_rate").alias("inventory_rate"),
            F.avg(readable_number(F.col("product_score"))).alias("product_score"),
            F.avg(readable_number(F.col("vendor_score"))).alias("shop_score"),
        )
    )


def get_most_ordered(
    orders: DataFrame, limit: int, ascending: bool = False
) -> DataFrame:
    """Return the products with the most timestamped orders (fewest if `ascending`), breaking ties by lowest ID."""
    counts = summarize_orders(orders).select(
        "product_id", "order_count", "last_order_time"
    )
    by_count = F.asc("order_count") if ascending else F.desc("order_count")
    return top_rows(counts, [by_count, "product_id"], limit)


def count_daily_purchases(
    orders: DataFrame, products: DataFrame, drop_copies: bool = True
) -> DataFrame:
    """Count all orders and late-arriving orders (logged on a later date) per seller and order date."""
    order_date = F.to_date("order_time")
    sellers = products.filter(F.col("user_id").isNotNull()).select(
        "product_id", "user_id"
    )
    return (
        balanced_join(
            filter_timed_orders(orders),
            sellers,
            "product_id",
            "order_id",
            drop_copies=drop_copies,
        )
        .groupBy("user_id", order_date.alias("count_date"))
        .agg(
            F.count("*").alias("pay_count"),
            F.count_if(F.to_date("logged_at") > order_date).alias("late_count"),
        )
    )


def count_orders_around_events(
    orders: DataFrame,
    events: DataFrame,
    event_id_col: str,
    start: Column,
    middle: Column,
    end: Column,
) -> DataFrame:
    """Count distinct orders around each product event as ``orders_before`` and ``orders_after``.

    The counts cover the half-open intervals [`start`, `middle`) and [`middle`, `end`), respectively.
    """
    cutoffs = {"start": start, "middle": middle, "end": end}
    return count_events_before(
        orders, RECENCY_COLUMNS, events, event_id_col, "product_id", cutoffs
    ).select(
        event_id_col,
        "product_id",
        (F.col("middle") - F.col("start")).alias("orders_before"),
        (F.col("end") - F.col("middle")).alias("orders_after"),
    )


def _iter_lookback_dates(orders: DataFrame, limit: int) -> Iterator[date]:
    """Yield progressively earlier start dates so that the number of orders covered grows exponentially."""
    daily_counts = (
        orders.select(F.to_date("order_time").alias("day"))
        .dropna()
        .groupBy("day")
        .count()
    )
    cumulative_count = 0
    threshold = _LOOKBACK_GROWTH_FACTOR * limit
    for day, count in daily_counts.orderBy(F.desc("day")).take(_LOOKBACK_DAYS):
        cumulative_count += count
        if cumulative_count >= threshold:
            yield day
            threshold = _LOOKBACK_GROWTH_FACTOR * cumulative_count
