"""Backtest the nightly selection of recently traded products over the full order history."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from priceloom.operators.joins import KeyList, broadcast_if_small
from priceloom.operators.ranking import max_row_per_key, top_per_group
from priceloom.operators.search import SortedLookup
from priceloom.runtime.inline import collect_to_local_df
from priceloom.runtime.scratch import materialize
from priceloom.shop.orders import (
    ORDER_STATE,
    RECENCY_COLUMNS,
    has_time_left,
    filter_timed_orders,
)
from priceloom.shop.promotions import LIMIT_COLUMNS, PRECEDENCE_COLUMNS

# Start with this many of each day's latest orders per result slot, and multiply by the growth factor on each retry.
_ORDERS_PER_SLOT = 4
_WINDOW_GROWTH_FACTOR = 64


def select_nightly_orders(orders: DataFrame, limit: int) -> DataFrame:
    """Take each product's latest order as of each ``run_date`` and return the `limit` most recent eligible ones.

    Every day with an order is a run date. On a busy day the last few minutes are enough to reach `limit`,
    so earlier orders are pruned at first. If a pruned order could have changed the result, the selection
    is retried with a larger window for the affected days.
    """
    orders = filter_timed_orders(orders).select(
        "product_id",
        F.to_date("order_time").alias("day"),
        *RECENCY_COLUMNS,
        *ORDER_STATE
    )
    default_count, count_overrides = _ORDERS_PER_SLOT * limit, {}
    while True:
        cutoffs = collect_to_local_df(
            _compute_daily_cutoffs(orders, default_count, count_overrides)
        )
        retained_orders = orders.join(F.broadcast(cutoffs), "day").filter(
            _minute_of_day() >= F.col("first_minute")
        )
        selections = _replay(
            retained_orders.drop("first_minute"),
            SortedLookup(cutoffs, F.col("day")),
            limit,
        )
        over_pruned_days = _find_over_pruned_days(selections, cutoffs, limit)
        if not over_pruned_days:
            return selections
        count_overrides |= {
            day: _WINDOW_GROWTH_FACTOR * count_overrides.get(day, default_count)
            for day in over_pruned_days
        }


def with_limits_as_of_run_date(
    selections: DataFrame, promotions: DataFrame
) -> DataFrame:
    """Add the price limits of the latest promotion starting on or before each ``run_date``, even if expired."""
    product_keys = KeyList.counted(selections, "product_id")
    dated_promotions = product_keys.narrow(promotions).withColumn(
        "run_date", F.to_date("effect_time")
    )
    latest_per_day = max_row_per_key(
        dated_promotions.dropna(subset="run_date"),
        ["product_id", "run_date"],
        PRECEDENCE_COLUMNS,
    )
    daily_limits = latest_per_day.select(
        "product_id", "run_date", F.struct(*LIMIT_COLUMNS).alias("limits")
    )
    is_selection = F.col("limits").isNull()
    # There are at most two rows per product and day, so the date range bounds the window partition size.
    as_of_window = Window.partitionBy("product_id").orderBy("run_date", is_selection)
    return (
        selections.unionByName(daily_limits, allowMissingColumns=True)
        .withColumn("ruling", F.last("limits", ignorenulls=True).over(as_of_window))
        .filter(is_selection)
        .select(*selections.columns, "ruling.*")
    )


def _minute_of_day() -> Column:
    return F.hour("order_time") * 60 + F.minute("order_time")


def _compute_daily_cutoffs(
    orders: DataFrame, default_count: int, count_overrides: dict[date, int]
) -> DataFrame:
    """Return each day's latest ``first_minute`` that retains the target order count, or 0 if nothing is pruned."""
    override_map = F.map_from_arrays(
        F.lit(list(count_overrides)).cast("array<date>"),
        F.lit(list(count_overrides.values())),
    )
    target_count = F.coalesce(
        F.try_element_at(override_map, F.col("day")), F.lit(default_count)
    )
    remaining_count = F.sum("count").over(
        Window.partitionBy("day").orderBy(F.desc("minute"))
    )
    cutoff_minute = F.max(F.when(F.col("enough"), F.col("minute")))
    return (
        orders.groupBy("day", _minute_of_day().alias("minute"))
        .count()
        .withColumn("enough", remaining_count >= target_count)
        .groupBy("day")
        .agg(
            F.when(cutoff_minute > F.min("minute"), cutoff_minute)
            .otherwise(0)
            .alias("first_minute")
        )
    )


def _find_over_pruned_days(
    selections: DataFrame, cutoffs: DataFrame, limit: int
) -> set[date]:
    """Return the days whose pruned orders a run could have selected before reaching `limit`."""
    cutoff_by_day = dict(cutoffs.collect())
    if not any(cutoff_by_day.values()):
        return set()
    run_stats = (
        selections.groupBy("run_date")
        .agg(F.count("*"), F.min(F.to_date("order_time")))
        .collect()
    )
    oldest_day_by_full_run = {
        run_date: oldest_day
        for run_date, row_count, oldest_day in run_stats
        if row_count == limit
    }
    last_pruned_day, over_pruned_days = None, set()
    for run_date in sorted(cutoff_by_day):
        if cutoff_by_day[run_date]:
            last_pruned_day = run_date
        if last_pruned_day and not (
            run_date in oldest_day_by_full_run
            and oldest_day_by_full_run[run_date] >= last_pruned_day
        ):
            over_pruned_days.add(last_pruned_day)
    return over_pruned_days


def _replay(orders: DataFrame, run_dates: SortedLookup, limit: int) -> DataFrame:
    """Compute and materialize the selection for every run date from the given orders.

    A product's last order of a day remains its latest until the date of its next order. To limit fan-out,
    it is joined only to the run dates in that interval whose lookback includes its order date.
    """
    # There is at most one row per product and day, so the date range bounds the window partition size.
    replaced_on = F.lead("day").over(Window.partitionBy("product_id").orderBy("day"))
    candidates = materialize(
        max_row_per_key(orders, ["product_id", "day"], RECENCY_COLUMNS)
        .withColumn("replaced_on", replaced_on)
        .filter(has_time_left())
    )
    lookback_days = broadcast_if_small(
        _get_lookback_days_per_run(candidates, run_dates, limit),
        run_dates.size * min(run_dates.size, limit),
    )
    is_latest = F.col("replaced_on").isNull() | (
        F.col("run_date") < F.col("replaced_on")
    )
    active_candidates = (
        candidates.join(lookback_days, "day")
        .filter(is_latest)
        .drop("day", "replaced_on")
    )
    return materialize(
        top_per_group(
            active_candidates, "run_date", [F.desc("order_time"), "product_id"], limit
        )
    )


def _get_lookback_days_per_run(
    candidates: DataFrame, run_dates: SortedLookup, limit: int
) -> DataFrame:
    """Return the order dates that each run needs to reach `limit`, using only daily counts."""
    counts = candidates.groupBy("day", "replaced_on").count()
    daily_counts_per_run = (
        counts.groupBy("day")
        .agg(F.sum("count").alias("entered"))
        .withColumn("nights", run_dates.array())
        .select(
            "day",
            "entered",
            F.explode(
                F.filter("nights", lambda run_date: run_date >= F.col("day"))
            ).alias("run_date"),
        )
    )
    cumulative_replaced = F.sum("count").over(
        Window.partitionBy("day").orderBy("run_date")
    )
    cumulative_active = F.sum("standing").over(
        Window.partitionBy("run_date").orderBy(F.desc("day"))
    )
    return (
        daily_counts_per_run.join(
            counts.withColumnRenamed("replaced_on", "run_date"),
            ["day", "run_date"],
            "left",
        )
        .withColumn("standing", F.col("entered") - F.zeroifnull(cumulative_replaced))
        .filter(F.col("standing") > 0)
        .withColumn("newer", cumulative_active - F.col("standing"))
        .filter(F.col("newer") < limit)
        .select("day", "run_date")
    )
