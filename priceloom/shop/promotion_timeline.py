"""Point-in-time resolution of each product's effective promotion.

The effective promotion is selected from a short candidate list. For most products, the list holds all
their promotions. A hot key (see `priceloom.operators.intervals`) gets one list per timeline block:
the promotions that start or end in the block, plus the highest-precedence promotion spanning it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from priceloom.functions.times import microsecond_interval
from priceloom.operators.intervals import (
    find_hot_period_keys,
    get_block_max_candidates,
    assign_blocks,
)
from priceloom.operators.ranking import max_row_per_key
from priceloom.operators.slicing import SLICE, SlicedOrder
from priceloom.operators.temporal import (
    asof_join,
    collapse_unchanged_readings,
    build_position_columns,
)
from priceloom.runtime.scratch import materialize
from priceloom.shop.promotions import LIMIT_COLUMNS, PRECEDENCE_COLUMNS

_JOIN_KEY = "product_id"
_EFFECTIVE_PROMOTION_COLUMNS = ("promotion_id", *LIMIT_COLUMNS)


def build_effective_periods(promotions: DataFrame) -> DataFrame:
    """Build each product's maximal contiguous periods with the same effective promotion. Bounds are inclusive."""
    promotions = _get_eligible_promotions(promotions)
    hot_keys, _ = find_hot_period_keys(promotions, _JOIN_KEY)
    non_hot_promotions = hot_keys.others(promotions) if hot_keys else promotions
    boundaries = F.array_union(
        "candidates.effect_time",
        F.transform(
            "candidates.expire_time",
            lambda expire_time: expire_time + microsecond_interval(),
        ),
    )
    timeline = _resolve_effective_promotion(
        _collect_candidates(non_hot_promotions).withColumn("at", F.explode(boundaries)),
        "at",
    )
    periods = collapse_unchanged_readings(
        timeline, SlicedOrder([_JOIN_KEY], ["at"]), "ruler"
    )
    if hot_keys:
        timeline = _build_hot_key_timeline(hot_keys.matching(promotions)).drop("block")
        periods = periods.unionByName(
            collapse_unchanged_readings(
                timeline, SlicedOrder.measure(timeline, [_JOIN_KEY], ["at"]), "ruler"
            )
        )
    return periods.filter(F.col("ruler.promotion_id").isNotNull()).select(
        _JOIN_KEY,
        F.col("at").alias("valid_from"),
        (F.col("next_change") - microsecond_interval()).alias("valid_to"),
        "ruler.*",
    )


def with_effective_promotion(
    events: DataFrame,
    promotions: DataFrame,
    time_col: str,
    event_id_col: str,
    products: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate events and add the ID and price limits of the promotion effective at event time, or nulls if none.

    If `products` is given, it is inner-joined, adding its columns and dropping unmatched events.
    The events are shuffled only once.
    """
    promotions = _get_eligible_promotions(promotions)
    hot_keys, _ = find_hot_period_keys(promotions, _JOIN_KEY)
    candidates = _collect_candidates(
        hot_keys.others(promotions) if hot_keys else promotions
    )
    ordering = SlicedOrder.measure(events, [_JOIN_KEY], [event_id_col])
    events = (
        ordering.winners(events)
        if products is None
        else ordering.join(ordering.winners(events), products)
    )
    enriched = _resolve_effective_promotion(
        ordering.join(events, candidates, "left"), time_col
    ).drop(SLICE)
    if hot_keys:
        enriched = materialize(enriched)
        timeline = _build_hot_key_timeline(hot_keys.matching(promotions))
        hot_key_events = asof_join(
            hot_keys.matching(enriched).drop("ruler"),
            timeline,
            [_JOIN_KEY],
            (time_col, event_id_col),
            ("at", "block"),
        )
        enriched = hot_keys.others(enriched).unionByName(hot_key_events)
    return enriched.select("*", "ruler.*").drop("ruler")


def _get_eligible_promotions(promotions: DataFrame) -> DataFrame:
    """Return promotions with a product ID and a valid period, as structs that sort by precedence."""
    is_valid = F.col(_JOIN_KEY).isNotNull() & (
        F.col("effect_time") <= F.col("expire_time")
    )
    return promotions.filter(is_valid).select(
        _JOIN_KEY,
        F.struct(*PRECEDENCE_COLUMNS, "expire_time", *LIMIT_COLUMNS).alias("promotion"),
    )


def _collect_candidates(promotions: DataFrame) -> DataFrame:
    return promotions.groupBy(_JOIN_KEY).agg(
        F.collect_list("promotion").alias("candidates")
    )


def _resolve_effective_promotion(df: DataFrame, time_col: str) -> DataFrame:
    """Replace ``candidates`` with the effective promotion struct ``ruler``, whose fields are null if none is active."""

    def is_active(promotion: Column) -> Column:
        return F.col(time_col).between(
            promotion["effect_time"], promotion["expire_time"]
        )

    return (
        df.withColumn("best", F.array_max(F.filter("candidates", is_active)))
        .withColumn(
            "ruler",
            F.struct(*(f"best.{name}" for name in _EFFECTIVE_PROMOTION_COLUMNS)),
        )
        .drop("candidates", "best")
    )


def _build_hot_key_timeline(promotions: DataFrame) -> DataFrame:
    """Resolve the effective promotion at each start time and one microsecond after each expiry time."""
    exclusive_end = F.col("promotion.expire_time") + microsecond_interval()
    starts = promotions.select(
        _JOIN_KEY,
        *build_position_columns("promotion.effect_time", 0, "promotion.promotion_id"),
        "promotion",
    )
    ends = promotions.select(
        _JOIN_KEY,
        *build_position_columns(exclusive_end, 1, "promotion.promotion_id"),
        "promotion",
    )
    events = assign_blocks(starts.unionByName(ends), _JOIN_KEY)
    spanned_blocks = events.groupBy(_JOIN_KEY, "promotion").agg(
        (F.min("block") + 1).alias("first_block"),
        (F.max("block") - 1).alias("last_block"),
    )
    blocks = (
        events.unionByName(
            get_block_max_candidates(spanned_blocks, _JOIN_KEY, "promotion"),
            allowMissingColumns=True,
        )
        .groupBy(_JOIN_KEY, "block")
        .agg(
            F.collect_list("promotion").alias("candidates"),
            F.collect_set("at").alias("instants"),
        )
        .select(_JOIN_KEY, "block", "candidates", F.explode("instants").alias("at"))
    )
    # A timestamp can appear in several blocks; only the last accounts for every promotion starting at that time.
    return materialize(
        max_row_per_key(
            _resolve_effective_promotion(blocks, "at"), [_JOIN_KEY, "at"], ["block"]
        )
    )
