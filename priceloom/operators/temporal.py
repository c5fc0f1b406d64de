"""Skew-resistant as-of joins, change detection and event counts over time intervals."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from priceloom.operators.slicing import SlicedOrder

# Sort key for merging tables by time; `side` breaks ties between tables at the same timestamp.
POSITION_COLUMNS = ("at", "side", "serial")


def build_position_columns(
    timestamp: Column | str, side: int, id_col: str
) -> list[Column]:
    """Build the `POSITION_COLUMNS` expressions for one input table."""
    timestamp = F.col(timestamp) if isinstance(timestamp, str) else timestamp
    return [
        timestamp.alias("at"),
        F.lit(side).alias("side"),
        F.col(id_col).alias("serial"),
    ]


def asof_join(
    events: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    event_order: tuple[str, str],
    history_order: tuple[str, str],
) -> DataFrame:
    """Left join each event to its key's latest history row at or before the event time.

    Each order is a (time column, id column) pair. History rows tied on time resolve to the greatest id,
    and exact duplicates count once. The two tables are unioned and sorted rather than range-joined,
    so the work is linear in their sizes.
    """
    event_columns = [name for name in events.columns if name not in keys]
    history_columns = [
        name for name in history.columns if name not in (*keys, *history_order)
    ]
    history_rows = history.dropna(subset=[*keys, history_order[0]]).select(
        *keys,
        *build_position_columns(history_order[0], 0, history_order[1]),
        F.struct(*history_columns).alias("entry"),
    )
    event_rows = events.select(
        *keys,
        *build_position_columns(event_order[0], 1, event_order[1]),
        *event_columns,
    )
    union_df = history_rows.unionByName(event_rows, allowMissingColumns=True)
    order = SlicedOrder.measure(union_df, keys, POSITION_COLUMNS)
    return (
        order.with_previous(
            order.with_winner_flag(union_df, "counts"), "entry", "found"
        )
        .filter(F.col("counts") & (F.col("side") == 1))
        .select(*events.columns, "found.*")
    )


def collapse_unchanged_readings(
    readings: DataFrame, order: SlicedOrder, value_col: str
) -> DataFrame:
    """Keep only readings whose value differs from the previous one, and add the time of the next change.

    Readings must be ordered by a single time column, be unique per key and time, and have non-null values.
    Adds ``previous_<value_col>`` (null on a key's first row) and ``next_change`` (null on its last).
    """
    (time_col,) = order.order
    prev_col = f"previous_{value_col}"
    changes = order.with_previous(readings, value_col, prev_col).filter(
        ~F.col(value_col).eqNullSafe(F.col(prev_col))
    )
    return order.with_next(changes, time_col, "next_change")


def count_events_before(
    events: DataFrame,
    event_order: tuple[str, str],
    probes: DataFrame,
    probe_id: str,
    key: str,
    cutoffs: Mapping[str, Column],
) -> DataFrame:
    """For each probe row, count its key's distinct events strictly before each named cutoff timestamp.

    Subtracting two counts gives the count over an interval without a range join.
    Returns the key, the probe id and one count column per cutoff.
    """
    time_col, event_id = event_order
    event_rows = events.dropna(subset=[key, time_col]).select(
        key, *build_position_columns(time_col, 1, event_id)
    )
    cutoff_expr = F.posexplode(F.array(*cutoffs.values())).alias("mark", "instant")
    probe_rows = probes.select(key, probe_id, cutoff_expr).select(
        key, *build_position_columns("instant", 0, probe_id), "mark"
    )
    union_df = event_rows.unionByName(probe_rows, allowMissingColumns=True)
    order = SlicedOrder.measure(union_df, [key], [*POSITION_COLUMNS, "mark"])
    distinct_events = union_df.filter(F.col("side") == 1).distinct()
    count_exprs = [
        F.max(F.when(F.col("mark") == index, F.col("events_before"))).alias(name)
        for index, name in enumerate(cutoffs)
    ]
    # `side` is 1 for events and 0 for probes, so its running sum is the event count.
    return (
        order.with_sum_before(
            order.winners(union_df), "side", "events_before", summands=distinct_events
        )
        .filter(F.col("side") == 0)
        .groupBy(key, F.col("serial").alias(probe_id))
        .agg(*count_exprs)
    )
