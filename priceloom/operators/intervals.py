"""Point-in-interval joins that avoid quadratic work per key.

Most keys have only a few periods, so each point is compared with all of them. Keys with more are
*hot*: their points and period boundaries are sorted and split into small blocks, and each period
is joined only to the blocks it overlaps.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from priceloom.operators.generators import explode_range
from priceloom.operators.joins import KeyList, balanced_join
from priceloom.operators.slicing import SlicedOrder, number_rows
from priceloom.operators.temporal import POSITION_COLUMNS, build_position_columns
from priceloom.runtime.scratch import materialize

BLOCK_ROWS_SETTING = "spark.priceloom.intervalBlockRows"
_DEFAULT_BLOCK_ROWS = 64


def find_hot_period_keys(periods: DataFrame, key: str) -> tuple[KeyList | None, int]:
    """Return the keys with more periods than fit in one block (or None) and the period count of all other keys."""
    key_counts = periods.groupBy(key).count()
    is_hot = F.col("count") > _get_block_rows(periods)
    hot_key_count, cold_row_count = key_counts.agg(
        F.count_if(is_hot), F.sum(F.when(~is_hot, F.col("count")))
    ).first()
    hot_keys = (
        KeyList(materialize(key_counts.filter(is_hot).select(key)), hot_key_count)
        if hot_key_count
        else None
    )
    return hot_keys, cold_row_count or 0


def assign_blocks(events: DataFrame, key: str) -> DataFrame:
    """Add a ``block`` index that splits each key's events into small consecutive groups in `POSITION_COLUMNS` order."""
    events = materialize(events)
    numbered_df = number_rows(
        events, SlicedOrder.measure(events, [key], POSITION_COLUMNS), "block"
    )
    return materialize(
        numbered_df.withColumn("block", F.expr(f"block DIV {_get_block_rows(events)}"))
    )


def interval_join(
    points: DataFrame,
    point_cols: tuple[str, str],
    periods: DataFrame,
    period_cols: tuple[str, str, str],
    key: str,
) -> DataFrame:
    """Join each point to every period with the same key that contains it. Both bounds are inclusive.

    `point_cols` names the points' time and id columns, and `period_cols` the periods' start, end and id columns.
    The join key must be the only column the inputs share.
    """
    time, point_id = point_cols
    start, end, _ = period_cols
    points = points.dropna(subset=[key, time])
    periods = periods.filter(F.col(key).isNotNull() & (F.col(start) <= F.col(end)))
    hot_keys, cold_row_count = find_hot_period_keys(periods, key)
    cold_periods = hot_keys.others(periods) if hot_keys else periods
    candidates = balanced_join(
        points, cold_periods, key, point_id, lookup_rows=cold_row_count
    )
    if hot_keys:
        hot_pairs = _join_by_block(
            hot_keys.matching(points),
            point_cols,
            hot_keys.matching(periods),
            period_cols,
            key,
        )
        candidates = candidates.unionByName(hot_pairs)
    return candidates.filter(F.col(time).between(F.col(start), F.col(end)))


def get_block_max_candidates(spans: DataFrame, key: str, value: str) -> DataFrame:
    """Return a few candidate values per block, one of which is the maximum over all spans covering that block.

    A span covers blocks ``first_block`` through ``last_block``. It is decomposed into aligned runs of
    power-of-two length, and only each run's maximum is replicated to its blocks. This produces
    O(n log n) rows, compared with O(n^2) for replicating every span to every block.
    """
    length = "last_block - first_block + 1"
    first_run = "shiftright(first_block + shiftleft(1L, level) - 1, level)"
    last_run = "shiftright(last_block + 1, level) - 1"
    runs = (
        spans.filter(f"{length} > 0")
        .selectExpr("*", f"explode(sequence(0, length(bin({length})) - 1)) AS level")
        .filter(f"{first_run} <= {last_run}")
        .selectExpr(
            key, value, "level", f"explode(array({first_run}, {last_run})) AS run"
        )
        .groupBy(key, "level", "run")
        .agg(F.max(value).alias(value))
        .selectExpr(
            key,
            value,
            "shiftleft(run, level) AS first_block",
            "shiftleft(run + 1, level) - 1 AS last_block",
        )
    )
    return explode_range(runs, "first_block", "last_block", "block")


def _join_by_block(
    points: DataFrame,
    point_cols: tuple[str, str],
    periods: DataFrame,
    period_cols: tuple[str, str, str],
    key: str,
) -> DataFrame:
    time, point_id = point_cols
    start, end, period_id = period_cols
    point = F.struct(*(name for name in points.columns if name != key)).alias("point")
    period = F.struct(*(name for name in periods.columns if name != key)).alias(
        "period"
    )
    events = assign_blocks(
        periods.select(key, *build_position_columns(start, 0, period_id), period)
        .unionByName(
            points.select(key, *build_position_columns(time, 1, point_id), point),
            allowMissingColumns=True,
        )
        .unionByName(
            periods.select(key, *build_position_columns(end, 2, period_id), period),
            allowMissingColumns=True,
        ),
        key,
    )
    is_point = F.col("side") == 1
    spans = (
        events.filter(~is_point)
        .groupBy(key, "period")
        .agg(F.min("block").alias("first_block"), F.max("block").alias("last_block"))
    )
    period_blocks = explode_range(spans, "first_block", "last_block", "block")
    pairs = (
        events.filter(is_point)
        .select(key, "block", "point")
        .join(period_blocks, [key, "block"])
    )
    return pairs.select(key, "point.*", "period.*")


def _get_block_rows(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(BLOCK_ROWS_SETTING, str(_DEFAULT_BLOCK_ROWS)))
