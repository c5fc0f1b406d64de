"""Many-to-many joins that spread the output of a high-fan-out key across tasks.

Adaptive query execution (AQE) splits a skewed join by input bytes, so it cannot detect that two thousand rows on each
side produce four million. This module counts rows first and salts keys with too many pairs over a grid of cells.
"""

from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from priceloom.operators.joins import broadcast_if_small
from priceloom.runtime.scratch import materialize
from priceloom.session import get_shuffle_partition_count

_PAIRS_PER_CELL = 16_384
_SIDES = ("first", "second")


def join_combinations(
    parent_df: DataFrame,
    first_df: DataFrame,
    second_df: DataFrame,
    key: str,
    id_cols: tuple[str, str],
) -> DataFrame:
    """Left-join `first_df` and then `second_df` to `parent_df`, which has one row per key, salting hot keys.

    `id_cols` names a unique, non-null column in each child table. The children are read twice and `parent_df` once.
    """
    grids = _plan_salt_grids(first_df, second_df, key)
    hot_key_count = grids.count()
    if not hot_key_count:
        return parent_df.join(first_df, key, "left").join(second_df, key, "left")
    grids = broadcast_if_small(materialize(grids), hot_key_count)
    join_keys = [key, *(f"{side}_part" for side in _SIDES)]
    size_cols = [f"{side}_parts" for side in _SIDES]

    def add_salts(df: DataFrame, **id_by_side: str) -> DataFrame:
        """Hash each row to one salt on its own side of the grid and replicate it across all salts on the other."""
        df = df.join(grids, key, "left").fillna(1, size_cols)
        for side in _SIDES:
            size = F.col(f"{side}_parts")
            salt = (
                F.pmod(F.xxhash64(id_by_side[side]), size)
                if side in id_by_side
                else _explode_indices(size)
            )
            df = df.withColumn(f"{side}_part", salt)
        return df

    joined_df = add_salts(parent_df).repartition(
        get_shuffle_partition_count(parent_df.sparkSession), *join_keys
    )
    for df, side, id_col in zip((first_df, second_df), _SIDES, id_cols, strict=True):
        joined_df = joined_df.join(
            add_salts(df, **{side: id_col}).drop(*size_cols), join_keys, "left"
        )
        # Drop null rows from empty salt buckets so they are not mistaken for unmatched keys.
        joined_df = joined_df.filter(
            F.col(id_col).isNotNull() | (F.col(f"{side}_parts") == 1)
        )
    return joined_df.drop(*join_keys[1:], *size_cols)


def _plan_salt_grids(first_df: DataFrame, second_df: DataFrame, key: str) -> DataFrame:
    """Return the keys that produce too many pairs, with the number of salt buckets for each side."""
    tagged_df = (
        first_df.select(key, F.lit(True).alias("is_first"))
        .union(second_df.select(key, F.lit(False)))
        .dropna()
    )
    counts = [
        F.greatest(F.count_if(condition), F.lit(1))
        for condition in (F.col("is_first"), ~F.col("is_first"))
    ]
    salt_counts = (
        F.ceil(
            count
            / F.greatest(_PAIRS_PER_CELL / other_count, F.lit(isqrt(_PAIRS_PER_CELL)))
        ).alias(f"{side}_parts")
        for side, count, other_count in zip(
            _SIDES, counts, reversed(counts), strict=True
        )
    )
    return (
        tagged_df.groupBy(key)
        .agg(*salt_counts)
        .filter(F.col("first_parts") * F.col("second_parts") > 1)
    )


def _explode_indices(count: Column) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), count - 1))
