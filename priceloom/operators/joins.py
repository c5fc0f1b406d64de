"""Equi-joins that handle skewed join keys."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from priceloom.operators.slicing import SLICE, SlicedOrder

BROADCAST_BYTES_SETTING = "spark.priceloom.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

# Estimated size of a row with a few ids and numbers, including its hash table entry.
_NARROW_ROW_BYTES = 80


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a per-key lookup table, such as an aggregate.

    Adaptive query execution (AQE) broadcasts the lookup if it is small, and otherwise splits skewed
    partitions. Splitting requires both sides to come directly from a shuffle, which a lookup already
    partitioned by the join key would not. The rebalance hint forces that shuffle.
    """
    return df.join(
        lookup_df.hint("rebalance"), on if isinstance(on, str) else list(on), how
    )


def balanced_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    id_col: str,
    how: str = "inner",
    *,
    drop_copies: bool = False,
    lookup_rows: int | None = None,
    lookup_row_bytes: int = _NARROW_ROW_BYTES,
) -> DataFrame:
    """Join `df` to a lookup table, spreading rows evenly across tasks and shuffling `df` at most once.

    The lookup is broadcast if its row count is small enough. Otherwise hot keys are split into slices by `id_col`.
    Unlike `lookup_join`, this reads both sides more than once, but it balances by row count where AQE uses
    compressed bytes, so it also spreads rows that compress well or are expensive to process. Pass `lookup_rows`
    to save one scan if the lookup's row count is already known.
    """
    if _fits_broadcast(
        lookup_df,
        lookup_df.count() if lookup_rows is None else lookup_rows,
        lookup_row_bytes,
    ):
        return (df.dropDuplicates([id_col]) if drop_copies else df).join(
            F.broadcast(lookup_df), key, how
        )
    if drop_copies:
        sliced_order = SlicedOrder.measure(df, [key], [id_col])
        return sliced_order.join(sliced_order.winners(df), lookup_df, how).drop(SLICE)
    # Without deduplication, duplicates need not be co-located, so they can be split by source partition.
    df = df.withColumn("origin", F.spark_partition_id())
    return (
        SlicedOrder.measure(df, [key], [id_col, "origin"])
        .join(df, lookup_df, how)
        .drop(SLICE, "origin")
    )


def broadcast_if_small(
    df: DataFrame, max_rows: int, row_bytes: int = _NARROW_ROW_BYTES
) -> DataFrame:
    """Add a broadcast hint if the row count bound `max_rows` is small enough; otherwise let the planner decide."""
    return F.broadcast(df) if _fits_broadcast(df, max_rows, row_bytes) else df


@dataclass(frozen=True)
class KeyList:
    """A DataFrame of keys, with an upper bound on its row count that determines whether it can be broadcast.

    Duplicate keys never produce duplicate output rows.
    """

    keys: DataFrame
    at_most: int

    @classmethod
    def counted(cls, df: DataFrame, *key_cols: str) -> "KeyList":
        """Build a key list from a DataFrame that is cheap to count, such as a materialized one."""
        return cls(df.select(*key_cols), df.count())

    @property
    def is_short(self) -> bool:
        return _fits_broadcast(self.keys, self.at_most, _NARROW_ROW_BYTES)

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is in the list (left semi join)."""
        return self._filter(df, "left_semi")

    def others(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the list (left anti join)."""
        return self._filter(df, "left_anti")

    def narrow(self, df: DataFrame) -> DataFrame:
        """Prefilter to the listed keys if that needs no shuffle. Use on input that a downstream join filters anyway."""
        return self.matching(df) if self.is_short else df

    def _filter(self, df: DataFrame, how: str) -> DataFrame:
        if self.is_short:
            return df.join(F.broadcast(self.keys), self.keys.columns, how)
        # Rebalance the output: AQE cannot split skewed partitions if the next step relies on this join's partitioning.
        return lookup_join(df, self.keys.distinct(), self.keys.columns, how).hint(
            "rebalance"
        )


def _fits_broadcast(df: DataFrame, row_count: int, row_bytes: int) -> bool:
    max_bytes = df.sparkSession.conf.get(
        BROADCAST_BYTES_SETTING, str(_DEFAULT_BROADCAST_BYTES)
    )
    return row_count * row_bytes <= int(max_bytes)
