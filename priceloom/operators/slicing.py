"""Skew-resistant ordered window computations that spread hot keys across multiple tasks.

Large keys are range-partitioned into slices at sampled boundaries. Windows run per slice, and
per-slice aggregates propagate the result across boundaries. Sampling only affects load balancing:
the result is exact for any choice of boundaries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from priceloom.operators.ranking import max_row_per_key
from priceloom.operators.search import SortedLookup
from priceloom.session import get_core_count

SLICE_ROWS_SETTING = "spark.priceloom.sliceRows"

# Column holding the zero-based slice number within a key. Drop it before applying a different ordering.
SLICE = "slice_no"

# Caps the data collected or broadcast in this module; beyond this limit, slices grow in size instead.
MAX_SLICES = 100_000

_DEFAULT_SLICE_ROWS = 2_000_000
_MIN_HOT_KEY_ROWS = 50_000
_SAMPLES_PER_SLICE = 32


@dataclass(frozen=True)
class SlicedOrder:
    """A range-partitioned row ordering within each key, or across the whole table if there are no keys.

    Each entry in `cuts` holds a slice's starting sort position and its slice number within the key.
    Rows tied on sort position cannot be split; `has_large_ties` indicates that some ties exceed the slice size.
    """

    keys: Sequence[str]
    order: Sequence[str]
    cuts: SortedLookup | None = None
    has_large_ties: bool = False

    @classmethod
    def measure(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "SlicedOrder":
        """Sample `df` to choose slice boundaries, which also suit any table with a similar distribution."""
        positions = df.select(*keys, *order)
        row_count = positions.count()
        slice_rows = _compute_slice_rows(
            df.sparkSession,
            row_count,
            _MIN_HOT_KEY_ROWS if keys else _SAMPLES_PER_SLICE,
        )
        if row_count <= slice_rows:
            return cls(keys, order)
        stride = min(_SAMPLES_PER_SLICE, slice_rows)
        boundaries = (
            positions.sample(stride / slice_rows, seed=0)
            .withColumn(
                "sample_no",
                F.row_number().over(Window.partitionBy(*keys).orderBy(*order)),
            )
            .filter(F.col("sample_no") % stride == 0)
            .select(
                F.struct(*keys, *order).alias("position"),
                F.expr(f"int(sample_no DIV {stride})").alias(SLICE),
            )
        )
        cuts = SortedLookup(boundaries, F.struct("position", SLICE))
        unique_cuts = (
            pa.Table.from_struct_array(cuts.values.field("position"))
            .group_by([*keys, *order])
            .aggregate([])
        )
        return cls(
            keys,
            order,
            cuts if cuts.size else None,
            has_large_ties=len(unique_cuts) < cuts.size,
        )

    def with_winner_flag(
        self, df: DataFrame, output_col: str, tiebreak: Sequence[str] = ()
    ) -> DataFrame:
        """Flag one row per key and sort position, the greatest by `tiebreak`. Duplicates are unflagged or dropped.

        The result retains `SLICE` so that later operations on this ordering reuse the shuffle and sort.
        Only large ties need an extra shuffle, because they must first be deduplicated by an aggregation.
        """
        if self.has_large_ties:
            deduped_df = max_row_per_key(
                df.withColumn(output_col, F.lit(True)),
                [*self.keys, *self.order],
                tiebreak,
            )
            return self._sliced(deduped_df)
        window = Window.partitionBy(*self._cell).orderBy(*self.order, *tiebreak)
        position = F.struct(*self.order)
        return self._sliced(df).withColumn(
            output_col, ~F.lead(position).over(window).eqNullSafe(position)
        )

    def winners(self, df: DataFrame, tiebreak: Sequence[str] = ()) -> DataFrame:
        """Deduplicate by key and sort position, keeping the rows flagged by `with_winner_flag`."""
        return self.with_winner_flag(df, "wins", tiebreak).filter("wins").drop("wins")

    def join(
        self, df: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join to a lookup table with few rows per key, replicating its rows to every slice of a hot key."""
        if self.cuts is not None:
            lookup_df = lookup_df.join(
                F.broadcast(self._hot_cells()), list(self.keys), "left"
            ).fillna({SLICE: 0})
        return self._sliced(df).join(lookup_df, self._cell, how)

    def with_sum_before(
        self,
        df: DataFrame,
        value_col: str,
        output_col: str,
        summands: DataFrame | None = None,
    ) -> DataFrame:
        """Add the running sum of `value_col` over the key's preceding rows, or 0 if there are none.

        Per-slice totals require a second pass. Pass `summands` to compute them from a cheaper, equivalent table.
        """
        summed_df = self._scan(
            df,
            output_col,
            value_col,
            summary=F.sum(value_col),
            scan=lambda window: F.sum(value_col).over(_preceding_rows_frame(window)),
            merge=lambda local_sum, offset: F.zeroifnull(local_sum)
            + F.zeroifnull(offset),
            summarized=summands,
        )
        return summed_df.withColumn(output_col, F.zeroifnull(output_col))

    def with_previous(
        self, df: DataFrame, value_col: str, output_col: str
    ) -> DataFrame:
        """Add the last non-null value of `value_col` among the key's preceding rows."""
        return self._scan(
            df,
            output_col,
            value_col,
            summary=F.max_by(value_col, self._position_of(value_col)),
            scan=lambda window: F.last(value_col, ignorenulls=True).over(
                _preceding_rows_frame(window)
            ),
        )

    def with_next(self, df: DataFrame, value_col: str, output_col: str) -> DataFrame:
        """Add the first non-null value of `value_col` among the key's following rows."""
        return self._scan(
            df,
            output_col,
            value_col,
            summary=F.min_by(value_col, self._position_of(value_col)),
            scan=lambda window: F.expr(f"lead(`{value_col}`) IGNORE NULLS").over(
                window
            ),
        )

    @property
    def _cell(self) -> list[str]:
        return list(self.keys) if self.cuts is None else [*self.keys, SLICE]

    def _sliced(self, df: DataFrame) -> DataFrame:
        """Add the slice number of the key's last boundary at or before each row, or 0 if there is none."""
        if self.cuts is None or SLICE in df.columns:
            return df
        position = F.struct(*self.keys, *self.order)
        ranked_df = self.cuts.with_count(
            df, lambda boundary: boundary["position"] <= position, SLICE
        )
        boundary = self.cuts.at(F.col(SLICE) - 1)
        slice_no = boundary[SLICE]
        for key in self.keys:
            slice_no = F.when(
                boundary["position"][key].eqNullSafe(F.col(key)), slice_no
            )
        return ranked_df.withColumn(SLICE, F.zeroifnull(slice_no))

    def _hot_cells(self) -> DataFrame:
        """Return one row per key and slice for the keys that span multiple slices."""
        return self.cuts.rows().selectExpr(
            *(f"value.position.`{key}`" for key in self.keys),
            f"explode(if(value.{SLICE} = 1, array(0, 1), array(value.{SLICE}))) AS {SLICE}",
        )

    def _position_of(self, value_col: str) -> Column:
        return F.when(F.col(value_col).isNotNull(), F.struct(*self.order))

    def _scan(
        self,
        df: DataFrame,
        output_col: str,
        value_col: str,
        summary: Column,
        scan: Callable[[WindowSpec], Column],
        merge: Callable[[Column, Column], Column] = F.coalesce,
        summarized: DataFrame | None = None,
    ) -> DataFrame:
        """Apply the `scan` window function within slices and across per-slice aggregates, then merge the results."""
        slice_keys = self._cell
        local_df = self._sliced(df).withColumn(
            output_col, scan(Window.partitionBy(*slice_keys).orderBy(*self.order))
        )
        if self.cuts is None:
            return local_df
        hot_key_slices = self._hot_cells()
        hot_key_df = (df if summarized is None else summarized).filter(
            F.col(value_col).isNotNull()
        )
        if self.keys:
            hot_key_df = hot_key_df.join(
                F.broadcast(hot_key_slices), list(self.keys), "left_semi"
            )
        carryover_df = (
            self._sliced(hot_key_df)
            # Include slices with no non-null values, which still need the value carried over from other slices.
            .unionByName(hot_key_slices, allowMissingColumns=True)
            .groupBy(slice_keys)
            .agg(summary.alias(value_col))
            .select(
                *slice_keys,
                scan(Window.partitionBy(*self.keys).orderBy(SLICE)).alias("carried"),
            )
        )
        return local_df.join(F.broadcast(carryover_df), slice_keys, "left").select(
            *df.columns, merge(F.col(output_col), F.col("carried")).alias(output_col)
        )


def number_rows(df: DataFrame, order: SlicedOrder, output_col: str) -> DataFrame:
    """Add consecutive zero-based row numbers within each key."""
    return order.with_sum_before(
        df.withColumn("one_row", F.lit(1)), "one_row", output_col
    ).drop("one_row")


def has_hot_key(df: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether any key is estimated to exceed the slice size, based on a single-pass sample."""
    spark = df.sparkSession
    fraction = min(
        1.0, _SAMPLES_PER_SLICE / _compute_slice_rows(spark, 0, _MIN_HOT_KEY_ROWS)
    )
    sample_counts = df.select(*keys).sample(fraction, seed=0).groupBy(*keys).count()
    max_count, total = sample_counts.agg(F.max("count"), F.sum("count")).first()
    return bool(total) and max_count / fraction >= _compute_slice_rows(
        spark, int(total / fraction), _MIN_HOT_KEY_ROWS
    )


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _compute_slice_rows(spark: SparkSession, total_rows: int, min_rows: int) -> int:
    """Return the slice size: half the rows per core, clamped to the size limits, then raised to fit `MAX_SLICES`."""
    max_rows = int(spark.conf.get(SLICE_ROWS_SETTING, str(_DEFAULT_SLICE_ROWS)))
    target_rows = min(
        max_rows, max(min_rows, total_rows // (2 * get_core_count(spark)))
    )
    return max(target_rows, total_rows // MAX_SLICES + 1)
