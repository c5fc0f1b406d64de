"""Binary search of a small sorted array for every row of a large DataFrame, without a join."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from priceloom.operators.generators import with_pushdown_barrier


class SortedLookup:
    """Collects one value per row into a sorted array that every task can search. The caller must ensure it is small."""

    def __init__(self, df: DataFrame, value: Column):
        array_df = df.agg(F.sort_array(F.collect_list(value)).alias("values"))
        table = array_df.toArrow()
        self.values: pa.Array = table["values"][0].values
        self.size = len(self.values)
        self._frame = df.sparkSession.createDataFrame(table, array_df.schema)

    def array(self) -> Column:
        """Return the array as a scalar subquery, which is sent to each task once."""
        return self._frame.scalar()

    def rows(self) -> DataFrame:
        """Return the array as a DataFrame with a single ``value`` column."""
        return self._frame.select(F.explode("values").alias("value"))

    def at(self, index: Column) -> Column:
        """Return the value at a zero-based index, or null if the index is out of bounds."""
        return F.get(self.array(), index)

    def with_count(
        self, df: DataFrame, predicate: Callable[[Column], Column], output_col: str
    ) -> DataFrame:
        """Add the count of leading values matching `predicate` (e.g. ``value <= x``) via an unrolled binary search."""
        count = F.col(output_col)
        df = df.withColumn(output_col, F.lit(0))
        for power in reversed(range(self.size.bit_length())):
            step = 1 << power
            df = df.withColumn(
                output_col,
                count
                + F.when(predicate(self.at(count + (step - 1))), step).otherwise(0),
            )
        return with_pushdown_barrier(df, output_col)
