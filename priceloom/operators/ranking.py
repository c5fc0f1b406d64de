"""Top-N operators that reduce rows before shuffling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from priceloom.session import get_shuffle_partition_count


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest `order_by` values for each key, with nulls sorting lowest.

    This is an aggregation, so each task shuffles at most one row per key. It also works on streaming DataFrames.
    """
    value_cols = [name for name in df.columns if name not in keys]
    max_row = F.max(
        F.struct(*order_by, *(name for name in value_cols if name not in order_by))
    )
    return (
        df.groupBy(*keys)
        .agg(max_row.alias("best"))
        .select(*keys, *(f"best.{name}" for name in value_cols))
    )


def sort_descending_if(
    should_sort: bool, df: DataFrame, by: str = "product_id"
) -> DataFrame:
    """Sort `df` globally in descending order if `should_sort` is true, at the cost of an extra shuffle."""
    return df.orderBy(F.desc(by)) if should_sort else df


def top_rows(df: DataFrame, order_by: Sequence[Column | str], limit: int) -> DataFrame:
    """Return the top `limit` rows with a 1-based rank in ``place``. The window runs only over those rows."""
    return (
        df.orderBy(*order_by)
        .limit(limit)
        .withColumn("place", F.row_number().over(Window.orderBy(*order_by)))
    )


def top_per_group(
    df: DataFrame, group_col: str, order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top `limit` rows of each group."""

    def take_top_n(candidates: DataFrame, *partition_cols: Column | str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return (
            candidates.withColumn("place", row_number)
            .filter(F.col("place") <= limit)
            .drop("place")
        )

    spark = df.sparkSession
    # Up to this threshold Spark limits each group before the shuffle; above it, use a salted first pass instead.
    if limit > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        df = take_top_n(
            df,
            group_col,
            F.pmod(F.xxhash64(*df.columns), F.lit(get_shuffle_partition_count(spark))),
        )
    return take_top_n(df, group_col)
