"""Approximate aggregations using mergeable sketches. Each scans the input once and shuffles only sketches."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from priceloom.session import get_shuffle_partition_count

# HyperLogLog with 2^14 buckets has a standard error of 0.8%.
_HLL_BUCKET_BITS = 14

# A KLL sketch of this size has a normalized rank error of about 0.02%.
_KLL_SIZE = 16_000

# A frequent-items sketch has a count error of at most 3.5 / (items tracked) of all rows, regardless of row order.
_TRACKED_PER_FREQUENT_VALUE = 16


def daily_distinct_counts(
    df: DataFrame, day: Column, value_col: str, trailing_days: int
) -> DataFrame:
    """Return the row count and approximate daily and trailing-window distinct counts for each day with data."""
    daily_sketches = df.groupBy(day.alias("source_day")).agg(
        F.count("*").alias("rows"),
        F.hll_sketch_agg(value_col, _HLL_BUCKET_BITS).alias("sketch"),
    )
    is_same_day = F.col("age") == 0
    return (
        daily_sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(trailing_days - 1)))
        )
        .groupBy(F.date_add("source_day", "age").alias("day"))
        .agg(
            F.max(F.when(is_same_day, F.col("rows"))).alias("row_count"),
            F.max(F.when(is_same_day, F.hll_sketch_estimate("sketch"))).alias(
                "day_values"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("trailing_values"),
        )
        .filter(F.col("row_count").isNotNull())
    )


def quantiles(
    df: DataFrame, columns: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Return the exact ``value_count`` and an ``estimate`` for each column and percentile.

    Columns with no values are omitted. Estimates are actual column values and are non-decreasing in the percentile.
    """
    partial_sketches = df.groupBy(_merge_group(df)).agg(
        *(
            F.expr(f"kll_sketch_agg_double(`{name}`, {_KLL_SIZE})").alias(name)
            for name in columns
        )
    )
    ranks_sql = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    percentile_expr = F.get(F.lit(list(percentiles)), "point").alias("percent_point")
    return (
        partial_sketches.unpivot([], list(columns), "column_name", "sketch")
        .groupBy("column_name")
        .agg(F.expr(f"kll_merge_agg_double(sketch, {_KLL_SIZE})").alias("sketch"))
        .withColumn("value_count", F.expr("kll_sketch_get_n_double(sketch)"))
        .filter(F.col("value_count") > 0)
        .selectExpr(
            "*",
            f"posexplode(kll_sketch_get_quantile_double(sketch, array({ranks_sql}))) AS (point, estimate)",
        )
        .select("column_name", percentile_expr, "value_count", "estimate")
    )


def find_heavy_hitters(df: DataFrame, value_col: str, min_share: float) -> DataFrame:
    """Find all values that occur in at least `min_share` of the non-null rows.

    Values below half of `min_share` are never included.
    Returns the value, its ``estimated_rows`` and the exact ``total_rows``.
    """
    if not 0 < min_share <= 1:
        raise ValueError(f"min_share must be above 0 and at most 1, not {min_share}")
    capacity = math.ceil(_TRACKED_PER_FREQUENT_VALUE / min_share)
    top_k = math.ceil(2 / min_share)
    return (
        df.dropna(subset=value_col)
        .groupBy(_merge_group(df))
        .agg(
            F.count("*").alias("rows"),
            F.expr(f"approx_top_k_accumulate(`{value_col}`, {capacity})").alias(
                "sketch"
            ),
        )
        # Group by a constant so that empty input yields no groups; a global combine fails on empty input.
        .groupBy(F.lit("all"))
        .agg(
            F.sum("rows").alias("total_rows"),
            F.expr(f"approx_top_k_combine(sketch, {capacity})").alias("sketch"),
        )
        .selectExpr("total_rows", f"inline(approx_top_k_estimate(sketch, {top_k}))")
        .filter(F.col("count") >= 0.75 * min_share * F.col("total_rows"))
        .select(
            F.col("item").alias(value_col),
            F.col("count").alias("estimated_rows"),
            "total_rows",
        )
    )


def _merge_group(df: DataFrame) -> Column:
    """Return the grouping key for a two-stage merge, so no task receives a sketch from every input partition."""
    return (
        F.spark_partition_id() % get_shuffle_partition_count(df.sparkSession)
    ).alias("merge_group")
