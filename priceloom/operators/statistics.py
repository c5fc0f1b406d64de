"""Column means, standard deviations and z-score standardization."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from priceloom.functions.numbers import finite


def stddev_sql(name: str) -> str:
    """Return SQL for a column's sample standard deviation: null for under two values, exactly 0 if all are equal."""
    return f"CASE WHEN min(`{name}`) < max(`{name}`) THEN stddev_samp(`{name}`) WHEN count(`{name}`) > 1 THEN 0D END"


def column_stats(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Compute summary statistics per key and column in a single pass, skipping missing values per column."""
    stats_sql = ", ".join(f"""struct(
            '{name}' AS column_name,
            count(`{name}`) AS value_count,
            count(*) - count(`{name}`) AS missing_count,
            avg(`{name}`) AS mean_value,
            {stddev_sql(name)} AS deviation)""" for name in columns)
    return (
        df.select(*keys, *(finite(F.col(name)).alias(name) for name in columns))
        .groupBy(*keys)
        .agg(F.expr(f"array({stats_sql})").alias("summaries"))
        .select(*keys, F.inline("summaries"))
    )


def standardize(df: DataFrame, stats_df: DataFrame) -> DataFrame:
    """Replace columns with their z-scores, using ungrouped `column_stats` output. Constant columns become null."""
    return df.withColumns(
        {
            stats.column_name: F.try_divide(
                F.col(stats.column_name) - stats.mean_value,
                F.lit(stats.deviation).cast("double"),
            )
            for stats in stats_df.collect()
        }
    )


def unstandardize(df: DataFrame, stats_df: DataFrame) -> DataFrame:
    """Invert `standardize`, converting z-scores back to the original scale."""
    return df.withColumns(
        {
            stats.column_name: F.col(stats.column_name) * stats.deviation
            + stats.mean_value
            for stats in stats_df.collect()
        }
    )
