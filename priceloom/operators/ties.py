"""Select the rows with the maximum value per key, including all ties."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from priceloom.operators.joins import balanced_join
from priceloom.operators.slicing import has_hot_key
from priceloom.runtime.scratch import materialize


def max_rows_with_ties(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Return all rows with their key's maximum value, including duplicates. Neither column may be null.

    Filtering on rank lets each task drop non-maximum rows before the shuffle, but sends all tied rows to one
    task. If a tie is large enough to cause skew, join against the per-key maximums instead.
    """
    if has_hot_key(df, [key, value_col]):
        max_df = materialize(df.groupBy(key).agg(F.max(value_col).alias("greatest")))
        return (
            balanced_join(df, max_df, key, value_col)
            .filter(F.col(value_col) >= F.col("greatest"))
            .select(df.columns)
        )
    rank = F.rank().over(Window.partitionBy(key).orderBy(F.desc(value_col)))
    return df.withColumn("rank", rank).filter(F.col("rank") == 1).drop("rank")
