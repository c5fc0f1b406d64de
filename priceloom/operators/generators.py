"""Operators built on ``explode``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from priceloom.runtime.scratch import materialize
from priceloom.session import get_core_count

_BLOCK_ROWS = 32_768
_ROWS_PER_TASK = 10_000_000


def explode_range(
    df: DataFrame, start_col: str, end_col: str, output_col: str
) -> DataFrame:
    """Generate one row per integer from `start_col` to `end_col`, inclusive. Reversed ranges produce no rows.

    Ranges are split into blocks and repartitioned before they are exploded, so a huge range never ends
    up in a single array or task. The partition count scales with the output size, not the input size.
    """
    ranges = materialize(df.filter(F.col(start_col) <= F.col(end_col)))
    (total_rows,) = ranges.agg(
        F.zeroifnull(F.sum(F.col(end_col) - F.col(start_col) + 1))
    ).first()
    block_start = F.col("block_start")
    return (
        ranges.withColumn(
            "block_start", F.explode(F.sequence(start_col, end_col, F.lit(_BLOCK_ROWS)))
        )
        .repartition(
            max(get_core_count(df.sparkSession), total_rows // _ROWS_PER_TASK),
            *df.columns,
            block_start,
        )
        .withColumn(
            output_col,
            F.explode(
                F.sequence(
                    block_start, F.least(block_start + (_BLOCK_ROWS - 1), end_col)
                )
            ),
        )
        .drop("block_start", start_col, end_col)
    )


def with_pushdown_barrier(df: DataFrame, col_name: str) -> DataFrame:
    """Block predicate pushdown so that an expensive column is not recomputed in downstream filters.

    Spark pushes a filter down by inlining the full expression of each referenced column, which grows
    exponentially over chained projections. It cannot push a filter below the generator of such a column.
    """
    return df.withColumn(col_name, F.explode(F.array(col_name)))
