"""Create small DataFrames from Python values, using Arrow to avoid starting Python workers."""

from collections.abc import Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def from_columns(
    spark: SparkSession, columns: Mapping[str, Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a mapping of column names to equal-length sequences."""
    schema = _to_struct_type(schema)
    return spark.createDataFrame(
        pa.Table.from_pydict(columns, to_arrow_schema(schema)), schema
    )


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    columns = [
        F.lit(None).cast(field.dataType).alias(field.name)
        for field in _to_struct_type(schema)
    ]
    return spark.range(0).select(columns)


def collect_to_local_df(df: DataFrame) -> DataFrame:
    """Collect `df` into a local DataFrame on the driver to avoid recomputation. Only for small, fixed-size results."""
    arrow_table = df.toArrow()
    spark = df.sparkSession
    return (
        spark.createDataFrame(arrow_table, df.schema)
        if arrow_table.num_rows
        else create_empty_df(spark, df.schema)
    )


def _to_struct_type(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema
