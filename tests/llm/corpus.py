"""Small synthetic corpora and edge-case rows that every operator must handle."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from priceloom.runtime.inline import create_empty_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Two  Words",
    "!!! ... 123",
    "nul\x00inside and\x1cseparators\x1f\x7f",
    "ÉCOLE école İstanbul ΟΔΟΣ \N{KELVIN SIGN} straße",
    "no break   space 　　 x \u0085 y ",
    "日本語のテキスト 😀😀 \U0001f468‍\U0001f469",
    "x" * 3000,
]

# Names that the operators use for their internal columns.
COLLIDING_COLUMN_NAMES = (
    "id count shard bucket group label node other others fingerprint component_id row_key words n_words position "
    "shingle phrase spans found score rank vector part toxicity repeats turns"
).split()


def create_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    struct_type = StructType.fromDDL(schema)
    if not rows:
        return create_empty_df(spark, struct_type)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row, strict=True)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(arrow_table, struct_type).coalesce(3)


def create_documents_df(
    spark: SparkSession, texts: list[str | None] | dict[int, str | None]
) -> DataFrame:
    """Create a documents DataFrame with list indices or dict keys as IDs, plus every column in `COLLIDING_COLUMN_NAMES`."""
    rows = list(texts.items() if isinstance(texts, dict) else enumerate(texts))
    return with_colliding_columns(create_df(spark, rows, "doc_id long, text string"))


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit(f"my {name}") for name in COLLIDING_COLUMN_NAMES}
    )


def assert_colliding_columns_preserved(row, *overwritten_columns: str) -> None:
    assert all(
        row[name] == f"my {name}"
        for name in COLLIDING_COLUMN_NAMES
        if name not in overwritten_columns
    )


def generate_text(seed: int, num_words: int, vocabulary: int = 100_000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
