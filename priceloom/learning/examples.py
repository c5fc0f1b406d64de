"""Preparation and batching of labelled examples."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from priceloom.defaults import DEFAULT_MODEL_KEY
from priceloom.functions.numbers import all_finite
from priceloom.operators.slicing import SlicedOrder, number_rows
from priceloom.schemas import EXAMPLE_COLUMNS, FEATURES, LABEL

# Labelled files come in sets of three with these suffixes; "all" contains the lines of both "train" and "test".
FILE_SPLITS = ("all", "train", "test")


def fill_default_model_key(df: DataFrame) -> DataFrame:
    """Fill null model keys with the default model key."""
    return df.fillna({"model_key": DEFAULT_MODEL_KEY})


def filter_complete_examples(df: DataFrame, split_name: str | None = None) -> DataFrame:
    """Keep examples whose six features and label are all finite, optionally restricted to one split."""
    df = df.filter(all_finite(EXAMPLE_COLUMNS))
    return df if split_name is None else df.filter(F.col("split_name") == split_name)


def scaler_aggregates() -> list[Column]:
    """Return aggregates for a model's means and scales over complete examples. Constant columns get scale 1."""
    means = [f"avg({name})" for name in FEATURES]
    scales = {
        name: f"if(min({name}) < max({name}), stddev_samp({name}), 1D)"
        for name in (*FEATURES, LABEL)
    }
    return [
        F.expr(f"array({', '.join(means)})").alias("feature_means"),
        F.expr(f"array({', '.join(scales[name] for name in FEATURES)})").alias(
            "feature_scales"
        ),
        F.avg(LABEL).alias("label_mean"),
        F.expr(scales[LABEL]).alias("label_scale"),
    ]


def parse_split_name(file_name: Column) -> Column:
    """Extract ``all``, ``train`` or ``test`` from the file name suffix, or null if none matches."""
    return F.coalesce(
        *(F.when(file_name.endswith(f"_{split}.csv"), split) for split in FILE_SPLITS)
    )


def check_batch_size(batch_size: int | None) -> None:
    if not isinstance(batch_size, int) or batch_size <= 0:
        raise ValueError(f"batch_size must be a positive integer, not {batch_size!r}")


def assign_batches(df: DataFrame, order: SlicedOrder, batch_size: int) -> DataFrame:
    """Add a consecutive row number ``slot_no`` in the given order, and ``batch_no``. The last batch may be partial."""
    check_batch_size(batch_size)
    return number_rows(df, order, "slot_no").withColumn(
        "batch_no", F.expr(f"slot_no DIV {batch_size}")
    )


def build_shuffled_batches(
    examples: DataFrame, num_epochs: int, batch_size: int, seed: int
) -> DataFrame:
    """Concatenate `num_epochs` independently shuffled copies of the examples and assign them to batches.

    Each epoch is sorted by a hash of the seed, epoch number and ``row_id``, so order does not depend on partitioning.
    """
    if num_epochs < 1:
        raise ValueError(f"passes must be positive, not {num_epochs}")
    epochs_df = examples.withColumn(
        "pass_no", F.explode(F.sequence(F.lit(1), F.lit(num_epochs)))
    ).withColumn("lot", F.xxhash64(F.lit(seed), "pass_no", "row_id"))
    return assign_batches(
        epochs_df,
        SlicedOrder.measure(epochs_df, [], ["pass_no", "lot", "row_id"]),
        batch_size,
    ).drop("lot")
