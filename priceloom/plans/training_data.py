"""Jobs that prepare training data from labelled CSV files and labelled rows.

The CSV jobs read lines from the ``training_lines`` table, or from the files at `csv_path`.
Fields are parsed by position and header names are ignored. The file name suffix determines the split
(``all``, ``train`` or ``test``), unless `split_paths` provides an explicit path for each split.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from priceloom.defaults import BATCH_SIZE
from priceloom.learning.examples import (
    FILE_SPLITS,
    filter_complete_examples,
    build_shuffled_batches,
    parse_split_name,
    fill_default_model_key,
)
from priceloom.operators.csv_lines import LINE_KEY, parse_numbers_by_position
from priceloom.operators.statistics import column_stats, standardize
from priceloom.schemas import EXAMPLE, EXAMPLE_COLUMNS, FEATURES, LABEL
from priceloom.sources.published import ScreenedTable, with_validation_status
from priceloom.sources.warehouse import Warehouse

# A path per split, a single path for all splits, or None to read the training_lines table.
LabelledFiles = Mapping[str, str] | str | None


def load_training_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    csv_path: str | None = None,
) -> DataFrame:
    """Append new labelled files to ``loaded_examples``, quarantining invalid lines.

    Previously loaded lines are skipped. Returns all non-blank lines in the table with their status.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    table = ScreenedTable(spark, warehouse.output_path("loaded_examples"))
    lines = warehouse.read_lines("training_lines", csv_path)
    if table.exists:
        lines = lines.join(table.read(), list(LINE_KEY), "left_anti")
    table.append(_validate_examples(lines))
    return (
        table.read()
        .filter(F.col("status") != "blank")
        .select(*LINE_KEY, "status", *EXAMPLE_COLUMNS)
    )


def load_training_csv_with_defaults(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    csv_path: str | None = None,
    schema: StructType = EXAMPLE,
    defaults: Mapping[str, float] | None = None,
    label: str = LABEL,
) -> DataFrame:
    """Parse each line into a feature vector and a label, filling empty fields from `defaults` or with 0.

    Publishes ``decoded_examples``, quarantining lines with the wrong field count or an unparseable field.
    """
    feature_columns = _get_feature_columns(label, schema.names)
    if unknown_columns := set(defaults or ()) - set(schema.names):
        raise ValueError(
            f"defaults name columns that are not in the schema: {sorted(unknown_columns)}"
        )
    warehouse = Warehouse(spark, data_dir, output_dir)
    parsed_lines = (
        parse_numbers_by_position(
            warehouse.read_lines("training_lines", csv_path), schema
        )
        .withColumn(
            "defaulted_fields",
            F.expr(" + ".join(f"int(`{name}` IS NULL)" for name in schema.names)),
        )
        .fillna({**dict.fromkeys(schema.names, 0), **(defaults or {})})
    )
    is_valid = (F.col("field_count") == len(schema)) & F.col("status").isin(
        "ok", "incomplete"
    )
    table = ScreenedTable(spark, warehouse.output_path("decoded_examples"))
    table.replace(with_validation_status(parsed_lines, is_valid, ["line_text"]))
    return table.accepted().select(
        *LINE_KEY,
        F.array(*feature_columns).alias("features"),
        F.col(label).alias("label"),
        "defaulted_fields",
    )


def prepare_training_data(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    csv_path: str | None = None,
    split_paths: Mapping[str, str] | None = None,
    label: str = LABEL,
) -> DataFrame:
    """Return the train and test examples, standardized with statistics from the ``*_all.csv`` files.

    Publishes the statistics as ``training_statistics`` so that later input can be scaled the same way.
    """
    feature_columns = _get_feature_columns(label, EXAMPLE_COLUMNS)
    warehouse = Warehouse(spark, data_dir, output_dir)
    examples = read_labelled_files(warehouse, split_paths or csv_path)
    stats_table = warehouse.output_table("training_statistics")
    stats_table.replace(
        column_stats(examples.filter(F.col("split_name") == "all"), EXAMPLE_COLUMNS)
    )
    standardized = standardize(
        examples.filter(F.col("split_name").isin("train", "test")), stats_table.read()
    )
    return standardized.select(
        *LINE_KEY, "split_name", *feature_columns, F.col(label).alias("label")
    )


def training_column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the counts, mean and sample standard deviation of each feature and the label, per model key.

    Use this to find keys with too few, missing or constant values before training per-key models.
    """
    examples = fill_default_model_key(Warehouse(spark, data_dir).read("training_rows"))
    return column_stats(examples, EXAMPLE_COLUMNS, ["model_key"])


def shuffled_training_batches(
    spark: SparkSession,
    data_dir: str,
    *,
    passes: int = 2,
    batch_size: int = BATCH_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Shuffle the training examples for each of `passes` epochs and split them into batches.

    Intended for external trainers. Epochs are concatenated, so only the last batch may be partial.
    The same seed produces the same order on any cluster.
    """
    examples = filter_complete_examples(
        Warehouse(spark, data_dir).read("training_rows"), "train"
    )
    return build_shuffled_batches(examples, passes, batch_size, seed).select(
        "row_id",
        "pass_no",
        "slot_no",
        "batch_no",
        F.array(*FEATURES).alias("features"),
        F.col(LABEL).alias("label"),
    )


def read_labelled_files(warehouse: Warehouse, files: LabelledFiles) -> DataFrame:
    """Parse the labelled files once into ``labelled_examples`` and return the valid rows with their ``split_name``.

    Invalid lines are quarantined in the same table with their raw text.
    """
    if not isinstance(files, Mapping):
        sources = [(files, parse_split_name(F.col("file_name")))]
    elif files.keys() <= set(FILE_SPLITS):
        sources = [(path, F.lit(split)) for split, path in files.items()]
    else:
        raise ValueError(
            f"split_paths may name only {FILE_SPLITS}, not {sorted(files)}"
        )
    example_dfs = (
        _validate_examples(warehouse.read_lines("training_lines", path)).withColumn(
            "split_name", split
        )
        for path, split in sources
    )
    table = ScreenedTable(warehouse.spark, warehouse.output_path("labelled_examples"))
    table.replace(reduce(DataFrame.unionByName, example_dfs))
    return table.accepted()


def _validate_examples(lines: DataFrame) -> DataFrame:
    return with_validation_status(
        parse_numbers_by_position(lines, EXAMPLE).drop("field_count"),
        F.col("status") == "ok",
        ["line_text"],
    )


def _get_feature_columns(label: str, columns: Sequence[str]) -> list[str]:
    if label not in columns:
        raise ValueError(f"the label must be one of {list(columns)}, not {label!r}")
    return [name for name in columns if name != label]
