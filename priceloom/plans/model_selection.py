"""Model selection jobs: linear baseline, hyperparameter tuning and cross-validation."""

import logging
from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from priceloom.learning.evaluation import model_errors, squared_error
from priceloom.learning.examples import filter_complete_examples, scaler_aggregates
from priceloom.learning.linear import fit_linear
from priceloom.learning.scoring import PREDICTION_COL, pack_model, predict_by_row
from priceloom.learning.training import TrainingSettings, fit_variants
from priceloom.plans.training import FULL_TRAINING
from priceloom.runtime.inline import collect_to_local_df, create_empty_df
from priceloom.runtime.scratch import materialize
from priceloom.schemas import LABEL, MODEL_COLUMNS
from priceloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Hold out one in every N training examples as the validation set for hyperparameter tuning.
_VALIDATION_INTERVAL = 5


def fit_linear_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares baseline for the networks. Return its coefficients and test MSE on unscaled prices."""
    examples = Warehouse(spark, data_dir).read("training_rows")
    model = fit_linear(filter_complete_examples(examples, "train"))
    if model is None:
        return create_empty_df(
            spark,
            "term string, coefficient double, train_rows long, test_rows long, test_mse double",
        )
    terms = {"intercept": model.intercept, **model.coefficients}
    return (
        filter_complete_examples(examples, "test")
        .withColumn(PREDICTION_COL, model.prediction())
        .agg(F.count("*").alias("test_rows"), F.avg(squared_error()).alias("test_mse"))
        .select(
            F.explode(
                F.map_from_arrays(F.lit(list(terms)), F.lit(list(terms.values())))
            ).alias("term", "coefficient"),
            F.lit(model.train_rows).cast("long").alias("train_rows"),
            "test_rows",
            "test_mse",
        )
    )


def tune_regressor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    learning_rates: Sequence[float] = (0.01, 0.1),
    l1_strengths: Sequence[float] = (0.001, 0.1),
    settings: TrainingSettings = FULL_TRAINING,
) -> DataFrame:
    """Grid-search learning rate and L1 strength, training the networks in parallel and comparing validation MSE.

    The best model is published with its hyperparameters as ``tuned_model``.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    keys = ["learning_rate", "l1_strength"]
    param_grid = [
        F.struct(
            F.lit(float(rate)).alias("learning_rate"),
            F.lit(float(strength)).alias("l1_strength"),
        )
        for rate, strength in sorted(set(product(learning_rates, l1_strengths)))
    ]

    def explode_grid(df: DataFrame) -> DataFrame:
        return df.select("*", F.inline(F.array(*param_grid)))

    examples = filter_complete_examples(
        warehouse.read("training_rows"), "train"
    ).withColumnRenamed("row_id", "example_id")
    is_validation = F.col("example_id") % _VALIDATION_INTERVAL == 0
    train_df = examples.filter(~is_validation)
    scaler_stats = train_df.agg(
        F.count("*").alias("train_rows"), *scaler_aggregates()
    ).filter(F.col("train_rows") > 0)
    models = collect_to_local_df(
        fit_variants(
            train_df, collect_to_local_df(explode_grid(scaler_stats)), keys, settings
        )
    )

    broadcast_models = F.broadcast(models.select(*keys, "label_scale", pack_model()))
    metrics = model_errors(
        explode_grid(examples.filter(is_validation)).join(broadcast_models, keys),
        by=keys,
    )
    results = collect_to_local_df(
        models.join(metrics, keys, "left").select(
            *keys,
            F.zeroifnull("rows").alias("validation_rows"),
            F.col("mse").alias("validation_mse"),
            (
                F.row_number().over(Window.orderBy(F.asc_nulls_last("mse"), *keys)) == 1
            ).alias("is_best"),
            *MODEL_COLUMNS,
        )
    )
    warehouse.output_table("tuned_model").replace(
        results.filter("is_best").drop("is_best")
    )
    return results


def cross_validate_regressor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    folds: int = 5,
    settings: TrainingSettings = FULL_TRAINING,
) -> DataFrame:
    """Return out-of-fold predictions, fitting each fold's network and scaler on the other folds only.

    All folds train in parallel. Each fold's MSE is logged and published as ``fold_errors``.
    """
    if folds < 2:
        raise ValueError(f"cross-validation needs at least two folds, not {folds}")
    warehouse = Warehouse(spark, data_dir, output_dir)
    examples = filter_complete_examples(warehouse.read("training_rows")).withColumns(
        {
            "fold_no": F.pmod("row_id", F.lit(folds)).cast("int"),
            "example_id": F.col("row_id"),
        }
    )
    fitted_models = fit_variants(
        examples, _compute_fold_stats(examples, folds), ["held_out_fold"], settings
    )
    models = collect_to_local_df(
        fitted_models.select(F.col("held_out_fold").alias("fold_no"), pack_model())
    )
    scored_df = predict_by_row(examples.join(F.broadcast(models), "fold_no", "left"))
    predictions = materialize(
        scored_df.select("row_id", "fold_no", LABEL, PREDICTION_COL)
    )

    metrics = warehouse.output_table("fold_errors")
    metrics.replace(
        predictions.groupBy("fold_no").agg(
            F.count("*").alias("rows"), F.avg(squared_error()).alias("mse")
        )
    )
    for fold in sorted(metrics.read().collect()):
        log.info(
            "Fold %d: mean squared error %s over %d examples",
            fold.fold_no,
            fold.mse,
            fold.rows,
        )
    return predictions


def _compute_fold_stats(examples: DataFrame, folds: int) -> DataFrame:
    """Compute each fold's scaler statistics from the other folds.

    All folds share the same training shards, so ``train_rows`` is the total example count for every fold.
    """
    other_folds = F.explode(F.array_remove(F.lit(list(range(folds))), F.col("fold_no")))
    fold_stats = collect_to_local_df(
        examples.withColumn("held_out_fold", other_folds)
        .groupBy("held_out_fold")
        .agg(F.count("*").alias("rows"), *scaler_aggregates())
    )
    example_count = sum(stats.rows for stats in fold_stats.collect()) // (folds - 1)
    return fold_stats.withColumn("train_rows", F.lit(example_count).cast("long"))
