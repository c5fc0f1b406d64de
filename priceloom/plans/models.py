"""Jobs that register and evaluate saved models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from priceloom.defaults import BATCH_SIZE, DEFAULT_MODEL_KEY, PROBE_FEATURES
from priceloom.learning.evaluation import model_errors, squared_error
from priceloom.learning.examples import (
    check_batch_size,
    filter_complete_examples,
    assign_batches,
    fill_default_model_key,
)
from priceloom.learning.scoring import pack_model, predict, predict_by_row
from priceloom.learning.versions import join_by_product_key, join_all_model_versions
from priceloom.operators.joins import lookup_join
from priceloom.operators.slicing import SlicedOrder
from priceloom.runtime.inline import create_empty_df
from priceloom.runtime.scratch import materialize
from priceloom.schemas import FEATURES
from priceloom.sources.model_store import ModelStore
from priceloom.sources.warehouse import Warehouse


def register_model_versions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Register the exported models in the model store and verify that each loads by scoring a probe product.

    Returns every version read back from the store, with its previous version and whether it is current for
    its key. Existing versions are left unchanged, so the job is idempotent.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    store = ModelStore(warehouse)
    store.register(warehouse.read_input("saved_models"))
    stored_models = store.registered.read()
    probe_columns = [
        F.lit(value).alias(name)
        for name, value in zip(FEATURES, PROBE_FEATURES, strict=True)
    ]
    scored = predict_by_row(
        stored_models.select(
            "model_key", "model_version", pack_model(), *probe_columns
        ),
        name="probe_price",
    )
    ordering = SlicedOrder.measure(stored_models, ["model_key"], ["model_version"])
    version_history = ordering.with_next(
        ordering.with_previous(scored, "model_version", "previous_version"),
        "model_version",
        "next",
    )
    return version_history.select(
        "model_key",
        "model_version",
        "previous_version",
        F.col("next").isNull().alias("is_current"),
        "probe_price",
    )


def resolve_product_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each product's model key and current version, falling back to the default model.

    A product-specific key must equal the product id's decimal string exactly, so product 0 does not match ``0000``.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    version_summary = (
        ModelStore(warehouse)
        .versions()
        .groupBy("model_key")
        .agg(
            F.max("model_version").alias("model_version"),
            F.count("*").alias("version_count"),
        )
    )
    return join_by_product_key(warehouse.read("products"), version_summary).select(
        "product_id",
        "own_model",
        "model_key",
        "model_version",
        F.zeroifnull("version_count").alias("version_count"),
    )


def evaluate_saved_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate each saved version on its key's test examples, with ``mse`` standardized and ``rmse`` in price units.

    Versions of the same key may have different scales, so compare them by ``rmse``. Both metrics are null for a
    key without test examples.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    models = ModelStore(warehouse).versions()
    examples = fill_default_model_key(
        filter_complete_examples(warehouse.read_spread("training_rows"), "test")
    )
    key_columns = ["model_key", "model_version"]
    evaluated = models.join(
        model_errors(join_all_model_versions(examples, models), by=key_columns),
        key_columns,
        "left",
    )
    latest_versions = models.groupBy("model_key").agg(
        F.max("model_version").alias("newest")
    )
    is_current = (F.col("model_version") == F.col("newest")).alias("is_current")
    return lookup_join(evaluated, latest_versions, "model_key").select(
        *key_columns, is_current, F.zeroifnull("rows").alias("test_rows"), "mse", "rmse"
    )


def restore_better_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    min_test_rows: int = 0,
    min_gain: float = 0.05,
) -> DataFrame:
    """Roll back each key to its best version if that reduces test error by more than the fraction `min_gain`.

    Stored versions are immutable, so the better model is re-registered as the key's latest version.
    Versions are compared by RMSE in price units. Keys with no test examples, or fewer than `min_test_rows`, are skipped.
    """
    if not 0 < min_gain < 1:
        raise ValueError(f"min_gain must lie between 0 and 1, not {min_gain}")
    store = ModelStore(Warehouse(spark, data_dir, output_dir))
    rmse_and_version = F.struct("rmse", "model_version")
    rollbacks = materialize(
        evaluate_saved_models(spark, data_dir, output_dir)
        .filter((F.col("test_rows") >= min_test_rows) & F.col("rmse").isNotNull())
        .groupBy("model_key")
        .agg(
            F.max_by(rmse_and_version, "model_version").alias("current"),
            F.min(rmse_and_version).alias("best"),
        )
        .filter(F.col("best.rmse") < (1 - min_gain) * F.col("current.rmse"))
        .select(
            "model_key",
            F.col("current.model_version").alias("replaced_version"),
            F.col("current.rmse").alias("replaced_rmse"),
            "best.model_version",
            "best.rmse",
        )
    )
    models_to_restore = store.versions().join(
        rollbacks, ["model_key", "model_version"], "left_semi"
    )
    store.register(
        models_to_restore.withColumn(
            "model_version", F.lit(store.next_version()).cast("long")
        )
    )
    return rollbacks


def evaluation_batch_losses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_key: str = DEFAULT_MODEL_KEY,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Compute a model's sum of standardized squared errors for each consecutive batch of test examples.

    Batches are ordered by ``row_id``, so a contiguous range of bad examples shows up as consecutive high losses.
    """
    check_batch_size(batch_size)
    warehouse = Warehouse(spark, data_dir, output_dir)
    model = ModelStore(warehouse).load(model_key)
    examples = filter_complete_examples(warehouse.read("training_rows"), "test")
    losses = predict(examples, model).select(
        "row_id", squared_error(model.label_scale if model else 1.0).alias("loss")
    )
    return (
        assign_batches(
            losses, SlicedOrder.measure(examples, [], ["row_id"]), batch_size
        )
        .groupBy("batch_no")
        .agg(
            F.count("*").alias("row_count"),
            F.min("row_id").alias("first_row_id"),
            F.max("row_id").alias("last_row_id"),
            F.sum("loss").alias("loss"),
        )
    )


def feature_importance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_key: str = DEFAULT_MODEL_KEY,
) -> DataFrame:
    """Compute a model's test error with each feature in turn replaced by its mean, in a single pass.

    The more ``masked_mse`` exceeds ``base_mse``, the more the model relies on that feature.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    model = ModelStore(warehouse).load(model_key)
    if model is None:
        return create_empty_df(
            spark,
            "feature_name string, test_rows long, base_mse double, masked_mse double",
        )
    masked_feature = F.col("hidden")
    error = F.col("error")
    masked_columns = {
        name: F.when(masked_feature == name, mean).otherwise(F.col(name))
        for name, mean in zip(FEATURES, model.feature_means, strict=True)
    }
    masked_examples = (
        filter_complete_examples(warehouse.read("training_rows"), "test")
        .withColumn("hidden", F.explode(F.lit(["nothing", *FEATURES])))
        .withColumns(masked_columns)
    )
    masked_metrics = [
        F.struct(
            F.lit(name).alias("feature_name"),
            F.avg(F.when(masked_feature == name, error)).alias("masked_mse"),
        )
        for name in FEATURES
    ]
    return (
        predict(masked_examples, model)
        .withColumn("error", squared_error(model.label_scale))
        .agg(
            F.count_if(masked_feature == "nothing").alias("test_rows"),
            F.avg(F.when(masked_feature == "nothing", error)).alias("base_mse"),
            F.array(*masked_metrics).alias("masked"),
        )
        .filter(F.col("test_rows") > 0)
        .select("test_rows", "base_mse", F.inline("masked"))
        .select("feature_name", "test_rows", "base_mse", "masked_mse")
    )
