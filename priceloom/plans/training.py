"""Jobs that train price models and save them in the model store."""

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from priceloom.defaults import DEFAULT_MODEL_KEY, PROBE_FEATURES, SELECTION_LIMIT
from priceloom.learning.evaluation import model_errors, standardized_mse
from priceloom.learning.examples import (
    FILE_SPLITS,
    filter_complete_examples,
    scaler_aggregates,
    fill_default_model_key,
)
from priceloom.learning.model import PriceModel
from priceloom.learning.refinement import FineTuningState, fine_tune
from priceloom.learning.scoring import PREDICTION_COL, predict
from priceloom.learning.training import TrainingSettings, fit_networks, fit_single
from priceloom.learning.versions import join_all_model_versions
from priceloom.operators.csv_lines import LINE_KEY
from priceloom.plans.repricing import reprice_recent_products
from priceloom.plans.training_data import LabelledFiles, read_labelled_files
from priceloom.runtime.inline import collect_to_local_df, from_columns
from priceloom.runtime.scratch import materialize
from priceloom.schemas import MODEL_COLUMNS
from priceloom.shop.requests import (
    deduplicate_requests,
    filter_requests_with_caller_price,
    get_items_with_caller_price,
)
from priceloom.sources.journal import Journal
from priceloom.sources.model_store import ModelStore
from priceloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

FULL_TRAINING = TrainingSettings()
SHORT_TRAINING = TrainingSettings(steps=1500)
FINE_TUNING = TrainingSettings(steps=20)

# Trial models use a separate key so that they never become the default model.
TRIAL_MODEL_KEY = "1"


@dataclass(frozen=True)
class TrainingReport:
    """A model trained on the labelled files, with its row counts and standardized test MSE."""

    model: PriceModel
    train_rows: int
    test_rows: int
    test_mse: float | None


def train_and_register(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    csv_path: str | None = None,
    split_paths: Mapping[str, str] | None = None,
    model_key: str = DEFAULT_MODEL_KEY,
    settings: TrainingSettings = FULL_TRAINING,
) -> DataFrame:
    """Train a model, register it as the current version for `model_key`, and return it with its test MSE.

    The network is trained on ``*_train.csv``, standardized with statistics from ``*_all.csv``, and
    evaluated on ``*_test.csv``. Invalid lines are quarantined in ``labelled_examples``, and the job fails
    if any of the three splits has no valid lines. The previous version stays current until the new one is
    fully written. `split_paths` sets explicit paths for ``all``, ``train`` and ``test``, ignoring file suffixes.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    report = _train_from_files(warehouse, split_paths or csv_path, settings)
    store = ModelStore(warehouse)
    store.save(report.model, model_key, store.next_version(model_key))
    return store.registered.read_last_write().select(
        "model_key",
        "model_version",
        F.lit(report.train_rows).cast("long").alias("train_rows"),
        F.lit(report.test_rows).cast("long").alias("test_rows"),
        F.lit(report.test_mse).alias("test_mse"),
        *MODEL_COLUMNS,
    )


def train_and_spot_check(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    csv_path: str | None = None,
    split_paths: Mapping[str, str] | None = None,
    model_key: str = TRIAL_MODEL_KEY,
    settings: TrainingSettings = SHORT_TRAINING,
) -> DataFrame:
    """Train and save a quick trial model, and return its predictions alongside caller-supplied prices.

    Use this to try a batch size or step count before a full training run. Caller prices are used only
    for comparison, never for training.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    model = _train_from_files(
        warehouse, split_paths or csv_path, settings, required=("all", "train")
    ).model
    store = ModelStore(warehouse)
    store.save(model, model_key, store.next_version(model_key))
    items = get_items_with_caller_price(
        deduplicate_requests(
            filter_requests_with_caller_price(warehouse.read("price_requests"))
        )
    )
    return predict(items, model).select(
        "request_id", "item_no", "caller_price", PREDICTION_COL
    )


def retrain_and_reprice(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    csv_path: str | None = None,
    split_paths: Mapping[str, str] | None = None,
    model_key: str = DEFAULT_MODEL_KEY,
    settings: TrainingSettings = FULL_TRAINING,
    limit: int = SELECTION_LIMIT,
) -> DataFrame:
    """Train and register a new model, then use it to reprice recently traded products.

    The target version is recorded in the journal first. An interrupted run resumes with the same
    version and skips training if that version is already registered.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    store = ModelStore(warehouse)
    journal = Journal(spark, warehouse.progress_path("retraining", model_key))
    if not journal.last or journal.last["finished"]:
        journal.record(
            {"model_version": store.next_version(model_key), "finished": False}
        )
    version = journal.last["model_version"]
    if not store.has_registered(model_key, version):
        store.save(
            _train_from_files(warehouse, split_paths or csv_path, settings).model,
            model_key,
            version,
        )
    prices = reprice_recent_products(
        spark,
        data_dir,
        warehouse.output_dir,
        model_key=model_key,
        model_version=version,
        limit=limit,
    )
    journal.record({"model_version": version, "finished": True})
    return prices.withColumns(
        {"model_key": F.lit(model_key), "model_version": F.lit(version).cast("long")}
    )


def continue_training(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_key: str = DEFAULT_MODEL_KEY,
    settings: TrainingSettings = FINE_TUNING,
    save_every: int = 5,
) -> DataFrame:
    """Fine-tune the current model for `model_key` with full-batch steps and return the loss after each step.

    Progress is checkpointed every `save_every` steps, and an interrupted run resumes from the last
    checkpoint. The fine-tuned model is saved as a new version.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    store = ModelStore(warehouse)
    journal = Journal(spark, warehouse.progress_path("refinement", model_key))
    if journal.last and not journal.last["finished"]:
        run_state = journal.last
    else:
        run_state = {
            "base": store.greatest_version(model_key),
            "target": store.next_version(model_key),
            "finished": False,
        }

    def save_checkpoint(progress: FineTuningState) -> None:
        if len(progress.losses) % save_every == 0:
            journal.record({**run_state, "progress": asdict(progress)})

    losses = []
    if base_model := store.load(model_key, run_state["base"]):
        examples = filter_complete_examples(warehouse.read("training_rows"), "train")
        resume_from = (
            FineTuningState(**run_state["progress"])
            if "progress" in run_state
            else None
        )
        tuned_model, losses = fine_tune(
            examples, base_model, settings, resume_from, save_checkpoint
        )
        if losses:
            store.save(tuned_model, model_key, run_state["target"])
            journal.record({"finished": True})
    return from_columns(
        spark,
        {"step_no": range(len(losses)), "loss": losses},
        "step_no int, loss double",
    )


def train_per_key(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: TrainingSettings = FULL_TRAINING,
    keys_per_wave: int = 5_000_000,
) -> DataFrame:
    """Train one model per key on that key's examples and register it as the key's current version.

    Keys are trained and saved in batches (waves). All waves in a run share one version number, so an
    interrupted run can resume by skipping the keys that are already registered.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    store = ModelStore(warehouse)
    journal = Journal(spark, warehouse.progress_path("training_per_key"))
    if not journal.last or journal.last["finished"]:
        journal.record({"model_version": store.next_version(), "finished": False})
    version = journal.last["model_version"]

    examples = fill_default_model_key(
        filter_complete_examples(warehouse.read("training_rows"))
    )
    train_examples = examples.filter(F.col("split_name") == "train").withColumnRenamed(
        "row_id", "example_id"
    )
    key_stats = materialize(_compute_stats_per_key(examples))
    pending_keys = key_stats.join(
        store.registered_as(version), "model_key", "left_anti"
    )
    num_waves = math.ceil(pending_keys.count() / keys_per_wave)
    for wave in range(num_waves):
        in_wave = F.pmod(F.xxhash64("model_key"), F.lit(num_waves)) == wave
        models = fit_networks(
            train_examples.filter(in_wave),
            pending_keys.filter(in_wave),
            ["model_key"],
            settings,
        )
        store.register(models.withColumn("model_version", F.lit(version).cast("long")))
    journal.record({"model_version": version, "finished": True})
    return _with_error_metrics(store.registered_as(version), examples)


def _train_from_files(
    warehouse: Warehouse,
    files: LabelledFiles,
    settings: TrainingSettings,
    required: Sequence[str] = FILE_SPLITS,
) -> TrainingReport:
    """Train on ``*_train.csv`` using scaler statistics from ``*_all.csv``, and evaluate on ``*_test.csv``."""
    examples = read_labelled_files(warehouse, files).withColumn(
        "example_id", F.xxhash64(*LINE_KEY)
    )
    split_stats = collect_to_local_df(
        examples.groupBy("split_name").agg(
            F.count("*").alias("rows"), *scaler_aggregates()
        )
    )
    row_counts = dict(split_stats.select("split_name", "rows").collect())
    if missing_suffixes := [
        f"_{name}.csv" for name in required if name not in row_counts
    ]:
        raise ValueError(
            f"no usable line in the files ending {' or '.join(missing_suffixes)}"
        )
    split = F.col("split_name")
    training_stats = split_stats.filter(split == "all").withColumn(
        "train_rows", F.lit(row_counts["train"]).cast("long")
    )
    model = PriceModel.from_row(
        fit_single(examples.filter(split == "train"), training_stats, settings)
    )
    test_mse = standardized_mse(examples.filter(split == "test"), model)
    log.info(
        "Trained on %d examples; standardized test error %s",
        row_counts["train"],
        test_mse,
    )
    log.info(
        "Spot check: features %s are priced at %.2f",
        PROBE_FEATURES,
        model.price(PROBE_FEATURES),
    )
    return TrainingReport(
        model, row_counts["train"], row_counts.get("test", 0), test_mse
    )


def _compute_stats_per_key(examples: DataFrame) -> DataFrame:
    """Compute the training row count and scaler statistics (over all splits) for each key with training data."""
    return (
        examples.groupBy("model_key")
        .agg(
            F.count_if(F.col("split_name") == "train").alias("train_rows"),
            *scaler_aggregates(),
        )
        .filter(F.col("train_rows") > 0)
    )


def _with_error_metrics(models: DataFrame, examples: DataFrame) -> DataFrame:
    """Return each model with the row count and standardized MSE for its key's train and test splits."""
    metrics = model_errors(
        join_all_model_versions(examples, models), by=["model_key", "split_name"]
    )
    pivot_columns = [
        F.max(F.when(F.col("split_name") == split, F.col(metric))).alias(
            f"{split}_{metric}"
        )
        for metric in ("rows", "mse")
        for split in ("train", "test")
    ]
    summary = metrics.groupBy("model_key").agg(*pivot_columns).fillna({"test_rows": 0})
    return summary.join(models.select("model_key", *MODEL_COLUMNS), "model_key")
