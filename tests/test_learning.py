"""Tests for neural network computations, SQL scoring and distributed training."""

import math
import re
from dataclasses import asdict, replace

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import functions as F

from priceloom.learning.estimator import PriceRegressor
from priceloom.learning.examples import filter_complete_examples, scaler_aggregates
from priceloom.learning.model import PriceModel
from priceloom.learning.network import (
    build_design_matrix,
    initialize_weights,
    get_layer_views,
    loss_and_gradient,
    proximal_adagrad_step,
)
from priceloom.learning.online import update_online_state
from priceloom.learning.scoring import pack_model, predict, predict_by_row
from priceloom.learning.tasks import PADDING_INDEX, sample_batch_indices
from priceloom.learning.training import TrainingSettings, fit_model, fit_networks
from priceloom.runtime.inline import from_columns
from priceloom.runtime.scratch import materialize
from priceloom.schemas import EXAMPLE, EXAMPLE_COLUMNS
from priceloom.sources.warehouse import Warehouse
from tests.tables import (
    to_example_matrix,
    compute_linear_mse,
    compute_network_mse,
    compute_network_output,
    random_model,
)


def create_examples_df(spark, values):
    return from_columns(
        spark,
        dict(zip(EXAMPLE_COLUMNS, np.transpose(values).tolist(), strict=True)),
        EXAMPLE,
    )


def as_matrix(examples_df):
    return to_example_matrix(examples_df.toArrow().to_pylist())


@pytest.fixture
def splits(spark, medium_shop):
    examples_df = (
        Warehouse(spark, medium_shop)
        .read("training_rows")
        .withColumnRenamed("row_id", "example_id")
    )
    return filter_complete_examples(examples_df, "train"), filter_complete_examples(
        examples_df, "test"
    )


def test_gradient_matches_finite_differences():
    design = build_design_matrix(
        np.random.default_rng(0).normal(size=(50, 7)), np.zeros(7), np.ones(7)
    )
    weights, eps = random_model(0).weights, 1e-6
    numerical_gradient = [
        (
            loss_and_gradient(weights + delta, design)[0]
            - loss_and_gradient(weights - delta, design)[0]
        )
        / (2 * eps)
        for delta in eps * np.eye(len(weights))
    ]
    assert loss_and_gradient(weights, design)[1] == pytest.approx(
        numerical_gradient, abs=1e-5
    )


def test_stacked_networks_with_padded_batches_match_individual_gradients():
    designs = [
        build_design_matrix(
            np.random.default_rng(num_rows).normal(size=(num_rows, 7)), 0, 1
        )
        for num_rows in (1, 9, 20)
    ]
    weights = np.array([random_model(seed).weights for seed in range(3)])
    padded = np.array(
        [np.pad(design, [(0, 20 - len(design)), (0, 0)]) for design in designs]
    )
    for model_weights, design, loss, gradient in zip(
        weights, designs, *loss_and_gradient(weights, padded), strict=True
    ):
        assert np.r_[loss, gradient] == pytest.approx(
            np.r_[loss_and_gradient(model_weights, design)]
        )


def test_proximal_adagrad_step_matches_manual_calculation():
    weights = np.array([1.0, -1.0, 0.09])
    accumulators = np.full(3, 9.0)
    proximal_adagrad_step(
        weights, accumulators, np.full(3, 4.0), learning_rate=0.1, l1_strength=1.0
    )
    assert accumulators.tolist() == [25.0] * 3
    assert weights == pytest.approx([0.9, -1.06, 0.0])


def test_initial_network_has_191_parameters_and_zero_biases():
    weights = initialize_weights(seed=0)
    assert len(weights) == 191
    for layer, fan_sum in zip(get_layer_views(weights), (16, 20, 11), strict=True):
        assert not layer[-1].any() and 0 < np.abs(layer).max() <= math.sqrt(6 / fan_sum)


@pytest.mark.parametrize(
    ("rows", "steps", "expected_batches"),
    [(1000, 2, 8), (1000, 20, 20), (3, 4, 4), (0, 4, 0)],
)
def test_batch_sampling_fills_batches_and_covers_examples_evenly(
    rows, steps, expected_batches
):
    batches = [
        batch[batch != PADDING_INDEX]
        for batch in sample_batch_indices(
            np.arange(rows), 128, steps, np.random.default_rng(0)
        )
    ]
    assert [len(batch) for batch in batches] == [min(rows, 128)] * expected_batches
    if rows:
        sample_counts = np.bincount(np.concatenate(batches), minlength=rows)
        assert sample_counts.min() >= max(1, sample_counts.max() - 1)


def test_sql_scoring_matches_numpy_and_propagates_missing_values(spark):
    model = random_model(1)
    values = np.random.default_rng(1).normal(model.means, 3 * model.scales, (200, 7))
    expected = compute_network_output(asdict(model), values[:, :-1]).tolist()
    assert model.price(values[-1, :-1]) == pytest.approx(expected[-1])
    values = values.astype(object)
    for i, missing in enumerate([None, math.nan, math.inf, -math.inf] * 6):
        values[i, i // 4], expected[i] = missing, None
    examples_df = create_examples_df(spark, values)
    with_model_df = examples_df.withColumn(
        "model", model.to_frame(spark).select(pack_model()).scalar()
    )
    for scored_df in (predict(examples_df, model), predict_by_row(with_model_df)):
        assert [row.predicted_price for row in scored_df.collect()] == pytest.approx(
            expected, abs=1e-11
        )


@pytest.mark.parametrize(
    "wrong",
    [{"batch_size": 0}, {"batch_size": None}, {"steps": 0}, {"l1_strength": -1.0}],
)
def test_rejects_invalid_training_settings(wrong):
    with pytest.raises(ValueError, match=next(iter(wrong))):
        TrainingSettings(**wrong)


def test_training_depends_on_seed_but_not_partitioning(splits):
    train_df, _ = splits
    settings = TrainingSettings(steps=90)
    weights = fit_model(train_df, train_df, settings).weights
    assert fit_model(
        train_df.repartition(7), train_df.repartition(3), settings
    ).weights == pytest.approx(weights, abs=1e-6)
    assert fit_model(
        train_df, train_df, replace(settings, seed=1)
    ).weights != pytest.approx(weights, abs=1e-2)


def test_multi_model_training_matches_single_model_training(splits):
    train_df, _ = splits
    train_df = train_df.dropna(subset="model_key")
    settings = TrainingSettings(phases=1)
    model_specs_df = (
        train_df.groupBy("model_key")
        .agg(F.count("*").alias("train_rows"), *scaler_aggregates())
        .withColumn("steps", 5 + F.col("train_rows") % 20)
    )
    model_rows = sorted(
        fit_networks(train_df, model_specs_df, ["model_key"], settings).collect(),
        key=lambda row: row.train_rows,
    )
    for row in model_rows[0], model_rows[len(model_rows) // 2], model_rows[-2]:
        single_spec_df = model_specs_df.filter(F.col("model_key") == row.model_key)
        (single_model_row,) = fit_networks(
            train_df, single_spec_df, ["model_key"], settings
        ).collect()
        assert PriceModel.from_row(single_model_row).weights == pytest.approx(
            PriceModel.from_row(row).weights, abs=1e-5
        )


def test_sharded_training_outperforms_linear_baseline(splits):
    train_df, test_df = splits
    model = fit_model(train_df, train_df, TrainingSettings(max_shard_rows=400))
    assert compute_network_mse(
        asdict(model), as_matrix(test_df)
    ) < 0.5 * compute_linear_mse(as_matrix(train_df), as_matrix(test_df))


def test_example_in_any_shard_affects_single_training_step(splits):
    train_df, _ = splits
    settings = TrainingSettings(steps=1, phases=1)
    weights = fit_model(train_df, train_df, settings).weights
    for example_id in train_df.agg(F.min("example_id"), F.max("example_id")).first():
        label = F.when(F.col("example_id") == example_id, 5000.0).otherwise(
            F.col("target_price")
        )
        assert fit_model(
            train_df.withColumn("target_price", label), train_df, settings
        ).weights != pytest.approx(weights)


def test_training_runs_configured_steps_for_any_size_and_shuffles_examples_once(spark):
    synthetic_columns = {
        name: F.xxhash64("id", F.lit(name)) / 1e18 for name in EXAMPLE_COLUMNS
    }
    model_key = (
        F.when(F.col("id") < 10, "a").when(F.col("id") < 3010, "b").otherwise("c")
    )
    examples_df = spark.range(33_010).withColumns(
        {"model_key": model_key, "example_id": F.col("id"), **synthetic_columns}
    )
    model_specs_df = materialize(
        examples_df.groupBy("model_key").agg(
            F.count("*").alias("train_rows"), *scaler_aggregates()
        )
    )
    trained_df = fit_networks(
        examples_df, model_specs_df, ["model_key"], TrainingSettings(steps=100)
    )
    assert {row.train_rows: row.steps_taken for row in trained_df.collect()} == {
        10: 100,
        3000: 100,
        30_000: 100,
    }
    plan = trained_df._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"ReusedExchange .*example_id", plan)) == 2


def test_rejects_empty_training_set(splits):
    train_df, _ = splits
    with pytest.raises(ValueError, match="no complete examples"):
        fit_model(train_df.limit(0), train_df, TrainingSettings())


def test_online_learning_maintains_exact_statistics_and_handles_small_batches(splits):
    train_df, test_df = splits
    min_id, max_id = train_df.agg(F.min("example_id"), F.max("example_id")).first()
    state, id_col = None, F.col("example_id")
    for batch_filter in (
        id_col == min_id,
        id_col < min_id,
        (id_col > min_id) & (id_col < max_id),
        id_col == max_id,
    ):
        state = update_online_state(
            train_df.filter(batch_filter), state, TrainingSettings(steps=1500, phases=2)
        )
    values = as_matrix(train_df)
    assert state.model.means == pytest.approx(values.mean(axis=0))
    assert state.model.scales == pytest.approx(values.std(axis=0, ddof=1))
    assert compute_network_mse(
        asdict(state.model), as_matrix(test_df)
    ) < 0.5 * compute_linear_mse(values, as_matrix(test_df))


def test_online_learning_is_robust_to_outlier_in_final_batch(spark, splits):
    train_df, test_df = splits
    # Synthetic outlier, far outside the range of the training data.
    outlier_df = create_examples_df(
        spark, [[450, 0.5, 0.8, 0.8, 0.5, 267, 657.5]]
    ).withColumn("example_id", F.lit(0).cast("long"))
    state, mse_history = None, []
    for batch_df in (
        train_df.filter("example_id % 2 = 0"),
        train_df.filter("example_id % 2 = 1"),
        outlier_df,
    ):
        state = update_online_state(
            batch_df, state, TrainingSettings(steps=1500, phases=2)
        )
        mse_history.append(compute_network_mse(asdict(state.model), as_matrix(test_df)))
    assert mse_history[-1] < min(
        1.2 * mse_history[-2],
        0.5 * compute_linear_mse(as_matrix(train_df), as_matrix(test_df)),
    )


def test_regressor_supports_ml_pipeline_save_and_load(splits, out):
    train_df, test_df = splits
    regressor = PriceRegressor(labelCol="chosen", predictionCol="guess", maxIter=1500)
    pipeline_model = Pipeline(stages=[regressor]).fit(
        train_df.withColumnRenamed("target_price", "chosen")
    )
    pipeline_model.save(out)
    mse_df = (
        PipelineModel.load(out)
        .transform(test_df)
        .agg(F.avg(F.pow(F.col("guess") - F.col("target_price"), 2)))
    )
    mse = mse_df.first()[0]
    assert mse == pytest.approx(
        compute_network_mse(asdict(pipeline_model.stages[0].model), as_matrix(test_df))
    )
    assert mse < 0.5 * compute_linear_mse(as_matrix(train_df), as_matrix(test_df))
