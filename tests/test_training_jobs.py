"""Tests for the training jobs: held-out accuracy, parity with NumPy, and recovery from interruptions."""

import logging
from collections import defaultdict
from dataclasses import asdict
from pathlib import Path

import numpy as np
import pytest

from priceloom.learning.examples import filter_complete_examples, build_shuffled_batches
from priceloom.learning.model import PriceModel
from priceloom.learning.network import build_design_matrix, loss_and_gradient
from priceloom.learning.training import TrainingSettings
from priceloom.plans import (
    model_selection,
    models,
    repricing,
    training,
    training_data,
    training_data_sql,
)
from priceloom.plans.requests_sql import UNPACK_PRICE_REQUESTS
from priceloom.schemas import FEATURES
from priceloom.sources.model_store import ModelStore
from priceloom.sources.published import PublishedTable
from priceloom.sources.warehouse import Warehouse
from priceloom.streaming.runner import Pace
from priceloom.streaming.training import stream_train_regressor
from tests.comparison import run_sql
from tests.tables import (
    to_example_matrix,
    compute_linear_mse,
    compute_network_mse,
    compute_network_output,
    read_rows,
    write_table,
)

FAST_TRAINING_SETTINGS = TrainingSettings(steps=30, phases=1)


def load_labelled_matrix(data_dir, split=None, keep=lambda row: True):
    rows = read_rows(data_dir, "training_rows")
    return to_example_matrix(
        [row for row in rows if split in (None, row["split_name"] or "") and keep(row)]
    )


def load_labelled_file_matrices(data_dir):
    lines = run_sql(
        data_dir, f"FROM ({training_data_sql.LOAD_TRAINING_CSV}) WHERE status = 'ok'"
    ).to_pylist()
    return [
        to_example_matrix(
            [line for line in lines if line["file_name"].endswith(f"_{split}.csv")]
        )
        for split in ("all", "train", "test")
    ]


def assert_scaler_fitted_on(row, values):
    model = PriceModel.from_row(row)
    stddevs = values.std(axis=0, ddof=1) if len(values) > 1 else 1.0
    assert model.means == pytest.approx(values.mean(axis=0))
    assert model.scales == pytest.approx(
        np.where(np.ptp(values, axis=0) > 0, stddevs, 1.0)
    )


def compute_mse(rows, label_col="target_price"):
    return np.mean([(row.predicted_price - row[label_col]) ** 2 for row in rows])


def test_train_and_register(spark, medium_shop, out, caplog):
    with caplog.at_level(logging.INFO, "priceloom"):
        (row,) = training.train_and_register(spark, medium_shop, out).collect()
    all_examples, train, test = load_labelled_file_matrices(medium_shop)
    assert (row.model_key, row.train_rows, row.test_rows) == (
        "0000",
        len(train),
        len(test),
    )
    assert_scaler_fitted_on(row, all_examples)
    assert row.test_mse * row.label_scale**2 == pytest.approx(
        compute_network_mse(row, test)
    )
    assert compute_network_mse(row, test) < 0.5 * compute_linear_mse(train, test)
    assert "test error" in caplog.text and "Spot check" in caplog.text

    store = ModelStore(Warehouse(spark, medium_shop, out))
    assert store.load("0000") == PriceModel.from_row(row)
    assert store.versions().count() == len(read_rows(medium_shop, "saved_models")) + 1


def test_interrupted_training_keeps_previous_model_current(
    spark, odd_shop, out, stop_at
):
    def load_current_model():
        return ModelStore(Warehouse(spark, odd_shop, out)).load("0000")

    previous_model = load_current_model()
    with stop_at("saved_models"):
        training.train_and_register(
            spark, odd_shop, out, settings=FAST_TRAINING_SETTINGS
        )
    assert load_current_model() == previous_model
    (row,) = training.train_and_register(
        spark, odd_shop, out, settings=FAST_TRAINING_SETTINGS
    ).collect()
    assert load_current_model() == PriceModel.from_row(row) != previous_model


def test_training_fails_when_split_has_no_valid_lines(spark, shop):
    texts = {
        "a_all.csv": "1,2,3,4,5,6,7",
        "a_train.csv": "1,2,3,4,5,6,7",
        "a_test.csv": "1,2,3",
    }
    data_dir = shop(
        training_lines=[
            {"file_name": name, "line_no": 2, "line_text": texts[name]}
            for name in texts
        ]
    )
    with pytest.raises(
        ValueError, match="no usable line in the files ending _test.csv"
    ):
        training.train_and_register(spark, data_dir)


def test_spot_check(spark, medium_shop, out, caplog):
    with caplog.at_level(logging.INFO, "priceloom"):
        rows = sorted(training.train_and_spot_check(spark, medium_shop, out).collect())
    items = run_sql(
        medium_shop,
        f"SELECT *, caller_price AS target_price FROM ({UNPACK_PRICE_REQUESTS}) ORDER BY 1, 2",
    )
    expected = to_example_matrix(items.to_pylist())
    model = asdict(ModelStore(Warehouse(spark, medium_shop, out)).load("1"))
    assert [row.predicted_price for row in rows] == pytest.approx(
        compute_network_output(model, expected[:, :-1])
    )
    _, train, test = load_labelled_file_matrices(medium_shop)
    assert compute_mse(rows, "caller_price") < 0.5 * compute_linear_mse(train, expected)
    (log_record,) = (
        record for record in caplog.records if "test error" in record.message
    )
    assert log_record.args[-1] * model["label_scale"] ** 2 == pytest.approx(
        compute_network_mse(model, test)
    )


def test_training_accepts_custom_split_paths(spark, shop, tmp_path):
    lines = [f"{i},1,1,1,1,1,{2 * i}" for i in range(5)]
    files = {
        "all": ("shop_clean.csv", lines),
        "train": ("a_test.csv", lines[:3]),
        "test": ("b.txt", lines[3:]),
    }
    for name, content in files.values():
        (tmp_path / name).write_text("\n".join(["header", *content]))
    paths = {split: str(tmp_path / name) for split, (name, _) in files.items()}
    (row,) = training.train_and_register(
        spark, shop(), split_paths=paths, settings=FAST_TRAINING_SETTINGS
    ).collect()
    assert (row.train_rows, row.test_rows, row.label_mean) == (3, 2, 4.0)
    with pytest.raises(ValueError, match="split_paths"):
        training_data.prepare_training_data(
            spark, shop(), split_paths={"validation": paths["test"]}
        )


def test_retrain_and_reprice_resumes_without_retraining(spark, odd_shop, out, stop_at):
    with stop_at("products"):
        training.retrain_and_reprice(
            spark, odd_shop, out, settings=FAST_TRAINING_SETTINGS
        )
    result_df = training.retrain_and_reprice(
        spark, odd_shop, out, settings=FAST_TRAINING_SETTINGS
    )
    assert PublishedTable(spark, f"{out}/labelled_examples").version == 1
    (model,) = PublishedTable(spark, f"{out}/saved_models").read().collect()
    assert {row.model_version for row in result_df.collect()} == {model.model_version}

    catalogue = dict(
        Warehouse(spark, odd_shop, out)
        .read("products")
        .select("product_id", "current_price")
        .collect()
    )
    assert all(
        catalogue[row.product_id] == row.target_price
        for row in result_df.dropna().collect()
    )
    expected_df = repricing.reprice_recent_products(spark, odd_shop, out)
    assert sorted(result_df.select(expected_df.columns).collect()) == sorted(
        expected_df.collect()
    )


def test_continued_training_matches_update_rule_after_interruption(
    spark, odd_shop, out, stop_at
):
    base_model = ModelStore(Warehouse(spark, odd_shop)).load("0000")
    design = build_design_matrix(
        load_labelled_matrix(odd_shop, "train"), base_model.means, base_model.scales
    )
    weights = [base_model.weights]
    squared_grad_sum = 0.1
    expected_losses = []
    for _ in range(21):
        loss, gradient = (
            total / len(design) for total in loss_and_gradient(weights[-1], design)
        )
        squared_grad_sum = squared_grad_sum + gradient**2
        updated = weights[-1] - 0.1 * gradient / np.sqrt(squared_grad_sum)
        weights.append(
            updated
            - np.clip(
                updated,
                -0.0001 / np.sqrt(squared_grad_sum),
                0.0001 / np.sqrt(squared_grad_sum),
            )
        )
        expected_losses.append(loss)

    with stop_at("refinement", nth=3):
        training.continue_training(spark, odd_shop, out)
    losses_df = training.continue_training(spark, odd_shop, out)
    assert dict(losses_df.collect()) == pytest.approx(
        dict(enumerate(expected_losses)), rel=1e-9
    )
    assert ModelStore(Warehouse(spark, odd_shop, out)).load(
        "0000"
    ).weights == pytest.approx(weights[20])
    assert len(list(Path(out, "progress", "refinement").rglob("entries/*.json"))) == 5


@pytest.mark.parametrize("shop_name", ["medium_shop", "odd_shop"])
def test_trains_one_model_per_key(spark, request, shop_name):
    data_dir = request.getfixturevalue(shop_name)
    rows_by_key = defaultdict(list)
    for row in read_rows(data_dir, "training_rows"):
        rows_by_key["0000" if row["model_key"] is None else row["model_key"]].append(
            row
        )

    def get_split(key, split_name):
        return to_example_matrix(
            [row for row in rows_by_key[key] if row["split_name"] == split_name]
        )

    rows = training.train_per_key(spark, data_dir).collect()
    assert sorted(row.model_key for row in rows) == sorted(
        key for key in rows_by_key if len(get_split(key, "train"))
    )
    for row in rows:
        train, test = get_split(row.model_key, "train"), get_split(
            row.model_key, "test"
        )
        assert (row.train_rows, row.test_rows) == (len(train), len(test))
        assert_scaler_fitted_on(row, to_example_matrix(rows_by_key[row.model_key]))
        mses = [
            compute_network_mse(row, split) / row.label_scale**2 if len(split) else None
            for split in (train, test)
        ]
        assert [row.train_mse, row.test_mse] == pytest.approx(mses)
        assert len(train) < 30 or row.train_mse < 0.5
        assert len(train) < 1000 or compute_network_mse(
            row, test
        ) < 0.5 * compute_linear_mse(train, test)


def test_rerun_trains_only_remaining_keys(spark, odd_shop, out, stop_at):
    with stop_at("saved_models", nth=2):
        training.train_per_key(
            spark, odd_shop, out, settings=FAST_TRAINING_SETTINGS, keys_per_wave=6
        )
    saved_count = PublishedTable(spark, f"{out}/saved_models").read().count()
    key_count = training.train_per_key(
        spark, odd_shop, out, settings=FAST_TRAINING_SETTINGS
    ).count()
    table = PublishedTable(spark, f"{out}/saved_models")
    assert (
        0
        < saved_count
        < key_count
        == table.read().count()
        == saved_count + table.read_last_write().count()
    )
    assert table.read().select("model_version").distinct().count() == 1


@pytest.mark.parametrize("shop_name", ["medium_shop", "odd_shop"])
def test_linear_baseline(spark, request, shop_name):
    data_dir = request.getfixturevalue(shop_name)
    train = load_labelled_matrix(data_dir, "train")
    test = load_labelled_matrix(data_dir, "test")
    rows = model_selection.fit_linear_baseline(spark, data_dir).collect()
    expected_coefficients = np.linalg.lstsq(
        np.c_[np.ones(len(train)), train[:, :-1]], train[:, -1]
    )[0]
    assert {row.term: row.coefficient for row in rows} == pytest.approx(
        dict(zip(("intercept", *FEATURES), expected_coefficients, strict=True)),
        rel=1e-8,
    )
    assert all(
        row[2:]
        == (len(train), len(test), pytest.approx(compute_linear_mse(train, test)))
        for row in rows
    )


def test_linear_baseline_with_constant_and_collinear_features(spark, shop):
    def make_example(row_id, split):
        features = dict.fromkeys(FEATURES, 0.1) | {
            "initial_price": 1e6 + row_id,
            "product_cost": 0.8 * row_id,
        }
        return {
            "row_id": row_id,
            "split_name": split,
            **features,
            "target_price": 3.0 * row_id + 2,
        }

    data_dir = shop(
        training_rows=[
            make_example(row_id, "train" if row_id < 20 else "test")
            for row_id in range(25)
        ]
    )
    assert model_selection.fit_linear_baseline(
        spark, data_dir
    ).first().test_mse == pytest.approx(0, abs=1e-12)


def test_tuning_selects_and_saves_model_with_lowest_validation_mse(
    spark, medium_shop, out
):
    rows = sorted(model_selection.tune_regressor(spark, medium_shop, out).collect())
    train = load_labelled_matrix(medium_shop, "train", lambda row: row["row_id"] % 5)
    validation = load_labelled_matrix(
        medium_shop, "train", lambda row: row["row_id"] % 5 == 0
    )
    assert [row[:2] for row in rows] == [
        (0.01, 0.001),
        (0.01, 0.1),
        (0.1, 0.001),
        (0.1, 0.1),
    ]
    assert len({row.validation_mse for row in rows}) == 4
    for row in rows:
        assert_scaler_fitted_on(row, train)
        assert row.validation_rows == len(validation)
        assert row.validation_mse * row.label_scale**2 == pytest.approx(
            compute_network_mse(row, validation)
        )
    (best_model,) = (row for row in rows if row.is_best)
    assert best_model.validation_mse == min(row.validation_mse for row in rows)
    assert compute_network_mse(best_model, validation) < 0.5 * compute_linear_mse(
        train, validation
    )
    (saved_model,) = PublishedTable(spark, f"{out}/tuned_model").read().collect()
    assert (saved_model[:2], PriceModel.from_row(saved_model)) == (
        best_model[:2],
        PriceModel.from_row(best_model),
    )


def test_cross_validation_outperforms_linear_baseline_in_every_fold(
    spark, medium_shop, out
):
    rows = model_selection.cross_validate_regressor(spark, medium_shop, out).collect()
    mse_by_fold = {
        row.fold_no: row.mse
        for row in PublishedTable(spark, f"{out}/fold_errors").read().collect()
    }
    for fold in range(5):
        validation = load_labelled_matrix(
            medium_shop, keep=lambda row, fold=fold: row["row_id"] % 5 == fold
        )
        train = load_labelled_matrix(
            medium_shop, keep=lambda row, fold=fold: row["row_id"] % 5 != fold
        )
        predictions = [row for row in rows if row.fold_no == fold]
        assert len(predictions) == len(validation)
        assert mse_by_fold[fold] == pytest.approx(compute_mse(predictions))
        assert mse_by_fold[fold] < 0.5 * compute_linear_mse(train, validation)


def test_cross_validation_has_no_label_leakage(spark, odd_shop, shop):
    def predict_out_of_fold(data_dir):
        rows = model_selection.cross_validate_regressor(
            spark, data_dir, settings=FAST_TRAINING_SETTINGS
        ).collect()
        assert all(row.fold_no == row.row_id % 5 for row in rows)
        return {row.row_id: row.predicted_price for row in rows}

    rows = read_rows(odd_shop, "training_rows")
    for row in rows:
        if row["row_id"] % 5 == 2 and row["target_price"] is not None:
            row["target_price"] *= 3
    before = predict_out_of_fold(odd_shop)
    after = predict_out_of_fold(shop(training_rows=rows))
    assert {
        row_id % 5
        for row_id in before
        if before[row_id] != pytest.approx(after[row_id])
    } == {0, 1, 3, 4}


def test_streaming_training_processes_each_file_exactly_once(
    spark, medium_shop, tmp_path, out, stop_at
):
    rows = read_rows(medium_shop, "training_rows")
    input_dir = tmp_path / "inbox"
    for i in range(3):
        write_table(
            input_dir / "training_rows.parquet" / f"{i}.parquet",
            "training_rows",
            rows[i::3],
        )
    with stop_at("streamed_model", nth=2):
        stream_train_regressor(spark, str(input_dir), out, pace=Pace(files_per_batch=1))
    predictions = stream_train_regressor(
        spark, str(input_dir), out, pace=Pace(files_per_batch=1)
    ).collect()

    train = load_labelled_matrix(medium_shop, "train")
    test = load_labelled_matrix(medium_shop, "test")
    table = PublishedTable(spark, f"{out}/streamed_model")
    (model,) = table.read().collect()
    assert (table.version, table.notes["state"]["rows"], len(predictions)) == (
        3,
        len(train),
        len(test),
    )
    assert_scaler_fitted_on(model, train)
    assert compute_mse(predictions) == pytest.approx(compute_network_mse(model, test))
    assert compute_mse(predictions) < 0.5 * compute_linear_mse(train, test)


@pytest.mark.parametrize(
    "job",
    [
        training.continue_training,
        training.train_per_key,
        training_data.shuffled_training_batches,
        model_selection.fit_linear_baseline,
        model_selection.tune_regressor,
        model_selection.cross_validate_regressor,
        stream_train_regressor,
    ],
)
def test_returns_empty_result_without_examples(spark, odd_shop, shop, job):
    assert (
        job(spark, shop(saved_models=read_rows(odd_shop, "saved_models"))).collect()
        == []
    )


def test_each_epoch_reshuffles_all_training_examples(spark, medium_shop):
    rows = sorted(
        training_data.shuffled_training_batches(spark, medium_shop).collect(),
        key=lambda row: row.slot_no,
    )
    train = load_labelled_matrix(medium_shop, "train")
    train_size = len(train)
    assert [row[1:4] for row in rows] == [
        (1 + slot // train_size, slot, slot // 128) for slot in range(2 * train_size)
    ]
    epochs = rows[:train_size], rows[train_size:]
    assert all(
        sorted([*row.features, row.label] for row in epoch) == sorted(train.tolist())
        for epoch in epochs
    )
    slots_by_id = [np.argsort([row.row_id for row in epoch]) for epoch in epochs]
    assert np.abs(
        np.corrcoef([np.arange(train_size), *slots_by_id]) - np.eye(3)
    ).max() < 5 / np.sqrt(train_size)


def test_shuffle_order_depends_on_seed_not_partitioning(spark, odd_shop):
    def collect_slots(df, seed):
        return sorted(
            build_shuffled_batches(df, 2, 128, seed)
            .select("slot_no", "row_id")
            .collect()
        )

    examples_df = filter_complete_examples(
        Warehouse(spark, odd_shop).read("training_rows")
    )
    assert (
        collect_slots(examples_df, 0)
        == collect_slots(examples_df.repartition(5), 0)
        != collect_slots(examples_df, 1)
    )


@pytest.mark.parametrize("batch_size", [None, 0, -1])
def test_evaluation_requires_positive_batch_size(spark, odd_shop, batch_size):
    with pytest.raises(ValueError, match="batch_size"):
        models.evaluation_batch_losses(spark, odd_shop, batch_size=batch_size)
