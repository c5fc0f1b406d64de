"""Test the memory usage and compute cost of a single training task, using synthetic examples."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from priceloom.learning import network, tasks
from priceloom.schemas import EXAMPLE_COLUMNS, FEATURES


def make_examples(*shard_sizes):
    rng = np.random.default_rng(0)
    ids = rng.permutation(sum(shard_sizes))
    shards = rng.permutation(np.repeat(np.arange(len(shard_sizes)), shard_sizes))
    columns = {name: rng.normal(size=len(ids)) for name in EXAMPLE_COLUMNS}
    return pa.table({"shard": shards, "example_id": ids, "fold_no": ids % 5, **columns})


def make_assignment(**overrides):
    return {
        "shard": 0,
        "feature_means": [0.0] * len(FEATURES),
        "feature_scales": [1.0] * len(FEATURES),
        "label_mean": 0.0,
        "label_scale": 1.0,
        "learning_rate": 0.1,
        "l1_strength": 0.001,
        "steps": 10,
        "steps_taken": 0,
        "shard_rows": 0,
        **overrides,
    }


def train(examples, assignments):
    null_states = pa.nulls(len(assignments), pa.list_(pa.float64()))
    assignment_table = pa.Table.from_pylist(assignments).append_column(
        "state", null_states
    )
    return tasks.train_shard_group(
        examples, assignment_table, ["shard"], batch_size=128, seed=0, phase=0, phases=1
    ).to_pylist()


def measure_peak_memory_bytes(examples, assignments):
    train(examples[:10], assignments)
    tracemalloc.start()
    try:
        train(examples, assignments)
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_five_fold_peak_memory_is_small_multiple_of_input_size():
    examples = make_examples(50_000)
    folds = [
        make_assignment(held_out_fold=fold, label_mean=fold / 10) for fold in range(5)
    ]
    assert measure_peak_memory_bytes(examples, folds) < 7 * examples.nbytes


def test_hyperparameter_grid_shares_examples_and_trains_independent_models():
    examples = make_examples(50_000)
    grid = [make_assignment(learning_rate=rate / 100) for rate in range(1, 13)]
    assert measure_peak_memory_bytes(examples, grid) < 1.2 * measure_peak_memory_bytes(
        examples, grid[:1]
    )
    states = [model["state"] for model in train(examples[:500], grid)]
    assert states == [
        pytest.approx(train(examples[:500], [assignment])[0]["state"], abs=1e-5)
        for assignment in grid
    ]


def test_held_out_fold_is_excluded_from_training():
    examples = make_examples(400, 300)
    folds = [make_assignment(shard=1, label_mean=fold / 10) for fold in range(5)]
    fold_models = train(
        examples,
        [
            {**assignment, "held_out_fold": fold}
            for fold, assignment in enumerate(folds)
        ],
    )
    for fold, assignment in enumerate(folds):
        train_examples = examples.filter(
            (pc.field("shard") == 1) & (pc.field("fold_no") != fold)
        ).sort_by("example_id")
        assert fold_models[fold]["shard_rows"] == len(train_examples)
        assert fold_models[fold]["state"] == pytest.approx(
            train(train_examples, [assignment])[0]["state"], abs=1e-5
        )


def test_task_without_examples_runs_no_training_steps():
    (model,) = train(make_examples(0), [make_assignment(held_out_fold=0)])
    assert (model["shard_rows"], model["steps_taken"]) == (0, 0)


def test_small_shards_run_all_steps_without_padding_to_full_batch_size(monkeypatch):
    shard_sizes = [3] * 300 + [40, 1000]
    padded_counts = []
    unpadded_counts = []

    def loss_and_gradient_spy(weights, design_matrix):
        padded_counts.append(design_matrix[..., network.INPUT_SIZE].size)
        unpadded_counts.append(design_matrix[..., network.INPUT_SIZE].sum())
        return network.loss_and_gradient(weights, design_matrix)

    monkeypatch.setattr(tasks, "loss_and_gradient", loss_and_gradient_spy)
    models = train(
        make_examples(*shard_sizes),
        [make_assignment(shard=shard) for shard in range(len(shard_sizes))],
    )
    assert [(model["shard_rows"], model["steps_taken"]) for model in models] == [
        (size, 10) for size in shard_sizes
    ]
    assert sum(unpadded_counts) == 10 * sum(min(size, 128) for size in shard_sizes)
    assert sum(padded_counts) < 0.3 * 10 * 128 * len(shard_sizes)


def test_weights_match_reference_training_loop_across_shard_sizes():
    shard_sizes = [200, 1, 33, 0, 128, 32, 97, 31, 64, 127]
    examples = make_examples(*shard_sizes)
    for shard, model in enumerate(
        train(
            examples,
            [make_assignment(shard=shard) for shard in range(len(shard_sizes))],
        )
    ):
        shard_examples = examples.filter(pc.field("shard") == shard).sort_by(
            "example_id"
        )
        design_matrix = network.build_design_matrix(
            np.column_stack([shard_examples[name] for name in EXAMPLE_COLUMNS]), 0, 1
        )
        weights = network.initialize_weights(0)
        accumulator = np.full(network.WEIGHT_COUNT, network.INITIAL_ACCUMULATOR)
        for batch in tasks.sample_batch_indices(
            np.arange(len(shard_examples)), 128, 10, np.random.default_rng([0, shard])
        ):
            _, gradient = network.loss_and_gradient(
                weights, design_matrix[batch[batch != tasks.PADDING_INDEX]]
            )
            network.proximal_adagrad_step(weights, accumulator, gradient, 0.1, 0.001)
        assert model["state"][: network.WEIGHT_COUNT] == pytest.approx(
            weights, abs=1e-4
        )
