"""Executor-side training functions that operate on Arrow data."""

import math
import sys
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from priceloom.learning.network import (
    INITIAL_ACCUMULATOR,
    WEIGHT_COUNT,
    build_design_matrix,
    initialize_weights,
    loss_and_gradient,
    proximal_adagrad_step,
)
from priceloom.schemas import EXAMPLE_COLUMNS

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Row index used to pad short batches.
PADDING_INDEX = -1

# Pad short batches only to a multiple of this. Narrower batches save little and change how the sums are rounded.
_BATCH_WIDTH_MULTIPLE = 32

# Target number of rows across all models in one vectorized step, sized to fit in the CPU cache.
_ROWS_PER_STEP = 8192


def train_shard_group(
    examples: pa.Table,
    assignments: pa.Table,
    shard_key_cols: list[str],
    batch_size: int,
    seed: int,
    phase: int,
    phases: int,
) -> pa.Table:
    """Run one training phase on each assigned shard and return the assignments with their updated ``state``.

    `shard_key_cols` identify the shard that an example belongs to. Sorting the examples and using single
    precision make the result independent of Spark's row order, the order in which the statistics were
    aggregated, and how the shards are grouped.
    """
    tasks = assignments.to_pylist()
    design_matrix, shard_indices = _build_shared_design_matrix(
        examples, tasks, shard_key_cols
    )
    initial_state = np.r_[
        initialize_weights(seed), np.full(WEIGHT_COUNT, INITIAL_ACCUMULATOR)
    ]
    states = np.array([task["state"] or initial_state for task in tasks])
    hyperparams = _to_numpy_matrix(assignments, ["learning_rate", "l1_strength"])
    for width, model_indices in _group_by_batch_width(
        [len(indices) for indices in shard_indices], batch_size
    ):
        task_shards = [(tasks[i], shard_indices[i]) for i in model_indices]
        full_schedules = (
            sample_batch_indices(
                indices,
                batch_size,
                task["steps"],
                np.random.default_rng([seed, task["shard"]]),
            )
            for task, indices in task_shards
        )
        schedules = [
            np.array_split(schedule[:, :width], phases)[phase].astype(
                np.int32, order="C"
            )
            for schedule in full_schedules
        ]
        updated_states = _run_training_steps(
            states[model_indices], design_matrix, schedules, hyperparams[model_indices]
        )
        for (task, indices), state, schedule in zip(
            task_shards, updated_states, schedules, strict=True
        ):
            task.update(
                state=state.tolist(),
                shard_rows=len(indices),
                steps_taken=task["steps_taken"] + len(schedule),
            )
    return pa.Table.from_pylist(tasks, assignments.schema)


def sample_batch_indices(
    indices: np.ndarray, batch_size: int, steps: int, rng: np.random.Generator
) -> np.ndarray:
    """Return one batch of row indices per step, drawn from consecutive reshuffled epochs over `indices`.

    Returns more than `steps` batches if needed to cover every row. With fewer rows than `batch_size`, each batch
    contains all rows and is padded with `PADDING_INDEX`, since repeating rows would inflate their weight.
    """
    if len(indices) < batch_size:
        batch = np.pad(
            indices, (0, batch_size - len(indices)), constant_values=PADDING_INDEX
        )
        return np.broadcast_to(batch, (steps if len(indices) else 0, batch_size))
    sample_count = batch_size * max(steps, math.ceil(len(indices) / batch_size))
    epochs = rng.permuted(
        np.tile(indices, (math.ceil(sample_count / len(indices)), 1)), axis=1
    )
    return epochs.ravel()[:sample_count].reshape(-1, batch_size)


def pack_examples(
    batches: Iterator[pa.RecordBatch], means: np.ndarray, scales: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Standardize each batch and serialize it as one binary ``block``, which is much cheaper to read repeatedly."""
    for batch in batches:
        yield pa.record_batch(
            {
                "block": [
                    build_design_matrix(
                        _to_numpy_matrix(batch), means, scales
                    ).tobytes()
                ]
            }
        )


def sum_gradients(
    batches: Iterator[pa.RecordBatch], weights: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Aggregate a partition of blocks into one ``sums`` row containing the row count, loss and gradient."""
    sums = np.zeros(2 + WEIGHT_COUNT)
    for batch in batches:
        for block in batch["block"]:
            design_matrix = np.frombuffer(block.as_buffer()).reshape(
                -1, len(EXAMPLE_COLUMNS) + 1
            )
            sums += np.r_[
                len(design_matrix), *loss_and_gradient(weights, design_matrix)
            ]
    yield pa.record_batch({"sums": [sums]})


def _to_numpy_matrix(
    table: pa.Table | pa.RecordBatch, columns: Sequence[str] = EXAMPLE_COLUMNS
) -> np.ndarray:
    return np.column_stack([table[name].to_numpy() for name in columns])


def _build_shared_design_matrix(
    examples: pa.Table, tasks: list[dict], shard_key_cols: list[str]
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return a float32 design matrix, ending in a zero row for `PADDING_INDEX`, and each task's row indices.

    Tasks with the same examples and scaler statistics share a block of rows. The matrix is filled one block at a
    time to limit peak memory, since the intermediate arrays are much larger.
    """
    block_keys = [
        (
            itemgetter(*shard_key_cols)(task),
            task.get("held_out_fold"),
            _get_scaler_stats(task),
        )
        for task in tasks
    ]
    task_by_block = dict(zip(block_keys, tasks, strict=True))
    values = _to_numpy_matrix(examples)
    example_indices = list(
        _iter_example_indices(examples, task_by_block.values(), shard_key_cols)
    )
    offsets = np.cumsum([0, *map(len, example_indices)])
    rows_by_block = {
        key: np.arange(*span)
        for key, span in zip(task_by_block, pairwise(offsets), strict=True)
    }
    design_matrix = np.zeros(
        (offsets[-1] + 1, len(EXAMPLE_COLUMNS) + 1), dtype=np.float32
    )
    for (key, task), indices in zip(
        task_by_block.items(), example_indices, strict=True
    ):
        design_matrix[rows_by_block[key]] = build_design_matrix(
            values[indices], *np.array(_get_scaler_stats(task))
        )
    return design_matrix, [rows_by_block[key] for key in block_keys]


def _get_scaler_stats(task: dict) -> tuple[tuple[float, ...], tuple[float, ...]]:
    return (*task["feature_means"], task["label_mean"]), (
        *task["feature_scales"],
        task["label_scale"],
    )


def _iter_example_indices(
    examples: pa.Table, tasks: Iterable[dict], shard_key_cols: list[str]
) -> Iterator[np.ndarray]:
    """Yield the indices of each task's training rows in `examples`, ordered by example id."""
    sort_order = pc.sort_indices(examples["example_id"])
    get_shard_key = itemgetter(*shard_key_cols)
    indexed = (
        examples.select(shard_key_cols)
        .take(sort_order)
        .append_column("position", sort_order)
    )
    grouped = indexed.group_by(shard_key_cols, use_threads=False).aggregate(
        [("position", "list")]
    )
    shard_keys = map(get_shard_key, grouped.select(shard_key_cols).to_pylist())
    indices_by_shard = {
        key: positions.values
        for key, positions in zip(shard_keys, grouped["position_list"], strict=True)
    }
    for task in tasks:
        indices = indices_by_shard.get(get_shard_key(task), sort_order[:0])
        if "held_out_fold" in task:
            indices = indices.filter(
                pc.not_equal(examples["fold_no"].take(indices), task["held_out_fold"])
            )
        yield indices.to_numpy()


def _group_by_batch_width(
    shard_sizes: list[int], batch_size: int
) -> Iterator[tuple[int, list[int]]]:
    """Yield (batch width, model indices) groups to train together, so small shards avoid the cost of full batches."""
    widths = np.minimum(
        [
            math.ceil(max(size, 1) / _BATCH_WIDTH_MULTIPLE) * _BATCH_WIDTH_MULTIPLE
            for size in shard_sizes
        ],
        batch_size,
    )
    for width in np.unique(widths):
        for model_indices in batched(
            np.flatnonzero(widths == width), math.ceil(_ROWS_PER_STEP / width)
        ):
            yield width, list(model_indices)


def _run_training_steps(
    states: np.ndarray,
    design_matrix: np.ndarray,
    schedules: list[np.ndarray],
    hyperparams: np.ndarray,
) -> np.ndarray:
    """Return each model's state after training on its batches. `hyperparams` rows are (learning rate, L1 strength)."""
    # Sort by descending schedule length so that the active models always form a prefix.
    sort_order = np.argsort([-len(schedule) for schedule in schedules])
    step_counts = np.array([len(schedules[i]) for i in sort_order])
    batches = np.concatenate([schedules[i] for i in sort_order])
    batch_offsets = step_counts.cumsum() - step_counts
    weights, accumulators = (
        array.astype(np.float32) for array in np.hsplit(states[sort_order], 2)
    )
    hyperparam_cols = np.hsplit(hyperparams[sort_order].astype(np.float32), 2)
    for start, end in pairwise(np.unique([0, *step_counts])):
        active_count = np.count_nonzero(step_counts >= end)
        # A single model trains faster without the model axis.
        active = slice(active_count) if active_count > 1 else 0
        active_weights, active_accumulators, learning_rate, l1_strength = (
            array[active] for array in (weights, accumulators, *hyperparam_cols)
        )
        for batch_indices in np.add.outer(np.arange(start, end), batch_offsets[active]):
            _, gradient = loss_and_gradient(
                active_weights, design_matrix.take(batches[batch_indices], axis=0)
            )
            proximal_adagrad_step(
                active_weights,
                active_accumulators,
                gradient,
                learning_rate,
                l1_strength,
            )
    return np.hstack([weights, accumulators])[np.argsort(sort_order)]
