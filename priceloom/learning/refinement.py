"""Refining a saved model by exact gradient steps over all examples."""

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from priceloom.learning.model import PriceModel
from priceloom.learning.network import (
    INITIAL_ACCUMULATOR,
    WEIGHT_COUNT,
    proximal_adagrad_step,
)
from priceloom.learning.tasks import pack_examples, sum_gradients
from priceloom.learning.training import TrainingSettings
from priceloom.schemas import EXAMPLE_COLUMNS
from priceloom.session import get_core_count


@dataclass(frozen=True)
class FineTuningState:
    """How far a refinement has come: the state after ``len(losses)`` steps, and the loss before each."""

    weights: list[float]
    accumulators: list[float] = field(
        default_factory=lambda: [INITIAL_ACCUMULATOR] * WEIGHT_COUNT
    )
    losses: list[float] = field(default_factory=list)


def fine_tune(
    examples: DataFrame,
    model: PriceModel,
    settings: TrainingSettings,
    resume_from: FineTuningState | None = None,
    after_step: Callable[[FineTuningState], None] = lambda progress: None,
) -> tuple[PriceModel, list[float]]:
    """Take ``settings.steps`` steps on the mean standardized squared error, keeping the model's statistics.

    Returns the refined model and the loss after 0, 1, 2... steps; no losses if there are no examples.
    Each step is one job over cached blocks that returns one row of sums per core.
    """
    start = resume_from or FineTuningState(model.weights.tolist())
    weights = np.array(start.weights)
    accumulators = np.array(start.accumulators)
    losses = list(start.losses)
    blocks = (
        examples.select(*EXAMPLE_COLUMNS)
        .mapInArrow(
            partial(pack_examples, means=model.means, scales=model.scales),
            "block binary",
        )
        .persist()
    )
    try:
        while len(losses) <= settings.steps:
            row_count, loss, gradient = _aggregate_loss_and_gradient(blocks, weights)
            if not row_count:
                return model, []
            losses.append(loss / row_count)
            if len(losses) <= settings.steps:
                proximal_adagrad_step(
                    weights,
                    accumulators,
                    gradient / row_count,
                    settings.learning_rate,
                    settings.l1_strength,
                )
                after_step(
                    FineTuningState(
                        weights.tolist(), accumulators.tolist(), list(losses)
                    )
                )
    finally:
        blocks.unpersist()
    return PriceModel.from_vectors(model.means, model.scales, weights), losses


def _aggregate_loss_and_gradient(
    blocks: DataFrame, weights: np.ndarray
) -> tuple[float, float, np.ndarray]:
    per_core = blocks.coalesce(get_core_count(blocks.sparkSession)).mapInArrow(
        partial(sum_gradients, weights=weights), "sums array<double>"
    )
    sums = sum(
        (np.array(row.sums) for row in per_core.collect()), np.zeros(2 + WEIGHT_COUNT)
    )
    return float(sums[0]), float(sums[1]), sums[2:]
