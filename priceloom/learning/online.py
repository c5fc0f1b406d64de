"""Online learning: update the model one batch at a time, without reprocessing earlier batches."""

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame

from priceloom.learning.model import PriceModel
from priceloom.learning.network import WEIGHT_COUNT, get_layer_views
from priceloom.learning.training import TrainingSettings, fit_single
from priceloom.runtime.inline import from_columns
from priceloom.schemas import EXAMPLE_COLUMNS

_TRAINING_SPEC_SCHEMA = """
    train_rows long, feature_means array<double>, feature_scales array<double>,
    label_mean double, label_scale double, state array<double>
"""


@dataclass(frozen=True)
class OnlineState:
    """Running feature and label statistics over all examples seen so far, plus the trainer state."""

    rows: int
    means: list[float]
    variances: list[float]
    lowest: list[float]
    highest: list[float]
    trainer: list[float] | None = None

    @property
    def scales(self) -> np.ndarray:
        """Sample standard deviations, or 1 for columns that have been constant so far."""
        stddevs = np.sqrt(
            np.multiply(self.variances, self.rows / max(self.rows - 1, 1))
        )
        return np.where(np.less(self.lowest, self.highest), stddevs, 1.0)

    @property
    def model(self) -> PriceModel:
        return PriceModel.from_vectors(
            np.array(self.means), self.scales, np.array(self.trainer[:WEIGHT_COUNT])
        )

    def merged(self, other: "OnlineState") -> "OnlineState":
        """Return a new state that combines both sets of statistics and keeps this instance's trainer state."""
        counts = [self.rows, other.rows]
        means = np.array([self.means, other.means])
        mean = np.average(means, axis=0, weights=counts)
        variance = np.average(
            [self.variances, other.variances] + (means - mean) ** 2,
            axis=0,
            weights=counts,
        )
        minimum = np.minimum(self.lowest, other.lowest)
        maximum = np.maximum(self.highest, other.highest)
        return OnlineState(
            sum(counts),
            *(stat.tolist() for stat in (mean, variance, minimum, maximum)),
            self.trainer,
        )


def update_online_state(
    examples: DataFrame, prev_state: OnlineState | None, settings: TrainingSettings
) -> OnlineState | None:
    """Train on a batch of complete examples and return the updated state, or `prev_state` if the batch is empty.

    Every batch is trained for the same number of steps, but the update is weighted by the batch's fraction of all
    examples seen so far. This prevents a small batch of outliers from overwriting what the model has learned.
    """
    agg_exprs = (
        f"array({', '.join(f'{agg_func}({name})' for name in EXAMPLE_COLUMNS)})"
        for agg_func in ("avg", "var_pop", "min", "max")
    )
    batch_stats = OnlineState(*examples.selectExpr("count(*)", *agg_exprs).first())
    if not batch_stats.rows:
        return prev_state
    state = prev_state.merged(batch_stats) if prev_state else batch_stats
    batch_weight = batch_stats.rows / state.rows
    warm_start = None
    if prev_state:
        # Statistics from few rows are noisy, so rescale the weights only in proportion to the batch weight.
        warm_start = _interpolate(
            _rescale_trainer_state(prev_state, state), prev_state.trainer, batch_weight
        )
    spec = {
        "train_rows": [batch_stats.rows],
        "feature_means": [state.means[:-1]],
        "feature_scales": [state.scales[:-1]],
        "label_mean": [state.means[-1]],
        "label_scale": [state.scales[-1]],
        "state": [warm_start],
    }
    trained_state = fit_single(
        examples,
        from_columns(examples.sparkSession, spec, _TRAINING_SPEC_SCHEMA),
        settings,
    )["state"]
    return replace(
        state,
        trainer=_interpolate(warm_start or trained_state, trained_state, batch_weight),
    )


def _rescale_trainer_state(
    prev_state: OnlineState, new_state: OnlineState
) -> list[float]:
    """Return the trainer state with the first and last layers rescaled to preserve predictions under new statistics."""
    trainer_state = np.array(prev_state.trainer)
    layer1, _, output_layer = get_layer_views(trainer_state[:WEIGHT_COUNT])
    scale_ratio = new_state.scales / prev_state.scales
    mean_shift = np.subtract(new_state.means, prev_state.means) / prev_state.scales
    layer1[-1] += mean_shift[:-1] @ layer1[:-1]
    layer1[:-1] *= scale_ratio[:-1, None]
    output_layer[-1] -= mean_shift[-1]
    output_layer /= scale_ratio[-1]
    return trainer_state.tolist()


def _interpolate(start: list[float], end: list[float], fraction: float) -> list[float]:
    return np.average([start, end], axis=0, weights=[1 - fraction, fraction]).tolist()
