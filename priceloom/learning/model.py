"""In-memory representation of a price model."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession

from priceloom.learning.network import get_layer_views
from priceloom.runtime.inline import from_columns
from priceloom.schemas import MODEL, MODEL_COLUMNS


@dataclass(frozen=True)
class PriceModel:
    """A 6-10-10-1 network with ReLU hidden layers, and the standardization statistics used in training.

    The statistics are stored with the weights, so the model takes raw features and returns a price.
    """

    feature_means: list[float]
    feature_scales: list[float]
    label_mean: float
    label_scale: float
    w1: list[list[float]]
    b1: list[float]
    w2: list[list[float]]
    b2: list[float]
    w3: list[float]
    b3: float

    def __post_init__(self):
        if not (
            np.isfinite(np.concatenate([self.means, self.scales, self.weights])).all()
            and self.scales.min() > 0
        ):
            raise ValueError("a price model needs finite numbers and positive scales")

    @classmethod
    def from_row(cls, row: Row | dict) -> "PriceModel":
        return cls(**{name: row[name] for name in MODEL_COLUMNS})

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return from_columns(
            spark, {name: [value] for name, value in asdict(self).items()}, MODEL
        )

    def price(self, features: Sequence[float]) -> float:
        """Predict a single product's price for spot checks. Use `priceloom.learning.scoring` for DataFrames."""
        activations = (np.array(features) - self.feature_means) / self.feature_scales
        for weights, biases in ((self.w1, self.b1), (self.w2, self.b2)):
            activations = np.maximum(activations @ weights + biases, 0)
        return float(
            (activations @ self.w3 + self.b3) * self.label_scale + self.label_mean
        )

    @property
    def means(self) -> np.ndarray:
        """The feature means followed by the label mean."""
        return np.array([*self.feature_means, self.label_mean])

    @property
    def scales(self) -> np.ndarray:
        """The feature scales followed by the label scale."""
        return np.array([*self.feature_scales, self.label_scale])

    @property
    def weights(self) -> np.ndarray:
        """All weights and biases as a flat vector, in the layout used by `priceloom.learning.network`."""
        return np.concatenate(
            [
                np.ravel(param)
                for param in (self.w1, self.b1, self.w2, self.b2, self.w3, self.b3)
            ]
        )

    @classmethod
    def from_vectors(
        cls, means: np.ndarray, scales: np.ndarray, weights: np.ndarray
    ) -> "PriceModel":
        """Reconstruct a model from its `means`, `scales` and `weights` vectors."""
        field_values = [means[:-1], scales[:-1], means[-1], scales[-1]]
        for layer in get_layer_views(weights):
            field_values += [layer[:-1], layer[-1]]
        return cls(*(value.tolist() for value in field_values))
