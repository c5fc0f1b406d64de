"""NumPy neural network routines that each training task runs on its local examples.

A network's three layers are stored in one flat vector. Each layer has one row per input and a final
bias row, so every layer's input ends in a constant 1. Networks and their batches can be stacked along
a leading axis to train several networks in one vectorized call.
"""

import sys

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

INPUT_SIZE = 6
HIDDEN_SIZE = 10
_FIRST_LAYER_END = (INPUT_SIZE + 1) * HIDDEN_SIZE
_SECOND_LAYER_END = _FIRST_LAYER_END + (HIDDEN_SIZE + 1) * HIDDEN_SIZE
WEIGHT_COUNT = _SECOND_LAYER_END + HIDDEN_SIZE + 1

# Initial value of Adagrad's squared-gradient accumulator.
INITIAL_ACCUMULATOR = 0.1


def get_layer_views(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a view into the flat weight vector for each of the three layers."""
    layer_shape = (*weights.shape[:-1], -1, HIDDEN_SIZE)
    return (
        weights[..., :_FIRST_LAYER_END].reshape(layer_shape),
        weights[..., _FIRST_LAYER_END:_SECOND_LAYER_END].reshape(layer_shape),
        weights[..., _SECOND_LAYER_END:],
    )


def initialize_weights(seed: int) -> np.ndarray:
    """Return Glorot uniform weights with zero biases (Glorot and Bengio, 2010)."""
    rng = np.random.default_rng(seed)
    weights = np.zeros(WEIGHT_COUNT)
    for layer in get_layer_views(weights):
        layer_weights = layer[:-1]
        bound = np.sqrt(6 / (len(layer_weights) + layer_weights[0].size))
        layer_weights[...] = rng.uniform(-bound, bound, layer_weights.shape)
    return weights


def build_design_matrix(
    values: np.ndarray, means: np.ndarray, scales: np.ndarray
) -> np.ndarray:
    """Standardize the features and label, and insert a bias column of ones between them."""
    return np.insert((values - means) / scales, INPUT_SIZE, 1.0, axis=1)


def loss_and_gradient(
    weights: np.ndarray, design_matrix: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sum of squared errors and its gradient for a matrix from `build_design_matrix`.

    All-zero rows (including the bias column) contribute to neither, so they can be used to pad a partial batch.
    """
    layer1, layer2, output_layer = get_layer_views(weights)
    stack_shape = weights.shape[:-1]
    output_layer = output_layer[..., None]
    inputs = design_matrix[..., :-1].mT
    labels = design_matrix[..., -1:].mT
    hidden1, hidden2 = hidden = np.empty(
        (2, *stack_shape, HIDDEN_SIZE + 1, design_matrix.shape[-2]), dtype=weights.dtype
    )
    hidden[..., -1, :] = design_matrix[..., INPUT_SIZE]
    activations1 = np.maximum(layer1.mT @ inputs, 0, out=hidden1[..., :-1, :])
    activations2 = np.maximum(layer2.mT @ hidden1, 0, out=hidden2[..., :-1, :])
    errors = output_layer.mT @ hidden2 - labels
    delta2 = output_layer[..., :-1, :] * errors * (activations2 > 0)
    delta1 = (layer2[..., :-1, :] @ delta2) * (activations1 > 0)
    half_grads = (inputs @ delta1.mT, hidden1 @ delta2.mT, hidden2 @ errors.mT)
    return (errors @ errors.mT)[..., 0, 0], 2 * np.concatenate(
        [grad.reshape(*stack_shape, -1) for grad in half_grads], axis=-1
    )


def proximal_adagrad_step(
    weights: np.ndarray,
    accumulators: np.ndarray,
    gradient: np.ndarray,
    learning_rate: float | np.ndarray,
    l1_strength: float | np.ndarray,
) -> None:
    """Apply one Adagrad update followed by L1 soft thresholding, in place (Duchi, Hazan and Singer, 2011)."""
    accumulators += gradient * gradient
    step_sizes = learning_rate / np.sqrt(accumulators)
    weights -= step_sizes * gradient
    np.copysign(
        np.maximum(np.abs(weights) - step_sizes * l1_strength, 0), weights, out=weights
    )
