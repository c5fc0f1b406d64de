"""The network's forward pass as Spark SQL projections, without UDFs or shuffles."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from priceloom.learning.model import PriceModel
from priceloom.learning.network import WEIGHT_COUNT, get_layer_views
from priceloom.operators.generators import with_pushdown_barrier
from priceloom.schemas import EXAMPLE_COLUMNS, FEATURES

PREDICTION_COL = "predicted_price"

_PACKED_SIZE = 2 * len(EXAMPLE_COLUMNS) + WEIGHT_COUNT


def predict(
    df: DataFrame,
    model: PriceModel | None,
    name: str = PREDICTION_COL,
    feature_cols: Sequence[str] = FEATURES,
) -> DataFrame:
    """Add the model's prediction, without clamping or rounding. It is null if a feature or the model is missing."""
    if model is None:
        return df.withColumn(name, F.lit(None).cast("double"))
    params = np.concatenate([model.means, model.scales, model.weights])
    return _forward(
        df, [f"({value!r}D)" for value in params.tolist()], feature_cols, name
    )


def predict_by_row(
    df: DataFrame, model_col: str = "model", name: str = PREDICTION_COL
) -> DataFrame:
    """Like `predict`, but score each row with the `pack_model` array in the column or nested field `model_col`."""
    return _forward(
        df, [f"{model_col}[{index}]" for index in range(_PACKED_SIZE)], FEATURES, name
    )


def pack_model() -> Column:
    """Pack a saved model's columns into one flat array named ``model``: means, scales, then weights."""
    return F.expr(
        """concat(feature_means, array(label_mean), feature_scales, array(label_scale),
            flatten(w1), b1, flatten(w2), b2, w3, array(b3))"""
    ).alias("model")


def _forward(
    df: DataFrame, param_exprs: Sequence[str], feature_cols: Sequence[str], name: str
) -> DataFrame:
    """Apply one projection per layer. `param_exprs` holds a SQL expression for each element of a packed model.

    Each unit references its value twice, which makes codegen extract it into a separate method. As a single
    method, the network is too large to JIT-compile and runs over ten times slower.
    """
    means, scales, weights = np.split(
        np.array(param_exprs), [len(EXAMPLE_COLUMNS), 2 * len(EXAMPLE_COLUMNS)]
    )
    *hidden_layers, output_layer = get_layer_views(weights)

    inputs = [
        f"((`{feature}` - {means[i]}) / {scales[i]})"
        for i, feature in enumerate(feature_cols)
    ]
    # Null and infinite inputs become NaN, which propagates to the output without null checks.
    activations = {
        f"unit_0_{i}": f"coalesce({z} + 0D * {z}, double('nan'))"
        for i, z in enumerate(inputs)
    }
    scored_df = _with_sql_columns(df, activations)
    temp_cols = list(activations)
    for depth, layer in enumerate(hidden_layers, 1):
        weighted_sums = [
            _weighted_sum_sql(list(activations), unit_weights)
            for unit_weights in layer.T
        ]
        # ReLU: equivalent to max(s, 0).
        activations = {
            f"unit_{depth}_{i}": f"({s} + abs({s})) * 0.5D"
            for i, s in enumerate(weighted_sums)
        }
        scored_df = _with_sql_columns(scored_df, activations)
        temp_cols = [*temp_cols, *activations]

    price_sql = f"({_weighted_sum_sql(list(activations), output_layer)} * {scales[-1]} + {means[-1]})"
    scored_df = scored_df.withColumn(
        name, F.expr(f"nanvl({price_sql} + 0D * {price_sql}, NULL)")
    )
    return with_pushdown_barrier(scored_df.drop(*temp_cols), name)


def _weighted_sum_sql(inputs: Sequence[str], weights_and_bias: Sequence[str]) -> str:
    *weights, bias = weights_and_bias
    terms = " + ".join(
        f"{value} * {weight}" for value, weight in zip(inputs, weights, strict=True)
    )
    return f"({bias} + ({terms}))"


def _with_sql_columns(df: DataFrame, expressions: dict[str, str]) -> DataFrame:
    return df.selectExpr(
        "*", *(f"{sql} AS {name}" for name, sql in expressions.items())
    )
