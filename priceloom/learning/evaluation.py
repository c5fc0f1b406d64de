"""Regression error metrics for price models."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from priceloom.learning.model import PriceModel
from priceloom.learning.scoring import PREDICTION_COL, predict, predict_by_row
from priceloom.schemas import LABEL


def squared_error(label_scale: Column | float = 1.0) -> Column:
    """Return the squared prediction error, measured in price units or standardized if `label_scale` is given."""
    return F.pow((F.col(PREDICTION_COL) - F.col(LABEL)) / label_scale, 2)


def standardized_mse(examples: DataFrame, model: PriceModel) -> float | None:
    """Return the model's mean squared error in standardized units, or None if there are no examples."""
    return (
        predict(examples, model).agg(F.avg(squared_error(model.label_scale))).first()[0]
    )


def model_errors(examples: DataFrame, by: Sequence[str]) -> DataFrame:
    """Score each example using its ``model`` and ``label_scale`` columns, and aggregate errors per `by` group.

    Returns the row count (``rows``), ``mse`` in standardized units and ``rmse`` in price units.
    """
    return (
        predict_by_row(examples)
        .groupBy(*by)
        .agg(
            F.count("*").alias("rows"),
            F.avg(squared_error(F.col("label_scale"))).alias("mse"),
            F.sqrt(F.avg(squared_error())).alias("rmse"),
        )
    )
