"""Linear price model fitted by ordinary least squares."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from priceloom.schemas import EXAMPLE_COLUMNS, FEATURES


@dataclass(frozen=True)
class LinearFit:
    """A fitted intercept and one coefficient per feature, on the original feature scale."""

    intercept: float
    coefficients: dict[str, float]
    train_rows: int

    def prediction(self) -> Column:
        return sum(
            (F.col(name) * weight for name, weight in self.coefficients.items()),
            F.lit(self.intercept),
        )


def fit_linear(examples: DataFrame) -> LinearFit | None:
    """Fit a linear model in one pass from the means and covariances of complete examples. Return None for empty input.

    Solving on the correlation matrix keeps the small system well conditioned. Constant or collinear
    features get the minimum-norm solution.
    """
    first_row = examples.select(*EXAMPLE_COLUMNS).first()
    if first_row is None:
        return None
    row_count, means, covariances = _compute_moments(examples, origin=first_row)
    scales = np.sqrt(np.diag(covariances).clip(min=0))
    scales[scales == 0] = 1.0
    correlations = covariances / np.outer(scales, scales)
    standardized_coefficients = np.linalg.lstsq(
        correlations[:-1, :-1], correlations[:-1, -1], rcond=1e-12
    )[0]
    coefficients = standardized_coefficients * scales[-1] / scales[:-1]
    intercept = float(means[-1] - coefficients @ means[:-1])
    return LinearFit(
        intercept, dict(zip(FEATURES, coefficients.tolist(), strict=True)), row_count
    )


def _compute_moments(
    examples: DataFrame, origin: Row
) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the row count, means and covariances. Values are shifted by the `origin` row for numerical stability."""
    columns = EXAMPLE_COLUMNS
    upper_indices = np.triu_indices(len(columns))
    sums_sql = ", ".join(f"sum({name})" for name in columns)
    products_sql = ", ".join(
        f"sum({columns[i]} * {columns[j]})" for i, j in zip(*upper_indices, strict=True)
    )
    shifted_df = examples.selectExpr(
        *(f"{name} - ({origin[name]!r}D) AS {name}" for name in columns)
    )
    row_count, sums, product_sums = shifted_df.selectExpr(
        "count(*)", f"array({sums_sql})", f"array({products_sql})"
    ).first()
    shifted_means = np.array(sums) / row_count
    gram_matrix = np.zeros((len(columns), len(columns)))
    gram_matrix[upper_indices] = gram_matrix.T[upper_indices] = product_sums
    return (
        row_count,
        shifted_means + origin,
        gram_matrix / row_count - np.outer(shifted_means, shifted_means),
    )
