"""Exact Shapley values: each feature's marginal contribution to a prediction, averaged over all feature orderings."""

from math import comb

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from priceloom.learning.scoring import PREDICTION_COL, predict_by_row
from priceloom.schemas import FEATURES

# Each coalition (subset of features) is encoded as a bitmask.
_NUM_COALITIONS = 2 ** len(FEATURES)


def explain_by_row(df: DataFrame, keys: list[str]) -> DataFrame:
    """Return one Shapley value per row and feature. Requires unique `keys`, the six features and a packed ``model``.

    A coalition's payoff is the prediction with all other features set to their means. ``base_price`` is the payoff of
    the empty coalition and ``predicted_price`` that of the full one; the contributions sum to their difference. All 64
    coalitions are scored in generated code and aggregated within the same task.
    """
    membership_flags = (
        F.bit_get("feature_set", F.lit(i)) == 1 for i in range(len(FEATURES))
    )
    masked_features = {
        name: F.when(is_member, F.col(name)).otherwise(F.col("model")[i])
        for i, (name, is_member) in enumerate(
            zip(FEATURES, membership_flags, strict=True)
        )
    }
    mask_col = F.explode(F.sequence(F.lit(0), F.lit(_NUM_COALITIONS - 1))).alias(
        "feature_set"
    )
    coalitions_df = df.select(
        *keys, *FEATURES, "model", F.array(*FEATURES).alias("values"), mask_col
    ).withColumns(masked_features)
    # Numeric aggregation buffers are updated in place. Collecting a list would make Spark sort every scored coalition.
    feature_values = F.array(*(F.max(F.col("values")[i]) for i in range(len(FEATURES))))
    payoffs = F.array(
        *(
            F.max(F.when(F.col("feature_set") == mask, F.col(PREDICTION_COL)))
            for mask in range(_NUM_COALITIONS)
        )
    )
    payoffs_df = (
        predict_by_row(coalitions_df)
        .groupBy(keys)
        .agg(feature_values.alias("values"), payoffs.alias("worths"))
    )
    return payoffs_df.select(
        "*", F.posexplode(F.lit(list(FEATURES))).alias("place", "feature_name")
    ).select(
        *keys,
        "feature_name",
        F.col("values")[F.col("place")].alias("feature_value"),
        F.col("worths")[0].alias("base_price"),
        F.col("worths")[_NUM_COALITIONS - 1].alias(PREDICTION_COL),
        _shapley_value(F.col("worths"), F.expr("shiftleft(1, place)")).alias(
            "contribution"
        ),
    )


def _shapley_value(payoffs: Column, feature_bit: Column) -> Column:
    """Sum the weighted marginal contributions. Summing differences gives exactly zero for a feature with no effect."""
    num_features = len(FEATURES)
    weights = F.lit(
        [
            1 / (num_features * comb(num_features - 1, size))
            for size in range(num_features)
        ]
    )
    masks_without_feature = F.filter(
        F.sequence(F.lit(0), F.lit(_NUM_COALITIONS - 1)),
        lambda mask: mask.bitwiseAND(feature_bit) == 0,
    )

    def add_marginal_contribution(acc: Column, mask: Column) -> Column:
        return acc + weights[F.bit_count(mask)] * (
            payoffs[mask + feature_bit] - payoffs[mask]
        )

    return F.aggregate(masks_without_feature, F.lit(0.0), add_marginal_contribution)
