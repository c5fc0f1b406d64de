"""Scoring requests, which hold one array per feature."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from priceloom.functions.numbers import all_finite, finite
from priceloom.functions.prices import clamp_to_global_limits
from priceloom.learning.scoring import PREDICTION_COL, predict_by_row
from priceloom.learning.versions import with_requested_model
from priceloom.schemas import FEATURES

# Maps each item column to its source array in the request.
_ARRAY_COLUMNS = {name: f"features.{name}" for name in FEATURES} | {
    "caller_price": "caller_prices"
}


def is_valid_request() -> Column:
    """Check that all six feature arrays are non-null and of equal length. Never evaluates to null."""
    first_size, *other_sizes = (f"array_size(features.{name})" for name in FEATURES)
    return F.expr(
        "("
        + " AND ".join(f"{first_size} = {size}" for size in other_sizes)
        + ") IS TRUE"
    )


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate requests by ``request_id``. Rows with the same ID are assumed to be identical."""
    return requests.dropDuplicates(["request_id"])


def explode_request_items(requests: DataFrame) -> DataFrame:
    """Explode valid requests into one row per item, with a 1-based ``item_no`` and the ``caller_price``.

    Missing or non-finite values become null. Other request columns are preserved.
    """
    items = _explode_positions(requests.filter(is_valid_request())).dropna(
        subset="item_no"
    )
    return items.withColumns({name: finite(F.col(name)) for name in _ARRAY_COLUMNS})


def filter_requests_with_caller_price(requests: DataFrame) -> DataFrame:
    """Keep valid requests with a non-empty ``caller_prices`` array."""
    return requests.filter(is_valid_request() & (F.array_size("caller_prices") > 0))


def get_items_with_caller_price(requests: DataFrame) -> DataFrame:
    """Return items with finite values for all six features and the caller's expected price."""
    return _explode_positions(requests).filter(all_finite(_ARRAY_COLUMNS))


def predict_items(requests: DataFrame, models: DataFrame) -> DataFrame:
    """Return one row per item with the unclamped prediction from its requested model."""
    return predict_by_row(
        explode_request_items(with_requested_model(requests, models))
    ).drop("model")


def predict_items_with_caller_price(
    requests: DataFrame, models: DataFrame
) -> DataFrame:
    """Score items as in `predict_items`, but only those returned by `get_items_with_caller_price`."""
    items = get_items_with_caller_price(
        with_requested_model(filter_requests_with_caller_price(requests), models)
    )
    return predict_by_row(items).drop("model")


def build_replies(requests: DataFrame, models: DataFrame) -> DataFrame:
    """Build one reply per request with the model key used, a ``status`` and, if valid, clamped ``prices`` in item order."""
    status = F.when(is_valid_request(), "ok").otherwise("invalid")
    price = clamp_to_global_limits(F.col(PREDICTION_COL)).alias("price")
    items = F.sort_array(
        F.collect_list(F.when(F.col("item_no").isNotNull(), F.struct("item_no", price)))
    )
    return (
        predict_by_row(
            _explode_positions(
                with_requested_model(requests, models).withColumn("status", status)
            )
        )
        .groupBy("request_id", "model_key", "status")
        .agg(F.when(F.col("status") == "ok", items["price"]).alias("prices"))
    )


def _explode_positions(requests: DataFrame) -> DataFrame:
    """Return one row of raw values per array position. Invalid or empty requests yield one row with a null ``item_no``."""
    passthrough_cols = [
        name for name in requests.columns if name not in ("features", "caller_prices")
    ]
    first_array = F.when(is_valid_request(), F.col(_ARRAY_COLUMNS[FEATURES[0]]))
    item_cols = [
        F.get(source, "position").alias(name) for name, source in _ARRAY_COLUMNS.items()
    ]
    return requests.select(
        "*", F.posexplode_outer(first_array).alias("position", "first_entry")
    ).select(*passthrough_cols, (F.col("position") + 1).alias("item_no"), *item_cols)
