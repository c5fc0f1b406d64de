"""Jobs that process scoring service requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from priceloom.defaults import MAX_PRICE, MIN_PRICE
from priceloom.functions.prices import clamp_to_global_limits
from priceloom.learning.scoring import PREDICTION_COL
from priceloom.schemas import FEATURES
from priceloom.shop.requests import (
    deduplicate_requests,
    is_valid_request,
    predict_items_with_caller_price,
    predict_items,
    explode_request_items,
)
from priceloom.sources.model_store import ModelStore
from priceloom.sources.warehouse import Warehouse


def unpack_price_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Explode requests into one row per item, with the caller's expected price if provided.

    Requests with a missing feature array or mismatched array lengths are quarantined in ``invalid_requests``.
    """
    requests = deduplicate_requests(
        _quarantine_invalid_requests(Warehouse(spark, data_dir, output_dir))
    )
    return explode_request_items(requests).select(
        "request_id", "item_no", *FEATURES, "caller_price"
    )


def score_price_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    min_price: float = MIN_PRICE,
    max_price: float = MAX_PRICE,
) -> DataFrame:
    """Score each requested item with the current model for its model key, falling back to the default key.

    `model_dir` is an alternative data or output directory to load saved models from. Invalid requests are
    quarantined in ``invalid_requests``.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    models = ModelStore(
        Warehouse(spark, model_dir, model_dir) if model_dir else warehouse
    ).versions()
    price = clamp_to_global_limits(F.col(PREDICTION_COL), min_price, max_price).alias(
        PREDICTION_COL
    )
    scored = predict_items(_quarantine_invalid_requests(warehouse), models)
    return scored.select("request_id", "item_no", "model_key", "model_version", price)


def compare_with_caller_prices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the unclamped predictions, the callers' expected prices, and the residuals between them.

    Large residuals indicate models that disagree with caller expectations. Items and expected prices are
    matched by position, and pairs with a missing value are dropped.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    residual = (F.col(PREDICTION_COL) - F.col("caller_price")).alias("residual")
    scored = predict_items_with_caller_price(
        warehouse.read("price_requests"), ModelStore(warehouse).versions()
    )
    return scored.select(
        "request_id", "item_no", "model_key", "caller_price", PREDICTION_COL, residual
    )


def _quarantine_invalid_requests(warehouse: Warehouse) -> DataFrame:
    requests = warehouse.read("price_requests")
    warehouse.output_table("invalid_requests").replace(
        deduplicate_requests(requests.filter(~is_valid_request()))
    )
    return requests.filter(is_valid_request())
