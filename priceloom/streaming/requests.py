"""Streaming jobs that serve and monitor scoring requests. Duplicates are dropped regardless of how late they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from priceloom.functions.prices import clamp_to_global_limits
from priceloom.learning.scoring import PREDICTION_COL
from priceloom.runtime.scratch import materialize
from priceloom.shop.requests import predict_items_with_caller_price, build_replies
from priceloom.sources.model_store import ModelStore
from priceloom.sources.published import DailyTotals, PublishedTable
from priceloom.sources.warehouse import Warehouse
from priceloom.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    read_deduplicated_stream,
    write_stream_to_table,
)


def stream_score_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Append one JSON line per request to ``request_replies``, scored with the models current at that time."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    table = PublishedTable(
        spark,
        warehouse.output_path("request_replies"),
        "json",
        {"ignoreNullFields": "false"},
    )

    def score_batch(batch_df: DataFrame, _batch_id: int) -> DataFrame:
        return build_replies(
            materialize(batch_df, spark), ModelStore(warehouse).versions()
        )

    return write_stream_to_table(
        table,
        read_deduplicated_stream(warehouse, "price_requests", pace),
        pace,
        score_batch,
    )


def stream_model_error(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Return each model's daily bias and RMSE against callers' expected prices, from running totals in ``model_errors``."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    table = DailyTotals(
        spark, warehouse.output_path("model_errors"), "model_key", "request_date"
    )

    def aggregate_batch_errors(batch_df: DataFrame, _batch_id: int) -> DataFrame:
        return materialize(
            predict_items_with_caller_price(
                materialize(batch_df, spark), ModelStore(warehouse).versions()
            )
            .filter(F.col(PREDICTION_COL).isNotNull())
            .withColumn(
                "error",
                clamp_to_global_limits(F.col(PREDICTION_COL)) - F.col("caller_price"),
            )
            .groupBy("model_key", F.to_date("requested_at").alias("request_date"))
            .agg(
                F.count("*").alias("item_count"),
                F.sum("error").alias("error_sum"),
                F.sum(F.pow("error", 2)).alias("square_sum"),
            )
        )

    totals = write_stream_to_table(
        table,
        read_deduplicated_stream(warehouse, "price_requests", pace),
        pace,
        aggregate_batch_errors,
    )
    item_count = F.col("item_count")
    metrics = {
        "mean_error": F.col("error_sum") / item_count,
        "rmse": F.sqrt(F.col("square_sum") / item_count),
    }
    return totals.withColumns(metrics).drop("error_sum", "square_sum")
