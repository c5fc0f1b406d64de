"""Jobs that write and read trade exports: CSV files with one unlabelled row per purchase.

Jobs that read exports load the raw lines from the ``trade_lines`` table, or from the files at `csv_path`.
"""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from priceloom.defaults import DEFAULT_MODEL_KEY, DEFAULT_SELLER
from priceloom.functions.numbers import readable_number
from priceloom.functions.prices import clamp_to_global_limits
from priceloom.learning.scoring import predict
from priceloom.operators.csv_lines import LINE_KEY, parse_fields_by_header
from priceloom.shop.trades import (
    AVERAGE_PRICE,
    GROSS_MARGIN,
    SHOP_SCORE_MEAN,
    TRADE_FEATURES,
    TRADE_HEADERS,
    synthesize_trades,
    parse_trades,
)
from priceloom.sources.csv_files import CSV_OPTIONS, read_pay_counts
from priceloom.sources.model_store import ModelStore
from priceloom.sources.published import PublishedTable
from priceloom.sources.warehouse import Warehouse


def expand_daily_purchases(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    csv_path: str | None = None,
    average_price: float = AVERAGE_PRICE,
    shop_score_mean: float = SHOP_SCORE_MEAN,
    gross_margin: float = GROSS_MARGIN,
    seed: int = 0,
    run_date: date | None = None,
) -> DataFrame:
    """Expand daily purchase counts into one indexed row of randomly sampled features per purchase.

    The counts come from ``pay_counts``, or from the CSV files at `csv_path`. The rows are published as
    CSV under ``trade_exports/<run date>``; a rerun overwrites only that date's export.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    counts = (
        read_pay_counts(spark, csv_path, DEFAULT_SELLER)
        if csv_path
        else warehouse.read("pay_counts")
    )
    trades = synthesize_trades(
        counts, average_price, shop_score_mean, gross_margin, seed
    )
    export_path = warehouse.output_path(
        f"trade_exports/{run_date or datetime.now(UTC).date()}"
    )
    columns = [F.col(name).alias(header) for name, header in TRADE_HEADERS.items()]
    export = PublishedTable(spark, export_path, "csv", CSV_OPTIONS)
    export.replace(trades.select(*columns, "user_id"))
    # Spark cannot match the unnamed index column by its header, so the files are read back by position.
    export_schema = trades.select(*TRADE_HEADERS, "user_id").schema
    return spark.read.csv(export.folders, export_schema, header=True).select(
        trades.columns
    )


def count_exported_trades(
    spark: SparkSession, data_dir: str, *, csv_path: str | None = None
) -> DataFrame:
    """Count the trades in each export file, and how many of them have a parseable daily total."""
    lines = Warehouse(spark, data_dir).read_lines("trade_lines", csv_path)
    trades = parse_fields_by_header(lines, {"total_pay": TRADE_HEADERS["total_pay"]})
    valid_total_count = F.count(readable_number(F.col("total_pay")))
    # Union in the file names so that files with no trades still appear in the result.
    return (
        trades.unionByName(lines.select("file_name"), allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            F.count("line_no").alias("data_rows"),
            valid_total_count.alias("total_pay_values"),
        )
    )


def union_trade_exports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    csv_path: str | None = None,
) -> DataFrame:
    """Union all exports by column name and publish them as the typed ``trades`` table."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    table = warehouse.output_table("trades")
    table.replace(parse_trades(warehouse.read_lines("trade_lines", csv_path)))
    return table.read()


def score_exported_trades(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    csv_path: str | None = None,
    model_key: str = DEFAULT_MODEL_KEY,
) -> DataFrame:
    """Predict ``target_price`` for exported trades, clamp it to the global limits, and publish ``priced_trades``."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    trades = parse_trades(
        warehouse.read_lines("trade_lines", csv_path), whole_prices=False
    )
    predictions = predict(
        trades, ModelStore(warehouse).load(model_key), "target_price", TRADE_FEATURES
    )
    table = warehouse.output_table("priced_trades")
    table.replace(
        predictions.withColumn(
            "target_price", clamp_to_global_limits(F.col("target_price"))
        )
    )
    return table.read().select(*LINE_KEY, "target_price")
