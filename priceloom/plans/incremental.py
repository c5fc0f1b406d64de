"""Scheduled incremental repricing that processes only the orders logged since the last run."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from priceloom.defaults import DEFAULT_MODEL_KEY
from priceloom.functions.times import as_of_timestamp, truncate_to_month
from priceloom.learning.model import PriceModel
from priceloom.operators.ranking import max_row_per_key
from priceloom.runtime.inline import create_empty_df
from priceloom.runtime.scratch import materialize, temporary_tables
from priceloom.shop.features import join_features
from priceloom.shop.orders import ORDER_STATE, RECENCY_COLUMNS, filter_timed_orders
from priceloom.shop.pricing import price_frame
from priceloom.shop.promotions import with_limits
from priceloom.sources.catalogue import Report, log_outcome, publish_prices
from priceloom.sources.model_store import ModelStore
from priceloom.sources.published import KeyedTable
from priceloom.sources.warehouse import Warehouse

_STATE_SCHEMA = """
    product_id long,
    latest struct<order_time: timestamp_ntz, order_id: long>,
    times_repriced long,
    last_repricing struct<order_id: long, target_price: double>
"""

# High watermark in the order log: an ISO `logged_at` timestamp, and an order id to break ties.
_Watermark = tuple[str, int]


def reprice_incrementally(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_key: str = DEFAULT_MODEL_KEY,
    write_back: bool = False,
    report: Report = log_outcome,
) -> DataFrame:
    """Process newly logged orders, one run per calendar month, and return every product's price.

    Each run reprices the products with a new latest order. It upserts their orders and prices into
    ``repricing_state`` and advances the watermark in one atomic commit, so a run is never applied partially
    or twice. The new prices override catalogue prices in the result; with `write_back`, each run also
    publishes them to the catalogue before committing.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    products, orders, promotions = warehouse.read_shop()
    state_table = KeyedTable(
        spark, warehouse.output_path("repricing_state"), ["product_id"]
    )

    def read_state() -> DataFrame:
        return (
            state_table.read()
            if state_table.exists
            else create_empty_df(spark, _STATE_SCHEMA)
        )

    if state_table.exists:
        orders = orders.filter(_logged_after(state_table.notes["processed_through"]))
    orders = orders.withColumn("run", truncate_to_month("logged_at"))
    if runs := sorted(
        orders.groupBy("run").agg(F.max(F.struct("logged_at", "order_id"))).collect()
    ):
        with temporary_tables():
            prices = _price_latest_orders_per_run(
                products, orders, promotions, ModelStore(warehouse).load(model_key)
            )
            changes = materialize(_compute_state_changes_per_run(read_state(), prices))
            for run, (logged_at, order_id) in runs:
                run_changes = changes.filter(F.col("run") == run).drop("run")
                if write_back:
                    repriced = run_changes.filter(
                        F.col("last_repricing.order_id") == F.col("latest.order_id")
                    )
                    report(
                        publish_prices(
                            warehouse,
                            repriced.select(
                                "product_id", "last_repricing.target_price"
                            ),
                        )
                    )
                state_table.upsert(
                    run_changes, processed_through=(logged_at.isoformat(), order_id)
                )
    return products.join(read_state(), "product_id", "left").select(
        "product_id",
        F.zeroifnull("times_repriced").alias("times_repriced"),
        "last_repricing.order_id",
        F.coalesce("last_repricing.target_price", "current_price").alias(
            "current_price"
        ),
    )


def _logged_after(watermark: _Watermark) -> Column:
    logged_at = F.col("logged_at")
    watermark_time = as_of_timestamp(datetime.fromisoformat(watermark[0]))
    return (logged_at > watermark_time) | (
        (logged_at == watermark_time) & (F.col("order_id") > watermark[1])
    )


def _price_latest_orders_per_run(
    products: DataFrame,
    orders: DataFrame,
    promotions: DataFrame,
    model: PriceModel | None,
) -> DataFrame:
    """Return the latest order per product and run with its target price or null, in one pass for all runs."""
    orders = filter_timed_orders(orders).select(
        "run", "product_id", *RECENCY_COLUMNS, *ORDER_STATE
    )
    latest_orders = max_row_per_key(orders, ["product_id", "run"], RECENCY_COLUMNS)
    return price_frame(
        join_features(with_limits(products, promotions), latest_orders, "right"), model
    ).select(
        "run",
        "product_id",
        F.struct(*RECENCY_COLUMNS).alias("order"),
        F.when(F.col("active_time_left") >= 0, F.col("target_price")).alias(
            "target_price"
        ),
    )


def _compute_state_changes_per_run(state: DataFrame, prices: DataFrame) -> DataFrame:
    """Return each product's updated state after every run that contains a newer order for it."""
    # Each product has one row per run, so window partition size is bounded by the number of runs.
    run_window = Window.partitionBy("product_id").orderBy("run")
    cumulative = run_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    repricing = F.when(
        F.col("target_price").isNotNull(), F.struct("order.order_id", "target_price")
    )
    return (
        prices.join(state, "product_id", "left")
        .withColumn(
            "latest_so_far", F.greatest("latest", F.max("order").over(cumulative))
        )
        .filter(
            (F.col("order") == F.col("latest_so_far"))
            & ~F.col("order").eqNullSafe(F.col("latest"))
        )
        .select(
            "run",
            "product_id",
            F.col("order").alias("latest"),
            (
                F.zeroifnull("times_repriced") + F.count(repricing).over(cumulative)
            ).alias("times_repriced"),
            F.coalesce(
                F.last(repricing, ignorenulls=True).over(cumulative), "last_repricing"
            ).alias("last_repricing"),
        )
    )
