"""Streaming attribution of sales to promotions."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from priceloom.operators.joins import KeyList
from priceloom.runtime.scratch import materialize
from priceloom.shop.orders import RECENCY_COLUMNS, filter_timed_orders
from priceloom.shop.promotions import join_orders_to_promotions
from priceloom.sources.published import PublishedTable
from priceloom.sources.warehouse import Warehouse
from priceloom.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    has_applied,
    read_deduplicated_stream,
    write_stream_to_table,
)


def stream_orders_in_promotions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Join each order to the promotions active at its order time and append the matches to ``promoted_sales``.

    Either side may arrive first, and the other may be arbitrarily late. Both are therefore stored in logs partitioned
    by week, and each batch reads only the partitions that can contain a match. A stream-stream join would compare
    all of a best-selling product's orders with all its promotions in one task.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    sales = warehouse.output_table("promoted_sales")
    order_log = _WeekPartitionedLog(sales, "order_time")
    promotion_log = _WeekPartitionedLog(sales, "expire_time")
    orders = filter_timed_orders(
        read_deduplicated_stream(warehouse, "product_orders", pace)
    ).select("product_id", *RECENCY_COLUMNS)
    promotions = read_deduplicated_stream(warehouse, "promotions", pace).filter(
        F.col("effect_time") <= F.col("expire_time")
    )

    def find_new_matches(batch_df: DataFrame, batch_id: int) -> DataFrame:
        materialized_batch = materialize(batch_df, spark)
        # Each side of the union is written to separate files. Unlike dropna, these filters let Parquet skip the other side's files.
        new_orders = materialized_batch.filter(F.col("order_id").isNotNull()).select(
            orders.columns
        )
        new_promotions = materialized_batch.filter(
            F.col("promotion_id").isNotNull()
        ).select(promotions.columns)
        order_log.record(new_orders, batch_id)
        promotion_log.record(new_promotions, batch_id)

        candidate_orders = (
            order_log.read().filter(_is_promotion_week(new_promotions)).drop("week")
        )
        matches = join_orders_to_promotions(candidate_orders, new_promotions)
        if promotion_log.version == 1:
            return matches
        first_week, order_count = new_orders.agg(
            F.min(_truncate_to_week("order_time")), F.count("*")
        ).first()
        if not order_count:
            return matches
        prior_promotions = (
            promotion_log.read_before_last_write()
            .filter(F.col("week") >= first_week)
            .drop("week")
        )
        prior_promotions = KeyList(new_orders.select("product_id"), order_count).narrow(
            prior_promotions
        )
        return matches.unionByName(
            join_orders_to_promotions(new_orders, prior_promotions)
        )

    return write_stream_to_table(
        sales,
        orders.unionByName(promotions, allowMissingColumns=True),
        pace,
        find_new_matches,
    )


class _WeekPartitionedLog(PublishedTable):
    """A log of a table's streamed input rows, stored alongside it and partitioned by the ``week`` of a timestamp column."""

    partition_columns = ("week",)

    def __init__(self, table: PublishedTable, time: str):
        super().__init__(table.spark, f"{table.path}/arrivals_by_{time}")
        self._time = time

    def record(self, df: DataFrame, batch_id: int) -> None:
        if not has_applied(self, batch_id):
            self.append(
                df.withColumn("week", _truncate_to_week(self._time)).hint(
                    "rebalance", "week"
                ),
                batch_id=batch_id,
            )


def _truncate_to_week(time: str) -> Column:
    return F.trunc(F.to_date(time), "week")


def _is_promotion_week(promotions: DataFrame) -> Column:
    """Build a predicate matching each ``week`` with an active promotion. Collects at most one row per calendar week."""
    intervals: list[list[date]] = []
    for start, end in sorted(
        promotions.groupBy(_truncate_to_week("effect_time"))
        .agg(F.max(_truncate_to_week("expire_time")))
        .collect()
    ):
        if intervals and start <= intervals[-1][1]:
            intervals[-1][1] = max(intervals[-1][1], end)
        else:
            intervals.append([start, end])
    return F.expr(
        " OR ".join(
            f"week BETWEEN DATE'{start}' AND DATE'{end}'" for start, end in intervals
        )
        or "false"
    )
