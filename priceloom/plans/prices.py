"""Jobs that process price updates from sellers and external tools, and publish prices."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from priceloom.functions.numbers import finite
from priceloom.functions.prices import (
    REPLY_SCHEMA,
    clamp,
    price_reply,
    apply_promotion_limits,
    clamp_to_global_limits,
)
from priceloom.functions.times import as_of_timestamp
from priceloom.runtime.inline import create_empty_df
from priceloom.runtime.scratch import materialize
from priceloom.shop.catalogue import (
    CATALOGUE_SCHEMA,
    PRICE_ORIGIN_SCHEMA,
    sync_with_products,
    roll_back_updates,
    apply_updates,
    apply_newer_updates,
)
from priceloom.shop.orders import count_orders_around_events
from priceloom.shop.price_updates import (
    get_rollback_updates,
    build_price_periods,
    get_latest_updates,
)
from priceloom.shop.promotion_timeline import with_effective_promotion
from priceloom.sources.catalogue import (
    Report,
    catalogue_rows,
    log_outcome,
    publish_rows,
)
from priceloom.sources.published import PublishedTable
from priceloom.sources.warehouse import Warehouse


def update_current_prices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    only_newer: bool = False,
    report: Report = log_outcome,
) -> DataFrame:
    """Apply each product's latest valid price update to the stored catalogue, then read back and return all products.

    The most recently sent price is applied without clamping or rounding. Updates with a null or non-finite
    price or an unknown product are ignored. The write is atomic. With `only_newer`, previously applied
    updates are skipped so that they do not overwrite a later repricing.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    rows = catalogue_rows(
        warehouse, get_latest_updates(warehouse.read("price_updates"))
    )
    report(
        publish_rows(
            warehouse, apply_newer_updates(rows) if only_newer else apply_updates(rows)
        )
    )
    return warehouse.read_checked("products")


def refresh_catalogue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fully refresh the stored catalogue from the current product table, preserving written-back prices.

    Jobs always read the current products; the refresh is for tools that read the catalogue directly. It is atomic and
    drops the prices of deleted products. Returns every product in either table with its ``outcome``: ``inserted``,
    ``deleted``, ``updated`` (seller, list price or cost changed) or ``kept``.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    catalogue = warehouse.catalogue()
    stored = (
        catalogue.read()
        if catalogue.exists
        else create_empty_df(spark, CATALOGUE_SCHEMA)
    )
    synced = materialize(sync_with_products(stored, warehouse.read_input("products")))
    catalogue.replace(
        synced.filter(F.col("outcome") != "deleted").select(CATALOGUE_SCHEMA.names)
    )
    return synced.drop(*PRICE_ORIGIN_SCHEMA.names)


def bound_proposed_prices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clamp each proposed price to the global limits and those of the promotion in effect when it was sent.

    ``target_price`` follows the same rules as repricing; ``strict_price`` is clamped again in case rounding
    pushed it past a limit.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    limits = F.col("lowest_price"), F.col("highest_price")
    return (
        with_effective_promotion(
            warehouse.read("price_updates"),
            warehouse.read("promotions"),
            "sent_at",
            "update_id",
        )
        .withColumn("global_price", clamp_to_global_limits(finite(F.col("new_price"))))
        .withColumn(
            "target_price", apply_promotion_limits(F.col("global_price"), *limits)
        )
        .withColumn("strict_price", clamp(F.col("target_price"), *limits))
        .select(
            "update_id",
            "product_id",
            "promotion_id",
            "global_price",
            "target_price",
            "strict_price",
        )
    )


def price_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish ``price_history``, an SCD Type 2 table of product prices for audits and rollbacks.

    Consecutive updates with the same price form one period. ``valid_to`` is exclusive, and null for the
    current period.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    history = warehouse.output_table("price_history")
    history.replace(
        build_price_periods(warehouse.read("price_updates")).drop("update_id")
    )
    return history.read()


def rollback_prices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    to: datetime,
    report: Report = log_outcome,
) -> DataFrame:
    """Roll back the price updates sent after `to`.

    Each affected product reverts to its latest remaining update, identified by ``update_id``, unless repricing has set
    a price since. A product with neither falls back to its price in the product table, even if that is null.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    rollback_updates = get_rollback_updates(
        warehouse.read("price_updates"), as_of_timestamp(to)
    )
    restored = materialize(
        roll_back_updates(catalogue_rows(warehouse, rollback_updates))
    )
    report(publish_rows(warehouse, restored))
    return restored.select(
        "product_id", "update_id", F.col("current_price").alias("restored_price")
    )


def price_change_elasticity(
    spark: SparkSession, data_dir: str, *, as_of: datetime | None = None, days: int = 7
) -> DataFrame:
    """Compute the price elasticity of demand for each change between positive prices that is at least `days` days old.

    Compares the product's order counts in the `days` days before and after the change. ``elasticity`` is the relative
    change in orders divided by the relative change in price (midpoint method), or null if there were no orders.
    """
    if days <= 0:
        raise ValueError(f"days must be positive, not {days}")
    warehouse = Warehouse(spark, data_dir)
    changed_at = F.col("valid_from")
    interval = F.make_dt_interval(F.lit(days))
    old_price = F.col("previous_price")
    new_price = F.col("price")
    is_eligible = (
        (old_price > 0)
        & (new_price > 0)
        & (changed_at + interval <= as_of_timestamp(as_of))
    )
    changes = materialize(
        build_price_periods(warehouse.read("price_updates")).filter(is_eligible)
    )
    counts = count_orders_around_events(
        warehouse.read("product_orders"),
        changes,
        "update_id",
        changed_at - interval,
        changed_at,
        changed_at + interval,
    )
    before = F.col("orders_before")
    after = F.col("orders_after")
    elasticity = (
        F.try_divide(after - before, after + before)
        * (new_price + old_price)
        / (new_price - old_price)
    ).alias("elasticity")
    return changes.join(counts.drop("product_id"), "update_id").select(
        "product_id",
        changed_at.alias("changed_at"),
        old_price,
        new_price,
        before,
        after,
        elasticity,
    )


def export_prices_as_json(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish ``price_replies`` as JSON Lines, with one storefront reply per product.

    Returns the replies and their parsed fields, read back from the exported files.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    export = PublishedTable(spark, warehouse.output_path("price_replies"), "json")
    export.replace(
        warehouse.read("products").select(
            "product_id", price_reply(F.col("current_price")).alias("reply")
        )
    )
    return (
        export.read()
        .withColumn("parsed", F.from_json("reply", REPLY_SCHEMA))
        .select(
            "product_id",
            "reply",
            F.col("parsed.tarPrice").alias("tar_price"),
            "parsed.message",
        )
    )
