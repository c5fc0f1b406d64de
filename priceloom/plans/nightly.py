"""Resumable nightly pricing pipeline."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from priceloom.defaults import DEFAULT_MODEL_KEY, SELECTION_LIMIT
from priceloom.plans.prices import (
    export_prices_as_json,
    refresh_catalogue,
    update_current_prices,
)
from priceloom.plans.promotions import merge_promotion_feed
from priceloom.plans.repricing import reprice_recent_products
from priceloom.sources.catalogue import Report, log_outcome
from priceloom.sources.journal import Journal
from priceloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def run_nightly_pricing(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_key: str = DEFAULT_MODEL_KEY,
    limit: int = SELECTION_LIMIT,
    report: Report = log_outcome,
) -> DataFrame:
    """Refresh the catalogue, merge the promotion feed, apply price updates, reprice recent products and export JSON.

    Only updates newer than a product's last update are applied, so a stale one never overwrites an earlier night's
    repricing. Each step commits atomically and is then checkpointed, so an interrupted run resumes at the first
    incomplete step. Returns each product's published price and JSON reply, with the price's source in ``set_by``:
    the ``model``, a submitted ``update`` or the ``shop`` itself.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    steps = {
        "refresh": refresh_catalogue,
        "promotions": merge_promotion_feed,
        "updates": partial(update_current_prices, only_newer=True, report=report),
        "repricing": partial(
            reprice_recent_products, model_key=model_key, limit=limit, report=report
        ),
    }
    journal = Journal(spark, warehouse.progress_path("nightly"))
    completed_steps = journal.last.get("done", [])
    for name, step in steps.items():
        if name not in completed_steps:
            step(spark, data_dir, warehouse.output_dir)
            completed_steps = [*completed_steps, name]
            journal.record({"done": completed_steps})
            log.info("Finished the nightly step %r", name)
    exported_prices = export_prices_as_json(spark, data_dir, warehouse.output_dir)
    journal.record({"done": []})
    return exported_prices.join(
        warehouse.catalogue().read().select("product_id", "set_by"),
        "product_id",
        "left",
    ).select(
        "product_id",
        F.col("tar_price").alias("current_price"),
        F.coalesce("set_by", F.lit("shop")).alias("set_by"),
        "reply",
    )
