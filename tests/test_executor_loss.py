"""Tests that job results are unchanged when a simulated executor loss drops all shuffle output and cached data."""

import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

import pytest

from priceloom.learning.training import TrainingSettings
from priceloom.plans import models, previews, repricing, trades, training
from priceloom.streaming import prices as price_streams
from tests.comparison import assert_same_table

# Spark aborts a stage after four consecutive failed attempts.
MAX_EXECUTOR_LOSSES = 3


def train_per_key(spark, data_dir):
    return training.train_per_key(
        spark,
        data_dir,
        settings=TrainingSettings(steps=30, phases=2, max_shard_rows=40),
    )


JOBS = [
    repricing.reprice_recent_products,
    previews.score_order_history,
    models.evaluate_saved_models,
    trades.expand_daily_purchases,
    training.continue_training,
    train_per_key,
    price_streams.stream_reprice,
]


@contextmanager
def losing_executor_data(spark):
    """Drop the local executor's shuffle output and cache every few stages. Yield a list of the latest stage ID at each loss."""
    sc = spark.sparkContext
    stop_event = Event()
    loss_stage_ids = []
    spark_env = sc._jsc.sc().env()

    def inject_executor_losses():
        seen_stages = set()
        while not stop_event.is_set() and len(loss_stage_ids) < MAX_EXECUTOR_LOSSES:
            active_stages = set(sc.statusTracker().getActiveStageIds())
            seen_stages |= active_stages
            if len(seen_stages - active_stages) >= 3 * (len(loss_stage_ids) + 1):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )
                for rdd_id in sc._jsc.getPersistentRDDs():
                    spark_env.blockManager().master().removeRdd(rdd_id, False)
                loss_stage_ids.append(max(seen_stages))
            time.sleep(0.002)

    with ThreadPoolExecutor() as pool:
        future = pool.submit(inject_executor_losses)
        try:
            yield loss_stage_ids
        finally:
            stop_event.set()
        future.result()


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_result_is_unchanged_after_executor_loss(
    spark, odd_shop, settings, no_broadcasts, job
):
    with settings({"spark.priceloom.sliceRows": "64"}):
        expected = job(spark, odd_shop).toArrow()
        with losing_executor_data(spark) as loss_stage_ids:
            actual = job(spark, odd_shop).toArrow()
    assert loss_stage_ids
    assert_same_table(actual, expected)
