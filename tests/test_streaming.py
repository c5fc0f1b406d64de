"""Test that streaming results match batch results regardless of batching, arrival order and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from random import Random

import pytest

from priceloom.plans.repricing import reprice_recent_products
from priceloom.sources.published import PublishedTable, ScreenedTable
from priceloom.streaming import (
    attribution,
    attribution_sql,
    orders,
    orders_sql,
    prices,
    prices_sql,
    requests,
    requests_sql,
)
from priceloom.streaming.runner import Pace
from tests.comparison import assert_matches_sql
from tests.odd_tables import generate_edge_case_tables
from tests.tables import (
    DAY,
    NOW,
    make_list_price_model,
    order,
    make_price_update,
    make_product,
    make_promotion,
    make_saved_model,
    write_table,
)

# Maps each job to its streaming source tables, its sink table and the reference SQL for its final result.
STREAMS = {
    orders.stream_ingest_orders: (
        ["product_orders"],
        "ingested_orders",
        orders_sql.INGESTED_ORDERS,
    ),
    orders.stream_latest_orders: (
        ["product_orders"],
        "latest_order_features",
        orders_sql.LATEST_ORDER_FEATURES,
    ),
    orders.stream_feature_averages: (
        ["product_orders"],
        "order_averages",
        orders_sql.ORDER_AVERAGES,
    ),
    orders.stream_daily_pay_counts: (
        ["product_orders"],
        "daily_pay_counts",
        orders_sql.DAILY_PAY_COUNTS,
    ),
    prices.stream_reprice: (["product_orders"], "live_prices", prices_sql.LIVE_PRICES),
    prices.stream_apply_price_updates: (
        ["price_updates"],
        "products",
        prices_sql.UPDATED_CATALOGUE,
    ),
    requests.stream_score_requests: (
        ["price_requests"],
        "request_replies",
        requests_sql.REQUEST_REPLIES,
    ),
    requests.stream_model_error: (
        ["price_requests"],
        "model_errors",
        requests_sql.MODEL_ERRORS,
    ),
    attribution.stream_orders_in_promotions: (
        ["product_orders", "promotions"],
        "promoted_sales",
        attribution_sql.PROMOTED_SALES,
    ),
}

for_each_stream = pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)


def write_static_tables(data_dir, tables, stream_sources):
    for name, rows in tables.items():
        if name in stream_sources:
            (data_dir / f"{name}.parquet").mkdir(parents=True)
        else:
            write_table(data_dir / f"{name}.parquet", name, rows)
    return str(data_dir)


def write_stream_batch(data_dir, table_name, batch_id, rows):
    write_table(
        Path(data_dir, f"{table_name}.parquet", f"{batch_id}.parquet"), table_name, rows
    )


@for_each_stream
def test_single_file_stream_matches_batch_result(spark, small_shop, job):
    assert_matches_sql(job(spark, small_shop), small_shop, STREAMS[job][2])


@for_each_stream
def test_out_of_order_stream_with_restarts_matches_batch_result(
    spark, tmp_path, out, stop_at, job
):
    stream_sources, sink_table, sql = STREAMS[job]
    tables = generate_edge_case_tables(seed=3)
    stream_settings = Pace(files_per_batch=1)
    data_dir = write_static_tables(tmp_path / "data", tables, stream_sources)
    for table_name in stream_sources:
        Random(0).shuffle(tables[table_name])

    def write_source_batches(batch_id):
        for name in stream_sources:
            write_stream_batch(data_dir, name, batch_id, tables[name][batch_id::3])

    job(spark, data_dir, out, pace=stream_settings)
    write_source_batches(0)
    write_source_batches(1)
    with stop_at(f"{sink_table}/journal", nth=2):
        job(spark, data_dir, out, pace=stream_settings)
    job(spark, data_dir, out, pace=stream_settings)

    # Simulate a failure after the second batch is published but before Spark commits it to the checkpoint.
    for commit_file in Path(out, sink_table, "checkpoint", "commits").glob("*1*"):
        commit_file.unlink()
    write_source_batches(2)
    assert_matches_sql(job(spark, data_dir, out, pace=stream_settings), data_dir, sql)


@pytest.mark.parametrize(
    "job",
    [
        prices.stream_reprice,
        requests.stream_score_requests,
        requests.stream_model_error,
    ],
)
def test_stream_without_default_model_matches_batch_result(
    spark, shop_without_default_model, job
):
    assert_matches_sql(
        job(spark, shop_without_default_model),
        shop_without_default_model,
        STREAMS[job][2],
    )


def test_expired_offer_clears_price_and_late_order_does_not_restore_it(
    spark, tmp_path, out
):
    tables = {
        "products": [make_product(1)],
        "promotions": [],
        "saved_models": [make_saved_model(make_list_price_model())],
    }
    data_dir = write_static_tables(
        tmp_path / "data", {**tables, "product_orders": []}, ["product_orders"]
    )
    events = [
        order(1, 1, NOW - DAY),
        order(2, 1, NOW, effect_time_left=-1.0),
        order(3, 1, NOW - 2 * DAY),
    ]
    actual = []
    for batch_id, event in enumerate(events):
        write_stream_batch(data_dir, "product_orders", batch_id, [event])
        actual += (
            prices.stream_reprice(spark, data_dir, out)
            .select("order_id", "target_price")
            .collect()
        )
    assert actual == [(1, 20.0), (2, None), (2, None)]


def test_sales_are_attributed_once_despite_nulls_duplicates_and_empty_files(
    spark, tmp_path, out
):
    stream_sources = ["product_orders", "promotions"]
    data_dir = write_static_tables(
        tmp_path / "data", dict.fromkeys(stream_sources), stream_sources
    )
    unbounded_promotion = make_promotion(1, 1, None, None)
    invalid_orders = [order(None, 1), order(8, None), order(9, 1, None)]
    invalid_promotions = [
        make_promotion(None, 1, 1.0, 2.0),
        make_promotion(8, None, 1.0, 2.0),
        make_promotion(9, 1, 1.0, 2.0, end=None),
    ]
    batches = [
        (
            [order(1, 1), order(1, 1), *invalid_orders],
            [unbounded_promotion, unbounded_promotion, *invalid_promotions],
        ),
        ([], []),
        ([order(1, 1), order(2, 1)], []),
        ([], [unbounded_promotion, make_promotion(2, 1, 3.0, 4.0)]),
    ]
    for batch_id, source_rows in enumerate(batches):
        for table_name, rows in zip(stream_sources, source_rows, strict=True):
            write_stream_batch(data_dir, table_name, batch_id, rows)
        sales_df = attribution.stream_orders_in_promotions(
            spark, data_dir, out, pace=Pace(state_partitions=2)
        )
    actual = sorted(
        sales_df.select("order_id", "promotion_id", "lowest_price").collect()
    )
    assert actual == [(1, 1, None), (1, 2, 3.0), (2, 1, None), (2, 2, 3.0)]


def test_streamed_updates_and_repricing_runs_share_one_catalogue(spark, tmp_path, out):
    tables = {
        "products": [make_product(1), make_product(2), make_product(3)],
        "product_orders": [order(1, 1)],
        "saved_models": [make_saved_model(make_list_price_model())],
    }
    data_dir = write_static_tables(
        tmp_path / "data",
        {**tables, "promotions": [], "price_updates": []},
        ["price_updates"],
    )
    reprice_recent_products(spark, data_dir, out)
    write_stream_batch(
        data_dir,
        "price_updates",
        0,
        [make_price_update(1, 1, 5.0), make_price_update(2, 2, 6.0)],
    )
    prices.stream_apply_price_updates(spark, data_dir, out)
    reprice_recent_products(spark, data_dir, out)
    write_stream_batch(
        data_dir, "price_updates", 1, [make_price_update(3, 1, 7.0, NOW - DAY)]
    )
    catalogue_df = prices.stream_apply_price_updates(spark, data_dir, out).drop(
        "sent_at"
    )
    assert sorted(catalogue_df.collect()) == [
        (1, 20.0, 1),
        (2, 6.0, 2),
        (3, 99.0, None),
    ]


def test_job_with_trigger_interval_processes_files_until_stopped(spark, tmp_path, out):
    data_dir = write_static_tables(
        tmp_path / "data", {"product_orders": []}, ["product_orders"]
    )
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            orders.stream_feature_averages,
            spark,
            data_dir,
            out,
            pace=Pace(interval="100 milliseconds"),
        )
        try:
            for batch_id in (1, 2):
                staging_file = tmp_path / "draft.parquet"
                write_table(staging_file, "product_orders", [order(batch_id, 1)])
                staging_file.rename(
                    Path(data_dir, "product_orders.parquet", f"{batch_id}.parquet")
                )
                deadline = time.monotonic() + 120
                while PublishedTable(spark, f"{out}/order_averages").version < batch_id:
                    assert not future.done() and time.monotonic() < deadline
                    time.sleep(0.1)
            for query in spark.streams.active:
                query.processAllAvailable()
        finally:
            for query in spark.streams.active:
                query.stop()
        assert future.result().select("product_id", "order_count").collect() == [(1, 2)]


def test_quarantined_orders_preserve_raw_ratings(spark, shop, out):
    orders.stream_ingest_orders(
        spark, shop(product_orders=[order(1, 1), order(2, 1, vendor_score="4,5")]), out
    )
    table = ScreenedTable(spark, f"{out}/ingested_orders")
    assert table.accepted().select("order_id", "vendor_score").collect() == [(1, 4.0)]
    assert table.quarantined().select("order_id", "status", "raw.*").collect() == [
        (2, "bad_rating", "4", "4,5")
    ]


def test_run_without_new_files_leaves_table_and_session_config_unchanged(
    spark, odd_shop, out
):
    original_conf = spark.conf.getAll
    for _ in range(2):
        orders.stream_feature_averages(spark, odd_shop, out)
    assert PublishedTable(spark, f"{out}/order_averages").version == 1
    assert spark.conf.getAll == original_conf
