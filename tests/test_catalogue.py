"""Tests that the stored catalogue stays in sync as the product table changes between daily runs."""

import pytest

from priceloom.plans import features, incremental, prices, promotions, repricing
from priceloom.plans.nightly import run_nightly_pricing
from priceloom.runtime.inline import from_columns
from priceloom.sources.published import PublishedTable
from priceloom.sources.warehouse import Warehouse
from priceloom.streaming.prices import stream_reprice
from tests.tables import (
    DAY,
    NOW,
    make_list_price_model,
    order,
    make_price_update,
    make_product,
    make_promotion,
    make_saved_model,
)

MODELS = [make_saved_model(make_list_price_model())]


def read_current_prices(spark, data_dir, out):
    return dict(
        Warehouse(spark, data_dir, out)
        .read("products")
        .select("product_id", "current_price")
        .collect()
    )


def make_feed_row(feed_id, *promotion_args):
    return {
        "feed_id": feed_id,
        **make_promotion(*promotion_args),
        "effect_text": "2025-06-01",
        "expire_text": "2025-08-01",
    }


def test_empty_first_run_publishes_nothing(spark, shop, out):
    data_dir = shop(
        products=[make_product(1)],
        price_updates=[make_price_update(1, 404, 5.0)],
        saved_models=MODELS,
    )
    outcomes = []
    repricing.reprice_recent_products(spark, data_dir, out, report=outcomes.append)
    assert (
        prices.update_current_prices(spark, data_dir, out, report=outcomes.append)
        .first()
        .current_price
        == 99.0
    )
    assert [outcome.published for outcome in outcomes] == [False, False]
    assert not PublishedTable(spark, f"{out}/products").exists


def test_rollback_restores_previous_prices(spark, shop, out):
    """Product 1 is repriced then updated, 2 is updated then repriced, 3 has no list price, and 4 has no current price."""
    tables = {
        "products": [
            make_product(1),
            make_product(2),
            make_product(3, initial_price=None),
            make_product(4, current_price=None),
        ],
        "product_orders": [order(1, 1), order(2, 2)],
        "saved_models": MODELS,
    }
    updates = [make_price_update(1, 2, 6.0, NOW - 3 * DAY)]
    data_dir = shop(**tables, price_updates=updates)
    prices.update_current_prices(spark, data_dir, out)
    repricing.reprice_recent_products(spark, data_dir, out)
    updates.append(make_price_update(2, 1, 5.0, NOW - 2 * DAY))
    prices.update_current_prices(
        spark, shop(**tables, price_updates=updates), out, only_newer=True
    )
    previous_prices = read_current_prices(spark, data_dir, out)
    assert previous_prices == {1: 5.0, 2: 20.0, 3: 99.0, 4: None}

    updates += [
        make_price_update(10 + product_id, product_id, 7000.0, NOW)
        for product_id in previous_prices
    ]
    prices.update_current_prices(spark, shop(**tables, price_updates=updates), out)
    assert read_current_prices(spark, data_dir, out) == dict.fromkeys(
        previous_prices, 7000.0
    )
    prices.rollback_prices(spark, data_dir, out, to=NOW - DAY)
    assert read_current_prices(spark, data_dir, out) == previous_prices


def test_refresh_preserves_published_prices_and_removes_deleted_products(
    spark, shop, out, stop_at
):
    updates = [make_price_update(n, n, float(n)) for n in (1, 2, 3)]
    data_dir = shop(
        products=[make_product(1, user_id=None), make_product(2), make_product(3)],
        price_updates=updates,
    )
    prices.update_current_prices(spark, data_dir, out)

    shop(
        products=[
            make_product(1, user_id=None),
            make_product(2, cost_price=None),
            make_product(4, current_price=None),
        ]
    )
    with stop_at("products"):
        prices.refresh_catalogue(spark, data_dir, out)
    assert sorted(prices.refresh_catalogue(spark, data_dir, out).collect()) == [
        (1, "kept", None, 20.0, 10.0, 1.0),
        (2, "updated", 1, 20.0, None, 2.0),
        (3, "deleted", None, None, None, None),
        (4, "inserted", 1, 20.0, 10.0, None),
    ]
    assert {
        row.outcome for row in prices.refresh_catalogue(spark, data_dir, out).collect()
    } == {"kept"}
    assert read_current_prices(
        spark, shop(products=[make_product(2), make_product(3), make_product(4)]), out
    ) == {2: 2, 3: 99, 4: 99}


def test_promotions_reflect_source_changes_after_merge(spark, shop, out):
    def read_price_caps(data_dir):
        promotions_df = Warehouse(spark, data_dir, out).read("promotions")
        return dict(promotions_df.select("promotion_id", "highest_price").collect())

    source_rows = [
        make_promotion(promotion_id, 1, 1.0, 10.0) for promotion_id in (1, 2, 3)
    ]
    promotions.merge_promotion_feed(
        spark,
        shop(promotions=source_rows, promotion_feed=[make_feed_row(1, 1, 1, 1.0, 6.0)]),
        out,
    )
    data_dir = shop(
        promotions=[
            source_rows[0],
            make_promotion(2, 1, 1.0, 20.0),
            make_promotion(4, 1, 1.0, 40.0),
        ]
    )
    assert read_price_caps(data_dir) == {1: 6.0, 2: 20.0, 4: 40.0}
    promotions.merge_promotion_feed(spark, data_dir, out)
    assert read_price_caps(data_dir) == {1: 6.0, 2: 20.0, 4: 40.0}


def test_listed_products_are_repriced_and_reported_in_order(spark, shop, out):
    orders = [order(1, 1), order(2, 2, vendor_score="n/a"), order(3, 3)]
    data_dir = shop(
        products=[make_product(n) for n in range(1, 5)],
        product_orders=orders,
        saved_models=MODELS,
    )
    product_ids_df = from_columns(
        spark, {"product_id": [1, 404, 1, 2, 4]}, "product_id long"
    )
    result_df = repricing.reprice_listed_products(
        spark, data_dir, out, product_ids=product_ids_df, descending=True
    )
    assert result_df.collect() == [
        (404, "unknown", None),
        (4, "skipped", 99),
        (2, "skipped", 99),
        (1, "repriced", 20),
    ]
    assert read_current_prices(spark, data_dir, out) == {
        1: 20.0,
        2: 99.0,
        3: 99.0,
        4: 99.0,
    }
    features_df = features.features_from_latest_order(spark, data_dir, descending=True)
    assert [row.product_id for row in features_df.collect()] == [4, 3, 2, 1]


@pytest.mark.parametrize(
    "job",
    [incremental.reprice_incrementally, stream_reprice],
    ids=lambda job: job.__name__,
)
def test_incremental_and_streaming_jobs_write_back_when_enabled(spark, shop, out, job):
    orders = [order(1, 1), order(2, 2, effect_time_left=-1.0)]
    data_dir = shop(
        products=[make_product(1), make_product(2)],
        product_orders=orders,
        saved_models=MODELS,
    )
    job(spark, data_dir, out, write_back=True)
    assert dict(
        prices.export_prices_as_json(spark, data_dir, out)
        .drop("reply", "message")
        .collect()
    ) == {1: 20, 2: 99}


def test_feature_and_repricing_jobs_select_same_products(spark, medium_shop):
    feature_product_ids, repriced_product_ids = (
        {row.product_id for row in job(spark, medium_shop).collect()}
        for job in (
            features.features_of_recent_products,
            repricing.reprice_recent_products,
        )
    )
    assert feature_product_ids == repriced_product_ids


def test_nightly_run_resumes_and_next_run_skips_applied_updates(
    spark, shop, out, stop_at
):
    def run_nightly(data_dir, **options):
        return sorted(
            run_nightly_pricing(spark, data_dir, out, **options).drop("reply").collect()
        )

    tables = {
        "product_orders": [order(1, 1)],
        "promotion_feed": [make_feed_row(1, 7, 1, 1.0, 15.5)],
        "price_updates": [make_price_update(1, 1, 3.0), make_price_update(2, 2, 4.0)],
        "saved_models": MODELS,
    }
    data_dir = shop(
        products=[make_product(1), make_product(2), make_product(3)], **tables
    )
    with stop_at("products/", nth=3):
        run_nightly(data_dir)
    assert run_nightly(data_dir) == [
        (1, 15.5, "model"),
        (2, 4.0, "update"),
        (3, 99.0, "shop"),
    ]
    assert PublishedTable(spark, f"{out}/promotions").version == 1

    tables["product_orders"].append(order(2, 4, NOW))
    data_dir = shop(
        products=[
            make_product(1),
            make_product(3, current_price=98.0),
            make_product(4),
        ],
        **tables,
    )
    assert run_nightly(data_dir, limit=1) == [
        (1, 15.5, "model"),
        (3, 98.0, "shop"),
        (4, 20.0, "model"),
    ]
