"""Test which products the repricing jobs select and how they update the stored catalogue."""

import json
import logging
from dataclasses import asdict
from itertools import permutations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from priceloom.plans import (
    features,
    incremental,
    incremental_sql,
    orders,
    previews,
    prices,
    promotions,
    repricing,
    requests,
)
from priceloom.runtime.inline import from_columns
from priceloom.schemas import FEATURES
from priceloom.sources.published import PublishedTable
from priceloom.sources.warehouse import Warehouse
from tests.comparison import assert_matches_sql
from tests.tables import (
    DAY,
    NOW,
    make_list_price_model,
    compute_network_output,
    order,
    make_price_update,
    make_product,
    make_promotion,
    random_model,
    read_rows,
    make_saved_model,
)


@pytest.fixture
def data_dir(shop):
    """Create a shop dataset with a model that predicts each product's list price."""
    return shop(
        products=[
            make_product(n, initial_price=20.5 + n, user_id=n % 2) for n in range(1, 8)
        ],
        product_orders=[
            order(1, 1, NOW - 9 * DAY),
            order(2, 2, NOW - 8 * DAY, effect_time_left=0.0),
            order(3, 3, NOW - 7 * DAY),
            order(4, 3, NOW - 6 * DAY, effect_time_left=-0.1),
            order(5, 4, NOW - 5 * DAY, vendor_score="n/a"),
            order(6, 5, NOW - 4 * DAY, inventory_rate=None),
            order(7, 5, NOW - 4 * DAY),
            order(8, 6, None),
            order(9, 404, NOW - DAY),
        ],
        promotions=[
            make_promotion(1, 1, 5.0, 15.5, NOW - 30 * DAY, NOW),
            make_promotion(2, 1, 30.5, 40.0, NOW - 20 * DAY, NOW - 10 * DAY),
            make_promotion(3, 2, 1.0, 50.0, NOW + DAY, NOW + 2 * DAY),
        ],
        price_updates=[make_price_update(1, 7, 3.25), make_price_update(2, 404, 1.0)],
        saved_models=[make_saved_model(make_list_price_model())],
    )


def get_changed_prices(spark, data_dir, output_dir):
    catalogue = dict(
        Warehouse(spark, data_dir, output_dir)
        .read("products")
        .select("product_id", "current_price")
        .collect()
    )
    assert sorted(catalogue) == list(range(1, 8))
    return {
        product_id: price for product_id, price in catalogue.items() if price != 99.0
    }


def test_reprices_recent_products_and_logs_unparseable_ratings(
    spark, data_dir, out, caplog
):
    with caplog.at_level(logging.INFO, "priceloom"):
        result_df = repricing.reprice_recent_products(spark, data_dir, out)
    assert dict(result_df.select("product_id", "target_price").collect()) == {
        1: 30.5,
        2: 22.0,
        4: None,
        5: 26.0,
    }
    assert get_changed_prices(spark, data_dir, out) == {1: 30.5, 2: 22.0, 5: 26.0}
    assert "1 of the chosen orders have an unreadable rating" in caplog.text
    assert "Published all new prices" in caplog.text


def test_deleted_product_counts_toward_limit(spark, data_dir, out):
    repricing.reprice_recent_products(spark, data_dir, out, limit=2)
    assert get_changed_prices(spark, data_dir, out) == {5: 26.0}


def test_interrupted_run_leaves_prices_unchanged_and_retry_is_idempotent(
    spark, data_dir, out, stop_at, caplog
):
    with stop_at("products"):
        repricing.reprice_catalogue(spark, data_dir, out, as_of=NOW)
    assert get_changed_prices(spark, data_dir, out) == {}
    assert "no price in" in caplog.text
    for _ in range(2):
        repricing.reprice_catalogue(spark, data_dir, out, as_of=NOW)
        assert get_changed_prices(spark, data_dir, out) == {1: 15.5, 2: 22.0, 5: 26.0}


def test_updates_accumulate_across_runs_and_empty_runs_publish_nothing(
    spark, data_dir, out
):
    prices.update_current_prices(spark, data_dir, out)
    repricing.reprice_seller_promotions(spark, data_dir, out, seller=1, as_of=NOW)
    repricing.reprice_from_averages(spark, data_dir, out, as_of=NOW + DAY)
    assert repricing.reprice_seller_promotions(
        spark, data_dir, out, seller=12345, as_of=NOW
    ).isEmpty()
    repricing.reprice_recent_products(spark, data_dir, out, model_key="no such key")
    assert get_changed_prices(spark, data_dir, out) == {7: 3.25, 1: 15.5, 2: 22.0}
    assert PublishedTable(spark, f"{out}/products").version == 3


def test_rollback_restores_previous_update_or_original_price(spark, shop, out):
    updates = [
        (1, 1, 5.0, NOW - DAY),
        (2, 1, 6.0, NOW),
        (3, 2, 7.0, NOW),
        (4, 3, 8.0, NOW - 2 * DAY),
        (5, 4, None, NOW),
    ]
    data_dir = shop(
        products=[make_product(n) for n in range(1, 8)],
        price_updates=[make_price_update(*row) for row in updates],
    )
    prices.update_current_prices(spark, data_dir, out)
    assert get_changed_prices(spark, data_dir, out) == {1: 6.0, 2: 7.0, 3: 8.0}
    prices.rollback_prices(spark, data_dir, out, to=NOW - DAY)
    assert get_changed_prices(spark, data_dir, out) == {1: 5.0, 3: 8.0}


def test_write_back_preserves_columns_not_in_schema(spark, data_dir, out):
    pq.write_table(
        pa.Table.from_pylist([make_product(7, title="kettle")]),
        f"{data_dir}/products.parquet",
    )
    (row,) = prices.update_current_prices(spark, data_dir, out).collect()
    assert row.asDict() == make_product(7, current_price=3.25, title="kettle")


def test_features_filter_by_product_id_list_with_duplicates(spark, data_dir):
    product_ids_df = from_columns(
        spark, {"product_id": [1, 1, 2, 7, 404, None]}, "product_id long"
    )
    latest_df = features.features_from_latest_order(
        spark, data_dir, product_ids=product_ids_df
    )
    averages_df = features.features_from_averages(
        spark, data_dir, as_of=NOW, product_ids=product_ids_df
    )
    assert sorted(
        latest_df.select("product_id", "order_id", "promotion_id").collect()
    ) == [
        (1, 1, 1),
        (1, 1, 2),
        (2, 2, 3),
        (7, None, None),
    ]
    assert sorted(
        averages_df.select("product_id", "promotion_id", "elapsed_fraction").collect()
    ) == [
        (1, 1, 1.0),
        (2, None, None),
    ]
    empty_df = features.features_from_latest_order(
        spark, data_dir, product_ids=product_ids_df.limit(0)
    )
    assert empty_df.isEmpty() and empty_df.dtypes == latest_df.dtypes


def test_selects_products_by_seller_and_by_fewest_orders(spark, data_dir):
    assert promotions.promoted_products_by_seller(
        spark, data_dir, as_of=NOW + DAY, seller=0
    ).collect() == [(0, 2, 1)]
    assert orders.most_ordered_products(
        spark, data_dir, limit=1, fewest_first=True
    ).collect() == [(6, 1, 0, None)]


def test_incremental_runs_resume_without_reprocessing(spark, odd_shop, out, stop_at):
    with stop_at("repricing_state", nth=3):
        incremental.reprice_incrementally(spark, odd_shop, out)
    assert PublishedTable(spark, f"{out}/repricing_state").version == 2
    months = {row["logged_at"].month for row in read_rows(odd_shop, "product_orders")}
    for _ in range(2):
        result_df = incremental.reprice_incrementally(spark, odd_shop, out)
        assert_matches_sql(result_df, odd_shop, incremental_sql.REPRICE_INCREMENTALLY)
        assert PublishedTable(spark, f"{out}/repricing_state").version == len(months)


def test_late_arriving_orders_in_processed_month_trigger_new_run(spark, shop, out):
    tables = {
        "products": [make_product(1)],
        "saved_models": [make_saved_model(make_list_price_model())],
    }
    incremental.reprice_incrementally(
        spark, shop(**tables, product_orders=[order(1, 1)]), out
    )
    result_df = incremental.reprice_incrementally(
        spark, shop(**tables, product_orders=[order(1, 1), order(2, 1)]), out
    )
    assert result_df.collect() == [(1, 2, 2, 20.0)]


def test_json_export_round_trips_and_rerun_overwrites_output(spark, odd_shop, out):
    catalogue = {
        row["product_id"]: row["current_price"]
        for row in read_rows(odd_shop, "products")
    }
    for _ in range(2):
        replies = prices.export_prices_as_json(spark, odd_shop, out).collect()
        assert sorted((row.product_id, row.tar_price) for row in replies) == sorted(
            catalogue.items()
        )
    assert all(
        json.loads(row.reply) == {"tarPrice": row.tar_price, "message": row.message}
        for row in replies
    )
    (folder,) = PublishedTable(spark, f"{out}/price_replies").folders
    records = [
        json.loads(line)
        for file in Path(folder).glob("*.json")
        for line in file.read_text().splitlines()
    ]
    assert sorted(record["product_id"] for record in records) == sorted(catalogue)


def test_scores_requests_with_custom_models_and_price_bounds(
    spark, odd_shop, data_dir, out
):
    scored_df = requests.score_price_requests(
        spark, odd_shop, out, model_dir=data_dir, min_price=20.0, max_price=30.0
    )
    items_df = (
        requests.unpack_price_requests(spark, odd_shop, out)
        .drop("caller_price")
        .dropna()
    )
    joined_rows = scored_df.join(items_df, ["request_id", "item_no"]).collect()
    assert joined_rows and all(
        row.predicted_price == min(max(row.initial_price, 20.0), 30.0)
        for row in joined_rows
    )

    def is_invalid(request):
        feature_arrays = list((request["features"] or {"none": None}).values())
        return (
            None in feature_arrays
            or len({len(values) for values in feature_arrays}) > 1
        )

    invalid_ids = {
        request["request_id"]
        for request in read_rows(odd_shop, "price_requests")
        if is_invalid(request)
    }
    quarantined_rows = PublishedTable(spark, f"{out}/invalid_requests").read().collect()
    assert sorted(row.request_id for row in quarantined_rows) == sorted(invalid_ids)


def test_contributions_match_shapley_values_and_are_zero_for_unused_feature(
    spark, shop
):
    model = random_model(3)
    model.w1[2] = [0.0] * 10
    data_dir = shop(
        products=[make_product(1)],
        product_orders=[order(1, 1)],
        saved_models=[make_saved_model(model)],
    )
    feature_values = np.array([20.0, 0.5, 0.8, 0.8, 0.5, 10.0])
    expected = np.zeros(6)
    for permutation in permutations(range(6)):
        mask = np.argsort(permutation) < np.arange(7)[:, None]
        expected[list(permutation)] += np.diff(
            compute_network_output(
                asdict(model), np.where(mask, feature_values, model.feature_means)
            )
        )
    actual = dict(
        previews.explain_predicted_prices(spark, data_dir)
        .select("feature_name", "contribution")
        .collect()
    )
    assert [actual[name] for name in FEATURES] == pytest.approx(expected / 720)
    assert actual["product_score"] == 0


def test_explanations_skip_nulls_and_duplicates_and_are_null_for_invalid_model(
    spark, shop
):
    invalid_model = {
        **make_saved_model(make_list_price_model(), "2"),
        "b3": float("nan"),
    }
    valid_orders = [order(n, n) for n in (1, 1, 2, 3, 9)]
    data_dir = shop(
        products=[
            make_product(1),
            make_product(2),
            make_product(3, cost_price=None),
            make_product(4),
            make_product(5),
            make_product(None),
        ],
        product_orders=[
            *valid_orders,
            order(4, 4, vendor_score=None),
            order(5, 5, None),
            order(6, None),
        ],
        saved_models=[make_saved_model(make_list_price_model()), invalid_model],
    )
    explanations = previews.explain_predicted_prices(spark, data_dir).collect()
    feature_values = dict(zip(FEATURES, [20.0, 0.5, 0.8, 0.8, 0.5, 10.0], strict=True))
    contributions = dict.fromkeys(FEATURES, 0.0) | {
        "initial_price": pytest.approx(20.0)
    }
    assert sorted(explanations) == [
        *(
            (1, name, "0000", feature_values[name], 0.0, 20.0, contributions[name])
            for name in sorted(FEATURES)
        ),
        *(
            (2, name, "2", feature_values[name], None, None, None)
            for name in sorted(FEATURES)
        ),
    ]


def test_explanations_deduplicate_products(spark, shop):
    data_dir = shop(
        products=[make_product(1)] * 2,
        product_orders=[order(1, 1)],
        saved_models=[make_saved_model(make_list_price_model())],
    )
    explanations = previews.explain_predicted_prices(spark, data_dir).collect()
    assert sorted(row.feature_name for row in explanations) == sorted(FEATURES)
    assert {
        row.feature_name: row.contribution for row in explanations if row.contribution
    } == {"initial_price": pytest.approx(20.0)}
