"""Tests that sketch estimates stay within their documented error bounds."""

from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from priceloom.operators.sketches import find_heavy_hitters, quantiles
from priceloom.plans import monitoring
from priceloom.plans.common_sql import FEATURES, ORDERS, PRODUCTS
from tests.comparison import run_sql
from tests.tables import order, make_product, read_rows


@pytest.fixture(params=["medium_shop", "odd_shop", "empty_shop"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def read_date_product_pairs(data_dir):
    rows = read_rows(data_dir, "product_orders")
    return [
        (row["order_time"].date(), row["product_id"])
        for row in rows
        if row["order_time"] and row["product_id"]
    ]


def test_traded_products(spark, data_dir):
    by_day = defaultdict(list)
    for day, product_id in read_date_product_pairs(data_dir):
        by_day[day].append(product_id)
    rows = monitoring.approx_traded_products(spark, data_dir).collect()
    assert sorted(row.order_date for row in rows) == sorted(by_day)
    for day, order_rows, daily_estimate, weekly_estimate in rows:
        weekly_ids = {
            product_id
            for days_ago in range(7)
            for product_id in by_day[day - timedelta(days_ago)]
        }
        assert order_rows == len(by_day[day])
        assert (daily_estimate, weekly_estimate) == pytest.approx(
            (len(set(by_day[day])), len(weekly_ids)), rel=0.05, abs=2
        )


def test_feature_quantiles(spark, data_dir):
    exact = run_sql(
        data_dir, f"SELECT {FEATURES} FROM {ORDERS} JOIN {PRODUCTS} USING (product_id)"
    )
    rows = monitoring.approx_feature_quantiles(spark, data_dir).collect()
    assert len(rows) == (42 if exact.num_rows else 0)
    for name, percentile, value_count, estimate in rows:
        values = exact[name].drop_null().to_numpy()
        assert value_count == len(values) and estimate in values
        assert (
            np.mean(values < estimate) - 0.001
            <= percentile / 100
            <= np.mean(values <= estimate) + 0.001
        )


def test_all_null_feature_has_no_quantiles(spark, shop):
    data_dir = shop(
        products=[make_product(1)], product_orders=[order(1, 1, vendor_score="n/a")]
    )
    rows = monitoring.approx_feature_quantiles(spark, data_dir).collect()
    assert len(rows) == 35 and "shop_score" not in {row.feature_name for row in rows}


def test_quantiles_when_input_exceeds_sketch_capacity(spark):
    num_rows = 4_000_000
    values_df = spark.range(num_rows, numPartitions=40).select(
        F.col("id").cast("double")
    )
    for row in quantiles(values_df, ["id"], monitoring.PERCENTILES).collect():
        assert row.estimate / num_rows == pytest.approx(
            row.percent_point / 100, abs=0.001
        )


def test_best_sellers(spark, data_dir):
    counts = Counter(product_id for _, product_id in read_date_product_pairs(data_dir))
    total = counts.total()
    rows = monitoring.approx_best_sellers(spark, data_dir).collect()
    assert {row.product_id for row in rows} >= {
        key for key, count in counts.items() if count >= 0.001 * total
    }
    for product_id, estimated_orders, total_orders in rows:
        assert total_orders == total and counts[product_id] >= 0.0005 * total
        assert estimated_orders == pytest.approx(counts[product_id], abs=0.0005 * total)


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    num_rows, id_col = 2_000_000, F.col("id")
    value = (
        F.when(id_col % 1000 == 0, -1)
        .when(id_col < 2010, -2)
        .when(id_col % 2100 == 1, -3)
        .otherwise(id_col)
    )
    rows = find_heavy_hitters(
        spark.range(num_rows, numPartitions=20).select(value.alias("value")),
        "value",
        0.001,
    ).collect()
    assert {row.value: row.estimated_rows for row in rows} == pytest.approx(
        {-1: 2000, -2: 2007}, abs=0.0005 * num_rows
    )
