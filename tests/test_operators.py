"""Test the generic DataFrame operators against brute-force reference results."""

from datetime import timedelta
from itertools import groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from priceloom.learning.versions import with_model_as_of
from priceloom.operators.generators import explode_range
from priceloom.operators.intervals import (
    find_hot_period_keys,
    get_block_max_candidates,
    interval_join,
)
from priceloom.operators.ranking import top_per_group
from priceloom.operators.search import SortedLookup
from priceloom.operators.slicing import SlicedOrder, number_rows
from priceloom.operators.statistics import column_stats, standardize, unstandardize
from priceloom.plans import (
    monitoring,
    previews,
    previews_sql,
    promotions,
    promotions_sql,
)
from priceloom.runtime.inline import from_columns
from priceloom.shop import backtest
from priceloom.shop.orders import (
    latest_order_per_product,
    latest_orders_with_ties,
    select_most_recent,
    get_recently_traded,
)
from priceloom.sources.warehouse import Warehouse
from tests.comparison import assert_matches_sql, assert_same_table
from tests.tables import DAY, NOW, order, make_product, make_promotion


def create_dataframe(spark, rows, **column_types):
    columns = dict(zip(column_types, zip(*rows, strict=True), strict=True))
    return from_columns(
        spark,
        columns,
        ", ".join(f"{name} {dtype}" for name, dtype in column_types.items()),
    )


def test_sliced_windows_propagate_across_boundaries_and_all_null_slices(
    spark, tiny_slices
):
    rng = Random(0)
    rows = sorted(
        (rng.choice("aaaabbc"), step, step if rng.random() < 0.04 else None)
        for step in range(400)
    )
    df = create_dataframe(spark, rows, key="string", step="long", value="long")
    sliced = SlicedOrder.measure(df, ["key"], ["step"])
    assert sliced.cuts.size > 15

    expected = {
        sliced.with_sum_before: {},
        sliced.with_previous: {},
        sliced.with_next: {},
    }
    for key, step, _ in rows:
        values = [
            value for row_key, _, value in rows if row_key == key and value is not None
        ]
        expected[sliced.with_sum_before][step] = sum(
            value for value in values if value < step
        )
        expected[sliced.with_previous][step] = max(
            (value for value in values if value < step), default=None
        )
        expected[sliced.with_next][step] = min(
            (value for value in values if value > step), default=None
        )
    for window_fn, expected_by_step in expected.items():
        assert (
            dict(window_fn(df, "value", "answer").select("step", "answer").collect())
            == expected_by_step
        )


@pytest.mark.parametrize("tied_rows", [2, 200])
def test_sliced_order_deduplicates_ties_and_joins_on_key(spark, tiny_slices, tied_rows):
    rows = [(key, step, step) for key in ("hot", None) for step in range(200)] + [
        ("cold", 0, 0),
        ("unknown", 0, 0),
    ]
    rows += [("hot", 7, 1000 + i // 2) for i in range(tied_rows)]
    df = create_dataframe(spark, rows, key="string", step="long", serial="long")
    sliced = SlicedOrder.measure(df, ["key"], ["step"])
    assert sliced.has_large_ties == (tied_rows > 100)

    labels = {"hot": "red", "cold": "blue", "unused": "grey"}
    joined_df = sliced.join(
        sliced.winners(df, ["serial"]),
        create_dataframe(spark, labels.items(), key="string", label="string"),
    )
    max_serials = {(key, step): serial for key, step, serial in rows if key in labels}
    assert sorted(joined_df.select("key", "step", "serial", "label").collect()) == [
        (key, step, serial, labels[key])
        for (key, step), serial in sorted(max_serials.items())
    ]


def test_global_row_numbers_are_consecutive(spark):
    df = spark.range(5000).withColumn("reverse", -F.col("id"))
    numbered_df = number_rows(df, SlicedOrder.measure(df, [], ["reverse"]), "number")
    assert dict(numbered_df.select("id", "number").collect()) == {
        row_id: 4999 - row_id for row_id in range(5000)
    }


@pytest.mark.parametrize("size", [0, 1, 4, 7])
def test_binary_search(spark, size):
    lookup = SortedLookup(spark.range(size), F.col("id") * 2)
    ranks = dict(
        lookup.with_count(
            spark.range(-1, 15), lambda value: value <= F.col("id"), "rank"
        ).collect()
    )
    assert ranks == {
        probe: sum(2 * i <= probe for i in range(size)) for probe in range(-1, 15)
    }


def test_explode_range_distributes_large_range_across_partitions(spark):
    ranges_df = create_dataframe(
        spark, [(0, 999_999), (1_000_000, 1_000_000), (5, 4)], low="long", high="long"
    )
    exploded_df = explode_range(ranges_df, "low", "high", "n").withColumn(
        "task", F.spark_partition_id()
    )
    assert exploded_df.agg(F.count("n"), F.count_distinct("n"), F.max("n")).first() == (
        1_000_001,
        1_000_001,
        1_000_000,
    )
    assert (
        max(count for _, count in exploded_df.groupBy("task").count().collect())
        < 333_333
    )


def test_interval_join_with_hot_key(spark, tiny_slices):
    rng = Random(1)
    points = [
        (rng.choice([1, 1, 1, 2, 3, None]), rng.randrange(60), point_no)
        for point_no in range(150)
    ]
    starts = [
        (1 if period_no > 3 else period_no, rng.randrange(60), period_no)
        for period_no in range(80)
    ]
    periods = [
        (key, start, start + rng.choice([-1, 0, 2, 50]), period_no)
        for key, start, period_no in starts
    ]
    joined_df = interval_join(
        create_dataframe(spark, points, key="long", time="long", point_no="long"),
        ("time", "point_no"),
        create_dataframe(
            spark, periods, key="long", opens="long", closes="long", period_no="long"
        ),
        ("opens", "closes", "period_no"),
        "key",
    )
    assert sorted(joined_df.select("point_no", "period_no").collect()) == [
        (point_no, period_no)
        for point_key, time, point_no in points
        for period_key, start, end, period_no in periods
        if point_key == period_key and start <= time <= end
    ]


@pytest.mark.parametrize(
    ("keys", "expected", "others"),
    [
        ([], [], 0),
        ([1, 1, 1, None], [], 4),
        ([1, 1, 1, 1], [1], 0),
        ([1, 1, 1, 1, 2, 2, 3], [1], 3),
    ],
)
def test_find_hot_period_keys_counts_periods_of_remaining_keys(
    spark, tiny_slices, keys, expected, others
):
    hot_keys, remaining_count = find_hot_period_keys(
        from_columns(spark, {"key": keys}, "key long"), "key"
    )
    assert (
        [row.key for row in hot_keys.keys.collect()] if hot_keys else []
    ) == expected
    assert remaining_count == others


@pytest.mark.parametrize(
    ("allowed_bytes", "is_broadcast"), [("160", True), ("159", False)]
)
def test_interval_join_estimates_broadcast_size_of_valid_periods_without_extra_count(
    spark, settings, monkeypatch, allowed_bytes, is_broadcast
):
    points_df = create_dataframe(
        spark,
        [(1, 5, 0), (1, None, 1), (None, 5, 2)],
        key="long",
        time="long",
        point_no="long",
    )
    period_rows = [
        (1, 0, 9, 0),
        (1, 0, 9, 0),
        (None, 0, 9, 1),
        (1, None, 9, 2),
        (1, 9, 0, 3),
    ]
    periods_df = create_dataframe(
        spark, period_rows, key="long", opens="long", closes="long", period_no="long"
    )
    counted_columns = []
    original_count = type(periods_df).count
    monkeypatch.setattr(
        type(periods_df),
        "count",
        lambda df: counted_columns.extend(df.columns) or original_count(df),
    )
    with settings(
        {
            "spark.priceloom.broadcastBytes": allowed_bytes,
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    ):
        joined_df = interval_join(
            points_df,
            ("time", "point_no"),
            periods_df,
            ("opens", "closes", "period_no"),
            "key",
        )
        assert [(row.point_no, row.period_no) for row in joined_df.collect()] == [
            (0, 0),
            (0, 0),
        ]
        assert (
            "Broadcast" in joined_df._jdf.queryExecution().executedPlan().toString()
        ) == is_broadcast
    assert "period_no" not in counted_columns


def test_block_max_candidates_include_each_maximum_with_bounded_row_count(spark):
    rng = Random(2)
    intervals = [
        (1, rng.randrange(300), rng.randrange(300), value) for value in range(2000)
    ]
    df = create_dataframe(
        spark,
        intervals,
        key="long",
        first_block="long",
        last_block="long",
        value="long",
    )
    candidates = sorted(
        get_block_max_candidates(df, "key", "value").select("block", "value").collect()
    )
    assert dict(candidates) == {
        block: value
        for _, first, last, value in intervals
        for block in range(first, last + 1)
    }
    assert len(candidates) <= 300 * 9


def test_timeline_of_deeply_nested_promotions(spark, shop):
    nested = [
        make_promotion(n, 1, 1.0, 2.0, NOW - n * DAY, NOW + n * DAY) for n in range(400)
    ]
    same_start = [
        make_promotion(1000 + n, 1, 1.0, 2.0, NOW, NOW + timedelta(hours=200 - n))
        for n in range(200)
    ]
    data_dir = shop(promotions=nested + same_start)
    timeline_df = promotions.promotion_bounds_timeline(spark, data_dir)
    assert_matches_sql(timeline_df, data_dir, promotions_sql.PROMOTION_BOUNDS_TIMELINE)


@pytest.mark.parametrize("limit", [3, 1200])
def test_top_per_group(spark, limit):
    df = spark.range(6000).withColumn("parity", F.col("id") % 2)
    top_rows = sorted(
        top_per_group(df, "parity", ["id"], limit).select("parity", "id").collect()
    )
    for parity, rows in groupby(top_rows, key=lambda row: row.parity):
        assert [row.id for row in rows] == list(range(parity, 2 * limit, 2))


@pytest.mark.parametrize("latest", [latest_order_per_product, latest_orders_with_ties])
def test_get_recently_traded_extends_lookback_until_limit_is_reached(
    spark, shop, latest
):
    expired_orders = [order(n, 1, NOW, effect_time_left=-1.0) for n in range(100)]
    older_orders = [order(100 + n, n, NOW - 20 * n * DAY) for n in range(1, 6)]
    orders_df = Warehouse(
        spark, shop(product_orders=expired_orders + older_orders)
    ).read("product_orders")
    assert sorted(
        row.product_id for row in get_recently_traded(orders_df, 3, latest).collect()
    ) == [2, 3, 4]


def test_get_recently_traded_matches_full_scan(spark, medium_shop):
    orders_df = Warehouse(spark, medium_shop).read("product_orders")
    full_scan_df = select_most_recent(latest_order_per_product(orders_df), 20)
    assert_same_table(
        get_recently_traded(orders_df, 20).toArrow(), full_scan_df.toArrow()
    )


def test_backtest_with_limit_below_product_count(spark, odd_shop):
    sql = previews_sql.BACKTEST_DAILY_REPRICING.replace("<= 1000", "<= 9")
    assert_matches_sql(
        previews.backtest_daily_repricing(spark, odd_shop, limit=9), odd_shop, sql
    )


@pytest.mark.parametrize(("closed_offers", "attempts"), [(0, 1), (30, 2)])
def test_backtest_replays_only_end_of_day_orders_when_sufficient(
    spark, shop, monkeypatch, closed_offers, attempts
):
    minute = timedelta(minutes=1)
    busy_day_orders = [
        order(100 * day + n, n % 50, NOW - day * DAY + n * minute)
        for day in (1, 2, 5)
        for n in range(100)
    ]
    # On the low-volume last day, offers expire for the products ordered at the end of the previous day.
    last_day_orders = [
        order(n, 49 - n, NOW, effect_time_left=-1.0) for n in range(closed_offers)
    ] + [order(99, 60, NOW)]
    data_dir = shop(
        products=[make_product(n) for n in range(61)],
        product_orders=busy_day_orders + last_day_orders,
    )
    original_replay = backtest._replay
    replayed_counts = []

    def replay_spy(orders_df, *args):
        replayed_counts.append(orders_df.count())
        return original_replay(orders_df, *args)

    monkeypatch.setattr(backtest, "_replay", replay_spy)
    sql = previews_sql.BACKTEST_DAILY_REPRICING.replace("<= 1000", "<= 3")
    assert_matches_sql(
        previews.backtest_daily_repricing(spark, data_dir, limit=3), data_dir, sql
    )
    assert len(replayed_counts) == attempts and replayed_counts[0] == 3 * 12 + len(
        last_day_orders
    )


def test_audit_counts_duplicate_ids_across_int64_range(spark, shop):
    ids = [-(2**63), -65, -64, -1, -1, 0, 63, 63, 63, 64, 2**63 - 1, 2**63 - 1]
    audit_df = monitoring.audit_pricing_inputs(
        spark, shop(product_orders=[order(order_id, 1) for order_id in ids])
    )
    assert audit_df.filter("check_name = 'repeated_row'").first()[2:] == (4, len(ids))


def test_model_as_of_join_fallback_matches_search(spark, odd_shop):
    warehouse = Warehouse(spark, odd_shop)
    orders_df = (
        warehouse.read("product_orders")
        .select("order_time", "order_id")
        .dropna()
        .distinct()
    )
    versions_df = warehouse.read("saved_models").filter("model_key = '0000'")
    search_result_df = with_model_as_of(
        orders_df, versions_df, "order_time", "order_id"
    )
    join_result_df = with_model_as_of(
        orders_df, versions_df, "order_time", "order_id", max_searched=2
    )
    assert_same_table(join_result_df.toArrow(), search_result_df.toArrow())


def test_standardize_round_trips_except_for_constant_columns(spark):
    df = create_dataframe(
        spark,
        [(1.0, 0.1), (2.0, 0.1), (6.0, 0.1), (None, 0.1)],
        varied="double",
        constant="double",
    )
    stats = column_stats(df, ["varied", "constant"])
    restored_rows = unstandardize(standardize(df, stats), stats).collect()
    assert [row.varied for row in restored_rows] == pytest.approx([1.0, 2.0, 6.0, None])
    assert {row.constant for row in restored_rows} == {None}
