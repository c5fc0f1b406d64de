"""Tests that every job expressible in SQL matches its DuckDB reference query on typical and edge-case data."""

import pytest

from priceloom.plans import (
    features,
    features_sql,
    incremental,
    incremental_sql,
    midyear,
    models,
    models_sql,
    monitoring,
    monitoring_sql,
    orders,
    orders_sql,
    previews,
    previews_sql,
    prices,
    prices_sql,
    promotions,
    promotions_sql,
    repricing,
    repricing_sql,
    requests,
    requests_sql,
    sales,
    sales_sql,
    trades,
    trades_sql,
    training_data,
    training_data_sql,
)
from tests.comparison import assert_matches_sql

# Jobs with ordered or interval operations, which use a separate code path for hot keys.
SLICED_JOBS = {
    midyear.price_change_elasticity: prices_sql.PRICE_CHANGE_ELASTICITY,
    midyear.promotion_order_lift: promotions_sql.PROMOTION_ORDER_LIFT,
    models.evaluation_batch_losses: models_sql.EVALUATION_BATCH_LOSSES,
    models.register_model_versions: models_sql.REGISTER_MODEL_VERSIONS,
    previews.score_order_history: previews_sql.SCORE_ORDER_HISTORY,
    prices.bound_proposed_prices: prices_sql.BOUND_PROPOSED_PRICES,
    prices.price_history: prices_sql.PRICE_HISTORY,
    promotions.promotion_bounds_timeline: promotions_sql.PROMOTION_BOUNDS_TIMELINE,
    promotions.promotion_overlaps: promotions_sql.PROMOTION_OVERLAPS,
    sales.seller_daily_revenue: sales_sql.SELLER_DAILY_REVENUE,
}

JOBS = {
    **SLICED_JOBS,
    features.features_from_latest_order: features_sql.FEATURES_FROM_LATEST_ORDER,
    features.features_of_recent_products: features_sql.FEATURES_OF_RECENT_PRODUCTS,
    incremental.reprice_incrementally: incremental_sql.REPRICE_INCREMENTALLY,
    midyear.features_from_averages: features_sql.FEATURES_FROM_AVERAGES,
    midyear.price_bound_violations: promotions_sql.PRICE_BOUND_VIOLATIONS,
    midyear.price_response_curves: previews_sql.PRICE_RESPONSE_CURVES,
    midyear.promoted_products_by_seller: promotions_sql.PROMOTED_PRODUCTS_BY_SELLER,
    midyear.promotion_progress: promotions_sql.PROMOTION_PROGRESS,
    midyear.reprice_catalogue: repricing_sql.REPRICE_CATALOGUE,
    midyear.reprice_from_averages: repricing_sql.REPRICE_FROM_AVERAGES,
    midyear.reprice_impact_by_seller: previews_sql.REPRICE_IMPACT_BY_SELLER,
    midyear.reprice_seller_promotions: repricing_sql.REPRICE_SELLER_PROMOTIONS,
    midyear.rollback_prices: prices_sql.PRICES_ROLLED_BACK_TO_JUNE,
    models.evaluate_saved_models: models_sql.EVALUATE_SAVED_MODELS,
    models.feature_importance: models_sql.FEATURE_IMPORTANCE,
    models.resolve_product_models: models_sql.RESOLVE_PRODUCT_MODELS,
    models.restore_better_models: models_sql.RESTORE_BETTER_MODELS,
    monitoring.audit_pricing_inputs: monitoring_sql.AUDIT_PRICING_INPUTS,
    monitoring.feature_drift: monitoring_sql.FEATURE_DRIFT,
    orders.latest_orders: orders_sql.LATEST_ORDERS,
    orders.most_ordered_products: orders_sql.MOST_ORDERED_PRODUCTS,
    orders.orders_with_product_prices: orders_sql.ORDERS_WITH_PRODUCT_PRICES,
    orders.recently_traded_products: orders_sql.RECENTLY_TRADED_PRODUCTS,
    previews.backtest_daily_repricing: previews_sql.BACKTEST_DAILY_REPRICING,
    previews.compare_model_versions: previews_sql.COMPARE_MODEL_VERSIONS,
    previews.explain_predicted_prices: previews_sql.PRICE_EXPLANATIONS,
    previews.price_under_each_promotion: previews_sql.PRICE_UNDER_EACH_PROMOTION,
    previews.reprice_skip_reasons: previews_sql.REPRICE_SKIP_REASONS,
    prices.update_current_prices: prices_sql.UPDATE_CURRENT_PRICES,
    promotions.merge_promotion_feed: promotions_sql.MERGE_PROMOTION_FEED,
    promotions.parse_promotion_feed: promotions_sql.PARSE_PROMOTION_FEED,
    repricing.reprice_listed_products: repricing_sql.REPRICE_LISTED_PRODUCTS,
    repricing.reprice_recent_products: repricing_sql.REPRICE_RECENT_PRODUCTS,
    requests.compare_with_caller_prices: requests_sql.COMPARE_WITH_CALLER_PRICES,
    requests.score_price_requests: requests_sql.SCORE_PRICE_REQUESTS,
    requests.unpack_price_requests: requests_sql.UNPACK_PRICE_REQUESTS,
    sales.daily_conversion: sales_sql.DAILY_CONVERSION,
    sales.export_daily_pay_counts: sales_sql.EXPORT_DAILY_PAY_COUNTS,
    trades.count_exported_trades: trades_sql.COUNT_EXPORTED_TRADES,
    trades.score_exported_trades: trades_sql.SCORE_EXPORTED_TRADES,
    trades.union_trade_exports: trades_sql.UNION_TRADE_EXPORTS,
    training_data.load_training_csv: training_data_sql.LOAD_TRAINING_CSV,
    training_data.load_training_csv_with_defaults: training_data_sql.LOAD_TRAINING_CSV_WITH_DEFAULTS,
    training_data.prepare_training_data: training_data_sql.PREPARE_TRAINING_DATA,
    training_data.training_column_stats: training_data_sql.TRAINING_COLUMN_STATS,
}

# Jobs that select at most 1,000 products and need a larger dataset to exercise that limit.
SELECTING_JOBS = [
    midyear.reprice_from_averages,
    orders.most_ordered_products,
    orders.recently_traded_products,
    previews.backtest_daily_repricing,
    previews.reprice_skip_reasons,
    repricing.reprice_recent_products,
]

# Jobs that use a fallback when a lookup table is too large to broadcast or there are too many tied rows to rank.
SIZE_CHECKING_JOBS = [
    features.features_of_recent_products,
    midyear.reprice_from_averages,
    models.evaluate_saved_models,
    monitoring.feature_drift,
    orders.latest_orders,
    repricing.reprice_listed_products,
    repricing.reprice_recent_products,
    requests.score_price_requests,
    sales.export_daily_pay_counts,
]


def parametrize_jobs(jobs):
    return pytest.mark.parametrize("job", jobs, ids=lambda job: job.__name__)


@parametrize_jobs(JOBS)
def test_matches_sql_on_typical_data(spark, small_shop, medium_shop, job):
    data_dir = medium_shop if job in SELECTING_JOBS else small_shop
    assert_matches_sql(job(spark, data_dir), data_dir, JOBS[job])


@parametrize_jobs(JOBS)
def test_matches_sql_on_edge_case_data(spark, odd_shop, job):
    assert_matches_sql(job(spark, odd_shop), odd_shop, JOBS[job])


@parametrize_jobs(JOBS)
def test_matches_sql_on_empty_tables(spark, empty_shop, job):
    assert_matches_sql(job(spark, empty_shop), empty_shop, JOBS[job])


@parametrize_jobs([job for job, sql in JOBS.items() if "saved_models" in sql])
def test_matches_sql_without_default_model(spark, shop_without_default_model, job):
    assert_matches_sql(
        job(spark, shop_without_default_model), shop_without_default_model, JOBS[job]
    )


@parametrize_jobs(SLICED_JOBS)
def test_matches_sql_with_sliced_hot_keys(spark, odd_shop, tiny_slices, job):
    assert_matches_sql(job(spark, odd_shop), odd_shop, JOBS[job])


@parametrize_jobs(
    [
        job
        for job, sql in SLICED_JOBS.items()
        if "product_orders" in sql or "price_updates" in sql
    ]
)
def test_matches_sql_when_duplicates_exceed_slice_size(
    spark, shop_with_mass_copies, tiny_slices, job
):
    assert_matches_sql(
        job(spark, shop_with_mass_copies), shop_with_mass_copies, JOBS[job]
    )


@parametrize_jobs(SIZE_CHECKING_JOBS)
def test_matches_sql_without_broadcast_joins(
    spark, shop_with_mass_copies, tiny_slices, no_broadcasts, job
):
    assert_matches_sql(
        job(spark, shop_with_mass_copies), shop_with_mass_copies, JOBS[job]
    )
