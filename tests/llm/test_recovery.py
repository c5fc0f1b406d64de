"""Verify that operators that shuffle return the same results when all shuffle output is lost mid-query."""

import pytest

from priceloom.llm import queries
from tests.comparison import assert_same_table
from tests.test_executor_loss import losing_executor_data


@pytest.mark.parametrize(
    "query",
    [
        queries.nearest_vectors,
        queries.near_duplicates,
        queries.benchmark_overlaps,
        queries.repeated_passages,
    ],
    ids=lambda query: query.__name__,
)
def test_query_recovers_from_shuffle_data_loss(spark, small_shop, no_broadcasts, query):
    expected = query(spark, small_shop).toArrow()
    with losing_executor_data(spark) as losses:
        actual = query(spark, small_shop).toArrow()
    assert losses
    assert_same_table(actual, expected)
