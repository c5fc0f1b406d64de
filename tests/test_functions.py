"""Tests for column expressions against manually computed expected values."""

import json
import math
from datetime import UTC, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from priceloom.functions.csv_fields import field_text
from priceloom.functions.numbers import (
    finite,
    readable_number,
    scaled_rating,
    whole_number,
)
from priceloom.functions.prices import (
    clamp,
    price_reply,
    apply_promotion_limits,
    clamp_to_global_limits,
)
from priceloom.functions.times import (
    epoch_second,
    as_of_timestamp,
    parse_feed_time,
    parse_iso_time,
)
from priceloom.runtime.inline import from_columns


def evaluate(spark, column_fn, values, data_type="string"):
    df = from_columns(spark, {"x": list(values)}, f"x {data_type}")
    return [result for (result,) in df.select(column_fn(F.col("x"))).collect()]


def assert_maps(spark, column_fn, cases, data_type="string"):
    assert (
        dict(zip(cases, evaluate(spark, column_fn, cases, data_type), strict=True))
        == cases
    )


def test_global_limits_apply_before_promotion_limits(spark):
    cases = {
        (31.0, 10.5, 29.5): 29.5,
        (3.0, 10.5, 29.5): 10.5,
        (22.5, 10.0, 30.0): 22.0,
        (23.5, 10.0, 30.0): 24.0,
        (19.6, 10.0, 19.7): 20.0,
        (10.5, 10.5, 30.0): 10.0,
        (15.0, 20.0, 10.0): 10.0,
        (17.4, None, None): 17.0,
        (1200.0, None, None): 1000.0,
        (-5.0, None, None): 0.0,
        (1200.0, 1100.0, 1300.0): 1100.0,
        (None, 10.0, 30.0): None,
    }

    def apply_limits(case):
        return apply_promotion_limits(
            clamp_to_global_limits(case["price"]), case["low"], case["high"]
        )

    assert_maps(
        spark, apply_limits, cases, "struct<price: double, low: double, high: double>"
    )


def test_rejects_inverted_global_limits(spark):
    with pytest.raises(ValueError, match="exceeds"):
        clamp_to_global_limits(F.lit(1.0), 5.0, 4.0)


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.floats(allow_nan=False), min_size=1))
def test_clamp_is_idempotent(spark, prices):
    clamped = evaluate(
        spark,
        lambda price: clamp(clamp(price, 0.0, 1000.0), 0.0, 1000.0),
        prices,
        "double",
    )
    assert clamped == [min(max(price, 0.0), 1000.0) for price in prices]


def test_nan_and_infinities_become_null(spark):
    assert evaluate(
        spark, finite, [1.5, math.nan, math.inf, -math.inf, None], "double"
    ) == [1.5, *[None] * 4]


def test_parses_numeric_strings(spark):
    invalid = [
        None,
        "",
        " ",
        "4,5",
        "NaN",
        "Infinity",
        "4d",
        "0x1p3",
        ".5",
        "5.",
        "1e999",
        "４",
        "4\n",
        "\t4",
        "- 4",
    ]
    valid = {
        "4": 4.0,
        "  4.5 ": 4.5,
        "+3": 3.0,
        "-1E2": -100.0,
        "007": 7.0,
        "1e-999": 0.0,
    }
    assert_maps(spark, readable_number, valid | dict.fromkeys(invalid))


def test_ratings_are_scaled_but_not_clipped(spark):
    assert_maps(spark, scaled_rating, {"4": 0.8, "50": 10.0, "-1": -0.2, "n/a": None})


def test_integer_parsing_is_exact_to_64_bits(spark):
    valid = {
        "12": 12,
        "+12.00": 12,
        " 1.2e1 ": 12,
        "1200e-2": 12,
        "-0.0": 0,
        "0e999999999999": 0,
    }
    limits = {"9223372036854775807.0": 2**63 - 1, "-9223372036854775808": -(2**63)}
    invalid = [
        None,
        "",
        "12.",
        "12.5",
        "9223372036854775808",
        "1." + "0" * 40 + "1",
        "1e-999999999",
        "1e999999999",
    ]
    assert_maps(spark, whole_number, valid | limits | dict.fromkeys(invalid))


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.from_regex(r"-?[019]{1,21}(\.[01]{1,3})?(e-?[0-9])?", fullmatch=True),
        min_size=20,
    )
)
def test_integer_parsing_matches_decimal_arithmetic(spark, texts):
    values = [Decimal(text) for text in texts]
    expected = [
        int(value) if value == int(value) and -(2**63) <= value < 2**63 else None
        for value in values
    ]
    assert evaluate(spark, whole_number, texts) == expected


def test_csv_fields_are_trimmed_then_unquoted_once(spark):
    assert_maps(
        spark,
        field_text,
        {" a ": "a", ' " a" ': " a", '""': "", '"': '"', '"a': '"a', '""a""': '"a"'},
    )


def test_parses_feed_timestamps(spark):
    valid = {
        " 05mar2025:14:30:00.25 ": datetime(2025, 3, 5, 14, 30, 0, 250000),
        "31DEC0001:23:59:59.999999": datetime(1, 12, 31, 23, 59, 59, 999999),
        "2024-02-29": datetime(2024, 2, 29),
    }
    invalid = [
        None,
        "2025-02-29",
        "0000-01-01",
        "00Mar2025:00:00:00.0",
        "5Mar2025:14:30:00.0",
        "05Abc2025:14:30:00.0",
    ]
    assert_maps(spark, parse_feed_time, valid | dict.fromkeys(invalid))


def test_parses_iso_timestamps(spark):
    valid = {
        "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30),
        "2025-03-05": datetime(2025, 3, 5),
    }
    assert_maps(
        spark,
        parse_iso_time,
        valid | dict.fromkeys(["2025-03-05T02:30:00", "2025-03", "2025-04-31", "now"]),
    )


def test_epoch_second_rounds_down(spark):
    cases = {
        datetime(1970, 1, 1, 0, 0, 1, 999999): 1,
        datetime(1969, 12, 31, 23, 59, 59, 1): -1,
    }
    assert_maps(spark, epoch_second, cases, "timestamp_ntz")


def test_as_of_timestamp_captures_current_utc_time_once(spark):
    now = as_of_timestamp()
    first, second = (spark.range(1).select(now).first()[0] for _ in range(2))
    assert first == second
    assert abs(first.replace(tzinfo=UTC) - datetime.now(UTC)) < timedelta(minutes=5)


def test_as_of_timestamp_converts_aware_datetime_to_utc(spark):
    as_of = datetime(2025, 7, 1, 8, tzinfo=timezone(timedelta(hours=8)))
    assert spark.range(1).select(as_of_timestamp(as_of)).first()[0] == datetime(
        2025, 7, 1
    )


def test_price_reply_always_includes_both_json_fields(spark):
    replies = [
        json.loads(reply)
        for reply in evaluate(spark, price_reply, [0.1 + 0.2, None], "double")
    ]
    assert [list(reply.items()) for reply in replies] == [
        [("tarPrice", 0.1 + 0.2), ("message", "great!")],
        [("tarPrice", None), ("message", "great!")],
    ]
