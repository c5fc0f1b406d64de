"""Numeric parsing and validation for dirty input. The library treats NaN and infinite values as null."""

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from priceloom.defaults import MAX_RATING

# ASCII decimal number with optional surrounding spaces. Capture groups: integer part, fraction, exponent.
_NUMBER_PATTERN = r"\A *[+-]?([0-9]+)(?:\.([0-9]+))?(?:[eE]([+-]?[0-9]+))? *\z"
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"


def is_finite(value: Column | str) -> Column:
    """Return true if the value is finite. Spark orders NaN above infinity, so one comparison excludes both."""
    return F.abs(value) < math.inf


def all_finite(col_names: Iterable[str]) -> Column:
    """Return true if all the given columns are finite."""
    return F.expr(" AND ".join(f"abs(`{name}`) < double('inf')" for name in col_names))


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), value)


def readable_number(text: Column) -> Column:
    """Parse a string as a double, or null if invalid. Stricter than a cast, which accepts ``NaN`` or ``4d``."""
    value = F.when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))
    # Zero times infinity is NaN. Unlike `finite`, this form lets Spark parse the string only once.
    return F.nanvl(value + 0.0 * value, F.lit(None))


def whole_number(text: Column) -> Column:
    """Parse a string such as ``12``, ``12.0`` or ``1.2e1`` as a 64-bit integer, or null if invalid.

    The integer check inspects the digits because a double loses precision on large integers.
    """
    digits = F.regexp_replace(text, _NUMBER_PATTERN, "$1$2")
    significant_digits = F.length(F.rtrim(digits, F.lit("0")))
    exponent = F.coalesce(
        F.regexp_extract(text, _NUMBER_PATTERN, 3).try_cast("double"), F.lit(0.0)
    )
    digits_before_point = (
        F.length(F.regexp_extract(text, _NUMBER_PATTERN, 1)) + exponent
    )
    value = (
        F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("long"))
        .when(~text.rlike(_NUMBER_PATTERN), None)
        .when(significant_digits == 0, 0)
        .when(
            significant_digits <= digits_before_point,
            text.try_cast("decimal(20,0)").try_cast("long"),
        )
    )
    # Referencing the expression twice makes codegen extract it into its own method, small enough to JIT-compile.
    return F.greatest(value, value)


def scaled_rating(text: Column, max_rating: float = MAX_RATING) -> Column:
    """Parse a rating and normalize it by `max_rating`, without clipping. Invalid input returns null."""
    return readable_number(text) / max_rating
