"""Price limits, rounding, and the JSON price response for the shop front end."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from priceloom.defaults import MAX_PRICE, MIN_PRICE, REPLY_MESSAGE

REPLY_SCHEMA = "tarPrice double, message string"


def clamp(
    value: Column, lower_bound: Column | float, upper_bound: Column | float
) -> Column:
    """Clamp a value, checking the upper bound first. Null values stay null and null bounds are ignored."""
    return (
        F.when(value > upper_bound, upper_bound)
        .when(value < lower_bound, lower_bound)
        .otherwise(value)
    )


def clamp_to_global_limits(
    price: Column, min_price: float = MIN_PRICE, max_price: float = MAX_PRICE
) -> Column:
    """Clamp a price to the platform-wide range, without rounding."""
    if min_price > max_price:
        raise ValueError(f"min_price {min_price} exceeds max_price {max_price}")
    return clamp(price, min_price, max_price)


def apply_promotion_limits(
    price: Column, min_price: Column, max_price: Column
) -> Column:
    """Clamp an out-of-range price to the promotion limits; otherwise round it to the nearest integer.

    Uses half-even rounding. Limits are never rounded, and rounding can cross a limit: 19.6 with
    a cap of 19.7 becomes 20. Apply `clamp` to the result to enforce the limits strictly.
    """
    return (
        F.when(price > max_price, max_price)
        .when(price < min_price, min_price)
        .otherwise(F.rint(price))
    )


def price_reply(price: Column, message: str = REPLY_MESSAGE) -> Column:
    """Build the JSON response for a price. A missing price is serialized as null, never omitted."""
    response = F.struct(price.alias("tarPrice"), F.lit(message).alias("message"))
    return F.to_json(response, {"ignoreNullFields": "false"})
