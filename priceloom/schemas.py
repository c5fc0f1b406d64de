"""Input table schemas and the column names used by the price model."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Feature columns, in the order of the model's input layer, and the label column.
FEATURES = (
    "initial_price",
    "inventory_rate",
    "product_score",
    "shop_score",
    "active_time_left",
    "product_cost",
)
LABEL = "target_price"
EXAMPLE_COLUMNS = (*FEATURES, LABEL)

_LONG = LongType()
_DOUBLE = DoubleType()
_STRING = StringType()
_DATE, _TIME = DateType(), TimestampNTZType()
_VECTOR = ArrayType(_DOUBLE)
_MATRIX = ArrayType(_VECTOR)


def _struct(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Schema of a labelled example. Also defines the field order of the labelled CSV files.
EXAMPLE = _struct(**dict.fromkeys(EXAMPLE_COLUMNS, _DOUBLE))

# Network weights and biases, with the scaler statistics for the features and the label.
MODEL = _struct(
    feature_means=_VECTOR,
    feature_scales=_VECTOR,
    label_mean=_DOUBLE,
    label_scale=_DOUBLE,
    w1=_MATRIX,
    b1=_VECTOR,
    w2=_MATRIX,
    b2=_VECTOR,
    w3=_VECTOR,
    b3=_DOUBLE,
)
MODEL_COLUMNS = tuple(MODEL.names)

TABLES = {
    "products": _struct(
        product_id=_LONG,
        user_id=_LONG,
        initial_price=_DOUBLE,
        cost_price=_DOUBLE,
        current_price=_DOUBLE,
    ),
    "product_orders": _struct(
        order_id=_LONG,
        product_id=_LONG,
        order_time=_TIME,
        inventory_rate=_DOUBLE,
        product_score=_STRING,
        vendor_score=_STRING,
        effect_time_left=_DOUBLE,
        logged_at=_TIME,
    ),
    "promotions": _struct(
        promotion_id=_LONG,
        product_id=_LONG,
        highest_price=_DOUBLE,
        lowest_price=_DOUBLE,
        effect_time=_TIME,
        expire_time=_TIME,
    ),
    "promotion_feed": _struct(
        feed_id=_LONG,
        promotion_id=_LONG,
        product_id=_LONG,
        highest_price=_DOUBLE,
        lowest_price=_DOUBLE,
        effect_text=_STRING,
        expire_text=_STRING,
    ),
    "price_updates": _struct(
        update_id=_LONG, product_id=_LONG, new_price=_DOUBLE, sent_at=_TIME
    ),
    "saved_models": StructType(
        [*_struct(model_key=_STRING, model_version=_LONG), *MODEL]
    ),
    "price_requests": _struct(
        request_id=_LONG,
        model_key=_STRING,
        requested_at=_TIME,
        features=_struct(**dict.fromkeys(FEATURES, _VECTOR)),
        caller_prices=_VECTOR,
    ),
    "training_rows": StructType(
        [*_struct(row_id=_LONG, model_key=_STRING, split_name=_STRING), *EXAMPLE]
    ),
    "training_lines": _struct(file_name=_STRING, line_no=_LONG, line_text=_STRING),
    "trade_lines": _struct(file_name=_STRING, line_no=_LONG, line_text=_STRING),
    "pay_counts": _struct(user_id=_LONG, count_date=_DATE, pay_count=_LONG),
    "view_counts": _struct(user_id=_LONG, count_date=_DATE, view_count=_LONG),
}


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from a stored table or has the wrong type."""


def check_schema(table: str, actual_schema: StructType) -> None:
    """Raise `SchemaMismatch` listing any missing or mistyped columns. Extra columns are allowed."""
    actual_types = {
        field.name: field.dataType.simpleString() for field in actual_schema
    }
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in TABLES[table]
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatch(f"table {table}: " + "; ".join(mismatches))
