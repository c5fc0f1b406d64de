"""The catalogue schema and the transformations for each kind of price write-back.

The product table is owned by the shop and changes daily. The catalogue owns only the written-back prices,
and tracks their origin so that out-of-order updates can be rejected and applied updates rolled back.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from priceloom.schemas import TABLES
from priceloom.shop.price_updates import UPDATE_SORT_COLUMNS

BY_MODEL, BY_UPDATE = "model", "update"

_UPDATE_SCHEMA = StructType(
    [TABLES["price_updates"][name] for name in UPDATE_SORT_COLUMNS]
)

# ``set_by`` is null while a product uses its source price. ``last_update`` identifies the last applied price update.
# ``model_price`` is the last price set by repricing, and ``model_after`` is the value of ``last_update`` at that time.
PRICE_ORIGIN_SCHEMA = (
    StructType()
    .add("set_by", "string")
    .add("last_update", _UPDATE_SCHEMA)
    .add("model_price", "double")
    .add("model_after", _UPDATE_SCHEMA)
)
CATALOGUE_SCHEMA = StructType([*TABLES["products"], *PRICE_ORIGIN_SCHEMA])

_ATTRIBUTE_COLUMNS = ("user_id", "initial_price", "cost_price")


def with_published_prices(products: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Override each product's ``current_price`` with its written-back catalogue price, if it has one."""
    published_prices = catalogue.dropna(subset="set_by").select(
        "product_id", F.col("current_price").alias("written_price")
    )
    joined = products.join(published_prices, "product_id", "left")
    return joined.withColumn(
        "current_price", F.coalesce("written_price", "current_price")
    ).select(products.columns)


def get_unique_prices(prices: DataFrame, price_column: str) -> DataFrame:
    """Deduplicate to one non-null ``new_price`` per product. Conflicts raise an error; the caller must resolve them."""
    min_price = F.min(price_column)
    conflict_error = F.raise_error(
        F.format_string("product %d was given more than one price", "product_id")
    )
    unique_price = (
        F.when(min_price < F.max(price_column), conflict_error)
        .otherwise(min_price)
        .alias("new_price")
    )
    return (
        prices.select("product_id", price_column)
        .dropna()
        .groupBy("product_id")
        .agg(unique_price)
    )


def apply_model_prices(df: DataFrame) -> DataFrame:
    """Apply the model's ``new_price`` to each catalogue row."""
    price = F.col("new_price")
    return df.withColumns(
        {
            "current_price": price,
            "set_by": F.lit(BY_MODEL),
            "model_price": price,
            "model_after": F.col("last_update"),
        }
    )


def apply_updates(df: DataFrame) -> DataFrame:
    """Apply the joined price update to each catalogue row."""
    return df.withColumns(
        {
            "current_price": F.col("new_price"),
            "set_by": F.lit(BY_UPDATE),
            "last_update": F.struct(*UPDATE_SORT_COLUMNS),
        }
    )


def apply_newer_updates(df: DataFrame) -> DataFrame:
    """Filter to rows whose update is newer than ``last_update``, then call `apply_updates`."""
    return apply_updates(df.filter(_sent_after("last_update")))


def roll_back_updates(df: DataFrame) -> DataFrame:
    """Roll back each catalogue row as if its joined update, which may be null, were the last one applied."""
    use_update_price = F.col("update_id").isNotNull() & _sent_after("model_after")
    fallback_price = F.coalesce("model_price", "current_price")
    return df.withColumns(
        {
            "current_price": F.when(use_update_price, F.col("new_price")).otherwise(
                fallback_price
            ),
            "set_by": F.when(use_update_price, BY_UPDATE).when(
                F.col("model_price").isNotNull(), BY_MODEL
            ),
            "last_update": F.when(
                F.col("update_id").isNotNull(), F.struct(*UPDATE_SORT_COLUMNS)
            ),
        }
    )


def sync_with_products(catalogue: DataFrame, products: DataFrame) -> DataFrame:
    """Merge the current products into the catalogue, recording each row's change type in ``outcome``.

    Deleted products are returned with null attributes and a null ``current_price``.
    """
    target, source = F.col("stored"), F.col("today")
    outcome = (
        F.when(target.isNull(), "inserted")
        .when(source.isNull(), "deleted")
        .when(
            _build_attribute_struct(target) == _build_attribute_struct(source), "kept"
        )
        .otherwise("updated")
    )
    has_published_price = source.isNotNull() & target["set_by"].isNotNull()
    return (
        catalogue.select("product_id", F.struct("*").alias("stored"))
        .join(
            products.select("product_id", F.struct("*").alias("today")),
            "product_id",
            "full",
        )
        .select(
            "product_id",
            outcome.alias("outcome"),
            *(source[name].alias(name) for name in _ATTRIBUTE_COLUMNS),
            F.when(has_published_price, target["current_price"])
            .otherwise(source["current_price"])
            .alias("current_price"),
            *(target[name].alias(name) for name in PRICE_ORIGIN_SCHEMA.names),
        )
    )


def _sent_after(watermark_column: str) -> Column:
    return F.col(watermark_column).isNull() | (
        F.struct(*UPDATE_SORT_COLUMNS) > F.col(watermark_column)
    )


def _build_attribute_struct(product: Column) -> Column:
    """Pack the product attributes into a struct for null-safe comparison."""
    return F.struct(*(product[name].alias(name) for name in _ATTRIBUTE_COLUMNS))
