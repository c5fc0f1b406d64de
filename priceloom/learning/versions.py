"""Look up the saved model version that applies to each row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from priceloom.defaults import DEFAULT_MODEL_KEY
from priceloom.functions.times import epoch_second
from priceloom.learning.scoring import pack_model
from priceloom.operators.joins import balanced_join, broadcast_if_small
from priceloom.operators.ranking import max_row_per_key, top_per_group
from priceloom.operators.search import SortedLookup
from priceloom.operators.slicing import MAX_SLICES
from priceloom.operators.temporal import asof_join

_MODEL_BYTES = 2048


def get_current_models(models: DataFrame) -> DataFrame:
    """Return the latest ``model_version`` and its ``model`` for each key."""
    versions = models.select("model_key", "model_version", pack_model())
    return max_row_per_key(versions, ["model_key"], ["model_version"])


def get_last_two_models(models: DataFrame) -> DataFrame:
    """Return each key's ``newest`` and ``previous`` version and model; ``previous`` is null if there is only one."""
    version = F.struct("model_version", pack_model())
    return (
        top_per_group(models, "model_key", [F.desc("model_version")], 2)
        .groupBy("model_key")
        .agg(
            F.max_by(version, "model_version").alias("newest"),
            F.when(F.count("*") == 2, F.min_by(version, "model_version")).alias(
                "previous"
            ),
        )
    )


def join_by_product_key(products: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Join each product to the `lookup_df` row keyed by its id as a decimal string, falling back to the default key.

    Also adds the resolved ``model_key`` and an ``own_model`` flag for product-specific matches. The join key is the
    product id, so the shuffle is shared with other joins by product.
    """
    non_default_df = _get_non_default_rows(lookup_df).withColumn(
        "product_id", F.col("model_key").try_cast("long")
    )
    exact_key_df = non_default_df.filter(
        F.col("product_id").cast("string") == F.col("model_key")
    )
    return _fall_back_to_default(
        products.join(exact_key_df, "product_id", "left"), lookup_df
    )


def with_requested_model(requests: DataFrame, models: DataFrame) -> DataFrame:
    """Return each request once, with the current model for its exact key, falling back to the default key."""
    current_models = get_current_models(models)
    joined_df = balanced_join(
        requests,
        _get_non_default_rows(current_models),
        "model_key",
        "request_id",
        "left",
        drop_copies=True,
        lookup_row_bytes=_MODEL_BYTES,
    )
    return _fall_back_to_default(joined_df, current_models).drop("own_model")


def join_all_model_versions(examples: DataFrame, models: DataFrame) -> DataFrame:
    """Join each labelled row to every ``model_version`` and ``model`` for its key."""
    versions = models.select("model_key", "model_version", "label_scale", pack_model())
    return balanced_join(
        examples, versions, "model_key", "row_id", lookup_row_bytes=_MODEL_BYTES
    )


def with_model_as_of(
    events: DataFrame,
    versions: DataFrame,
    time_col: str,
    event_id_col: str,
    max_searched: int = MAX_SLICES,
) -> DataFrame:
    """Add a single key's ``model_version`` and ``model`` as of each event's time, or nulls if none applies.

    Uses a sorted lookup for up to `max_searched` versions and an as-of join for longer histories.
    """
    events = events.withColumn("second", epoch_second(F.col(time_col)))
    version_count = versions.count()
    if version_count <= max_searched:
        version_lookup = SortedLookup(versions, F.col("model_version"))
        ranked_df = version_lookup.with_count(
            events, lambda version: version <= F.col("second"), "rank"
        )
        versioned_df = ranked_df.withColumn(
            "model_version", version_lookup.at(F.col("rank") - 1)
        ).drop("rank")
    else:
        history = versions.select(
            F.col("model_version").alias("since"), "model_version"
        )
        versioned_df = asof_join(
            events, history, [], ("second", event_id_col), ("since", "since")
        )
    models = broadcast_if_small(
        versions.select("model_version", pack_model()), version_count, _MODEL_BYTES
    )
    return versioned_df.drop("second").join(models, "model_version", "left")


def _get_non_default_rows(lookup_df: DataFrame) -> DataFrame:
    return lookup_df.filter(F.col("model_key") != DEFAULT_MODEL_KEY).select(
        "model_key", _value_struct(lookup_df).alias("own")
    )


def _fall_back_to_default(joined_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Fill unmatched rows from the default key's row, using a scalar subquery to avoid a second join."""
    default_value = (
        lookup_df.filter(F.col("model_key") == DEFAULT_MODEL_KEY)
        .select(_value_struct(lookup_df))
        .scalar()
    )
    is_matched = F.col("own").isNotNull()
    resolved_cols = {
        "model_key": F.when(is_matched, F.col("model_key")).otherwise(
            DEFAULT_MODEL_KEY
        ),
        "own_model": is_matched,
        "chosen": F.coalesce("own", default_value),
    }
    return (
        joined_df.withColumns(resolved_cols)
        .select("*", "chosen.*")
        .drop("own", "chosen")
    )


def _value_struct(lookup_df: DataFrame) -> Column:
    return F.struct(*(name for name in lookup_df.columns if name != "model_key"))
