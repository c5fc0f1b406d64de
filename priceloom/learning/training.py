"""Distributed training of any number of networks, each on any number of examples.

A model's examples are hash-partitioned into shards of bounded size. In each phase, every shard runs mini-batch
steps from the model's current weights, and the results are averaged, weighted by shard size (McMahan et al.,
2017). The schedule is independent of data size; only the number of shards grows. Examples are shuffled once
for all phases. Small shards are assigned to tasks in groups, where training is vectorized across shards of similar
size. Weights stay in a DataFrame throughout, so the same code trains one model or a million.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from priceloom.defaults import BATCH_SIZE
from priceloom.learning.examples import check_batch_size, scaler_aggregates
from priceloom.learning.model import PriceModel
from priceloom.learning.network import HIDDEN_SIZE, INPUT_SIZE
from priceloom.learning.tasks import train_shard_group
from priceloom.operators.joins import broadcast_if_small
from priceloom.schemas import EXAMPLE_COLUMNS
from priceloom.session import get_core_count, get_shuffle_partition_count

# Target number of shards per group, unless their combined row count is too large. Only shards of similar
# size are vectorized together, so a group must be large enough to hold several of each size.
_SHARDS_PER_GROUP = 512


@dataclass(frozen=True)
class TrainingSettings:
    """Settings for training with proximal Adagrad on squared error.

    Each model runs `steps` consecutive steps, during which its shards are averaged `phases` times. A shard
    holds at most roughly `max_shard_rows` examples, and no more than half the number those steps sample, so every
    example is used. (If hash skew overfills a shard, it runs extra steps instead of skipping examples.)
    None of this depends on the cluster, so the same seed always produces the same model.
    """

    steps: int = 5000
    batch_size: int = BATCH_SIZE
    learning_rate: float = 0.1
    l1_strength: float = 0.001
    seed: int = 0
    phases: int = 3
    max_shard_rows: int = 250_000

    def __post_init__(self):
        check_batch_size(self.batch_size)
        for name in ("steps", "learning_rate", "phases", "max_shard_rows"):
            if getattr(self, name) <= 0:
                raise ValueError(f"{name} must be positive")
        if self.l1_strength < 0 or self.seed < 0:
            raise ValueError("l1_strength and seed must not be negative")


def fit_networks(
    examples: DataFrame,
    model_configs: DataFrame,
    keys: Sequence[str],
    settings: TrainingSettings,
    variant_cols: Sequence[str] = (),
) -> DataFrame:
    """Train one network per row of `model_configs`, on the examples with matching `keys`.

    `examples` contains the keys, a unique ``example_id`` and seven finite numeric columns. `model_configs` contains
    the keys, their ``train_rows`` and the `scaler_aggregates` columns; it is read several times, so it should be
    materialized or local. It may also set ``steps``, ``learning_rate`` and ``l1_strength`` per model, a ``state`` to
    resume from, and a ``held_out_fold``, which excludes the examples with that ``fold_no``.

    Configs with the same keys are distinguished by `variant_cols`. They are trained in the same tasks,
    so their examples are shuffled only once. The result adds the weights in the saved model format, the updated
    ``state`` and ``steps_taken``.
    """
    models = _with_schedule(model_configs, settings)
    model_id_cols = [*keys, *variant_cols]
    shard_layouts = models.select(*keys, "shards", "train_rows")
    if variant_cols:
        shard_layouts = shard_layouts.distinct()
    key_count, shard_count, row_count = shard_layouts.agg(
        F.count("*"), F.sum("shards"), F.sum("train_rows")
    ).first()
    group_count = _count_shard_groups(
        shard_count or 1,
        row_count or 1,
        get_core_count(examples.sparkSession),
        settings,
    )
    fold_cols = ["fold_no"] if "held_out_fold" in model_configs.columns else []
    sharded_examples = (
        examples.select(*keys, *fold_cols, "example_id", *EXAMPLE_COLUMNS)
        .join(
            broadcast_if_small(shard_layouts.drop("train_rows"), key_count), list(keys)
        )
        .withColumn("shard", F.expr("pmod(xxhash64(example_id), shards)"))
    )
    partitioned_examples = _assign_shard_groups(
        sharded_examples.drop("shards"), keys, group_count
    )
    for phase in range(settings.phases):
        models = _average_shard_states(
            _train_shards(
                partitioned_examples, models, keys, group_count, settings, phase
            ),
            model_id_cols,
        )
    return models.drop("shards", "steps").withColumns(_saved_weight_columns())


def fit_variants(
    examples: DataFrame,
    model_configs: DataFrame,
    variant_cols: Sequence[str],
    settings: TrainingSettings,
) -> DataFrame:
    """Run `fit_networks` for a small set of unkeyed model configs that share the same examples."""
    return fit_networks(
        _with_constant_key(examples),
        _with_constant_key(model_configs),
        ["key"],
        settings,
        variant_cols,
    ).drop("key")


def fit_model(
    examples: DataFrame, population: DataFrame, settings: TrainingSettings
) -> PriceModel:
    """Train one network on `examples`, standardized by the statistics of `population`."""
    combined_df = population.select(*EXAMPLE_COLUMNS).unionByName(
        examples.select("example_id"), allowMissingColumns=True
    )
    summary = combined_df.agg(
        F.count("example_id").alias("train_rows"), *scaler_aggregates()
    ).toArrow()
    if not summary["train_rows"][0].as_py() or summary["label_mean"].null_count:
        raise ValueError("there are no complete examples to train on")
    model_config = examples.sparkSession.createDataFrame(summary)
    return PriceModel.from_row(fit_single(examples, model_config, settings))


def fit_single(
    examples: DataFrame, model_config: DataFrame, settings: TrainingSettings
) -> dict:
    """Run `fit_networks` for a single unkeyed model config and return the trained row as a dict."""
    (trained_row,) = fit_variants(examples, model_config, [], settings).collect()
    return trained_row.asDict()


def _with_constant_key(df: DataFrame) -> DataFrame:
    # A plain literal would be constant-folded, turning the equi-join on it into a nested loop join.
    return df.withColumn("key", F.explode(F.array(F.lit(0))))


def _with_schedule(model_configs: DataFrame, settings: TrainingSettings) -> DataFrame:
    """Add defaults for missing config columns and compute each model's number of ``shards``."""
    defaults = {
        "steps": F.lit(settings.steps).cast("long"),
        "learning_rate": F.lit(settings.learning_rate),
        "l1_strength": F.lit(settings.l1_strength),
        "state": F.lit(None).cast("array<double>"),
    }
    shard_rows_sql = f"greatest(1, least({settings.max_shard_rows}, steps * {settings.batch_size} DIV 2))"
    filled_df = model_configs.withColumns(
        {
            name: value
            for name, value in defaults.items()
            if name not in model_configs.columns
        }
    )
    return filled_df.withColumns(
        {
            "shards": F.expr(f"(train_rows - 1) DIV {shard_rows_sql} + 1"),
            "steps_taken": F.expr("0L"),
        }
    )


def _count_shard_groups(
    shard_count: int, row_count: int, core_count: int, settings: TrainingSettings
) -> int:
    """Return the number of shard groups needed to use the available cores and fit each group in task memory."""
    return max(
        min(shard_count, core_count),
        math.ceil(shard_count / _SHARDS_PER_GROUP),
        math.ceil(row_count / settings.max_shard_rows),
    )


def _assign_shard_groups(
    df: DataFrame, keys: Sequence[str], group_count: int
) -> DataFrame:
    """Assign each model's shards to groups and partitions round-robin, avoiding the skew of hash partitioning."""
    group_id = F.pmod(F.hash(*keys) + F.col("shard"), F.lit(group_count)).cast("int")
    return df.withColumn("stack", group_id).repartitionById(
        min(group_count, get_shuffle_partition_count(df.sparkSession)), "stack"
    )


def _train_shards(
    partitioned_examples: DataFrame,
    models: DataFrame,
    keys: Sequence[str],
    group_count: int,
    settings: TrainingSettings,
    phase: int,
) -> DataFrame:
    """Train each shard for one phase from its model's state, returning one row per shard with the updated state."""
    assignments = models.selectExpr(
        "*", "explode(sequence(0L, shards - 1)) AS shard", "0L AS shard_rows"
    )
    # Generate new attribute ids, since Spark treats a cogroup of DataFrames with shared lineage as a self-join.
    assignments = _assign_shard_groups(
        assignments.toDF(*assignments.columns), keys, group_count
    )
    train_args = (
        [*keys, "shard"],
        settings.batch_size,
        settings.seed,
        phase,
        settings.phases,
    )
    return (
        partitioned_examples.groupBy("stack")
        .cogroup(assignments.groupBy("stack"))
        .applyInArrow(
            lambda examples, tasks: train_shard_group(examples, tasks, *train_args),
            assignments.schema,
        )
        .drop("stack", "shard")
    )


def _average_shard_states(shards: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per model with the mean of its shard states, weighted by shard size."""
    passthrough_cols = [
        name
        for name in shards.columns
        if name not in (*keys, "state", "steps_taken", "shard_rows")
    ]
    weight = F.greatest("shard_rows", F.lit(1)).cast("double")
    state = vector_to_array(Summarizer.mean(array_to_vector("state"), weight)).alias(
        "state"
    )
    steps_taken = F.max("steps_taken").alias("steps_taken")
    return shards.groupBy(*keys).agg(
        state, steps_taken, *(F.first(name).alias(name) for name in passthrough_cols)
    )


def _saved_weight_columns() -> dict[str, Column]:
    """Return expressions that slice the flat ``state`` array into the weight columns of a saved model."""

    def row_sql(index: int) -> str:
        return f"slice(state, {index * HIDDEN_SIZE + 1}, {HIDDEN_SIZE})"

    def matrix_sql(first_row: int, row_count: int) -> str:
        return f"array({', '.join(row_sql(first_row + index) for index in range(row_count))})"

    w2_start = INPUT_SIZE + 1
    w3_start = INPUT_SIZE + HIDDEN_SIZE + 2
    weight_exprs = {
        "w1": matrix_sql(0, INPUT_SIZE),
        "b1": row_sql(w2_start - 1),
        "w2": matrix_sql(w2_start, HIDDEN_SIZE),
        "b2": row_sql(w3_start - 1),
        "w3": row_sql(w3_start),
        "b3": f"state[{(w3_start + 1) * HIDDEN_SIZE}]",
    }
    return {name: F.expr(sql) for name, sql in weight_exprs.items()}
