"""Online training on a stream of labelled examples."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from priceloom.learning.examples import filter_complete_examples
from priceloom.learning.online import OnlineState, update_online_state
from priceloom.learning.scoring import PREDICTION_COL, predict
from priceloom.learning.training import TrainingSettings
from priceloom.runtime.scratch import materialize
from priceloom.schemas import LABEL
from priceloom.sources.warehouse import Warehouse
from priceloom.streaming.runner import AVAILABLE_NOW, Pace, read_stream, run_batches

MICRO_BATCH_TRAINING = TrainingSettings(steps=1500, phases=2)


def stream_train_regressor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: TrainingSettings = MICRO_BATCH_TRAINING,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Train a network incrementally on each micro-batch and return its final predictions for the test set.

    After each batch, the model is published as ``streamed_model`` along with the state needed to resume training,
    so no batch is reread or trained on twice.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    table = warehouse.output_table("streamed_model")

    def load_state() -> OnlineState | None:
        return OnlineState(**table.notes["state"]) if table.exists else None

    def train_on_batch(batch_df: DataFrame, batch_id: int) -> None:
        if state := update_online_state(
            materialize(batch_df, spark), load_state(), settings
        ):
            table.replace(
                state.model.to_frame(spark), batch_id=batch_id, state=asdict(state)
            )

    train_df = filter_complete_examples(
        read_stream(warehouse, "training_rows", pace), "train"
    )
    run_batches(
        table, train_df.withColumnRenamed("row_id", "example_id"), pace, train_on_batch
    )
    test_df = filter_complete_examples(warehouse.read("training_rows"), "test")
    return predict(test_df, load_state().model if table.exists else None).select(
        "row_id", LABEL, PREDICTION_COL
    )
