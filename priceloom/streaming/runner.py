"""Helpers for writing a file stream to a published table with exactly-once semantics."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from priceloom.runtime.files import Location
from priceloom.runtime.inline import create_empty_df
from priceloom.runtime.scratch import temporary_tables
from priceloom.schemas import TABLES
from priceloom.sources.published import PublishedTable
from priceloom.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Pace:
    """Micro-batch size, trigger and state partitioning for a streaming query.

    Without a trigger `interval`, such as ``"1 minute"``, a job processes the available files and returns.
    With one, it polls for new files until it is stopped.

    `state_partitions` is the number of state store partitions and defaults to ``spark.sql.shuffle.partitions``.
    It cannot be changed after the first run, so size it for the cluster that the stream will eventually need.
    """

    files_per_batch: int = 1000
    interval: str | None = None
    state_partitions: int | None = None


AVAILABLE_NOW = Pace()


def read_stream(warehouse: Warehouse, table: str, pace: Pace) -> DataFrame:
    """Read an input table as a file stream using its declared schema."""
    path = warehouse.input_path(table)
    if Location(warehouse.spark, path).is_file():
        # The file source requires a directory or a glob, so express a single file as a glob.
        parent_dir, _, file_name = path.rpartition("/")
        path = f"{parent_dir}/{{{file_name}}}"
    reader = warehouse.spark.readStream.schema(TABLES[table])
    # By default Spark ignores a file that is a week older than the newest one it has seen.
    return reader.options(
        maxFilesPerTrigger=pace.files_per_batch, maxFileAge="36500d"
    ).parquet(path)


def read_deduplicated_stream(warehouse: Warehouse, table: str, pace: Pace) -> DataFrame:
    """Read a stream deduplicated by ID (the first column). Duplicates can arrive at any time, so state never expires."""
    return read_stream(warehouse, table, pace).dropDuplicates(TABLES[table].names[:1])


def write_stream_to_table(
    table: PublishedTable,
    stream_df: DataFrame,
    pace: Pace,
    transform: Callable[[DataFrame, int], DataFrame] | None = None,
) -> DataFrame:
    """Append each transformed micro-batch and return the table's rows. `KeyedTable` upserts; `DailyTotals` accumulates."""

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.append(
            transform(batch_df, batch_id) if transform else batch_df, batch_id=batch_id
        )

    run_batches(table, stream_df, pace, append_batch)
    return table.read()


def run_batches(
    table: PublishedTable,
    stream_df: DataFrame,
    pace: Pace,
    process_batch: Callable[[DataFrame, int], None],
) -> None:
    """Call `process_batch` for each micro-batch not yet committed to the table.

    `process_batch` must publish to the table with ``batch_id`` in its notes. Rows and notes are committed atomically,
    so a batch that Spark replays after a restart is detected. If no file has ever arrived, `process_batch` is called
    once with an empty batch.
    """

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.refresh()
        if has_applied(table, batch_id):
            # Stateful operators commit their state only if the batch is consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            with temporary_tables():
                process_batch(batch_df, batch_id)

    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(handle_batch)
        .trigger(**trigger)
    )
    with _configure_state_store(table.spark, pace):
        query = writer.option("checkpointLocation", f"{table.path}/checkpoint").start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not table.exists:
        handle_batch(create_empty_df(table.spark, stream_df.schema), -1)


def has_applied(table: PublishedTable, batch_id: int) -> bool:
    return "batch_id" in table.notes and batch_id <= table.notes["batch_id"]


@contextmanager
def _configure_state_store(spark: SparkSession, pace: Pace) -> Iterator[None]:
    """Apply state store defaults to queries started in this block, unless the session already sets them.

    State holds one row per product or ID, so RocksDB is used to keep it on disk rather than on the heap.
    """
    prefix = "spark.sql.streaming.stateStore"
    defaults = {
        f"{prefix}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        f"{prefix}.rocksdb.changelogCheckpointing.enabled": "true",
        f"{prefix}.rocksdb.trackTotalNumberOfRows": "false",
    }
    overrides = {
        name: value
        for name, value in defaults.items()
        if spark.conf.get(name, None) is None
    }
    if pace.state_partitions:
        overrides["spark.sql.shuffle.partitions"] = str(pace.state_partitions)
    original_conf = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
