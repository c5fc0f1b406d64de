"""Intermediate tables written to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from priceloom.runtime.files import Location

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_intermediate_tables: ContextVar[list[Location] | None] = ContextVar(
    "intermediate_tables", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``). It may be unset only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="priceloom-"))
    return sc.getCheckpointDir()


def generate_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder, grouped by application ID to allow per-application cleanup."""
    return f"{get_shared_folder(spark)}/priceloom/{spark.sparkContext.applicationId}/{prefix}-{uuid4().hex}"


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write `df` to Parquet and read it back, optionally through another session.

    This truncates the lineage and gives the planner accurate size statistics, so later joins
    broadcast the table exactly when it is small enough. The files are deleted when the enclosing
    `temporary_tables` block exits, or at application exit if there is no such block.
    """
    spark = spark or df.sparkSession
    path = generate_scratch_path(spark, "intermediate")
    if (tracked_tables := _intermediate_tables.get()) is not None:
        tracked_tables.append(Location(spark, path))
    df.write.parquet(path)
    if tracked_tables is None:
        Location(spark, path).remove_at_exit()
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_tables() -> Iterator[None]:
    """Track the tables written by `materialize` inside the block and delete them on exit."""
    tracked_tables: list[Location] = []
    token = _intermediate_tables.set(tracked_tables)
    try:
        yield
    finally:
        _intermediate_tables.reset(token)
        for table in tracked_tables:
            table.remove()
