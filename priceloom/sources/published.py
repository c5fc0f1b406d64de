"""Versioned result tables with atomic commits.

Spark writes each change to a new directory, and a single journal entry then commits the table's
directory list. Committed data is never overwritten or deleted, so an interrupted job leaves the
previous version readable and a job can read the table it is replacing.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from priceloom.operators.joins import KeyList
from priceloom.runtime.files import Location
from priceloom.runtime.inline import create_empty_df
from priceloom.sources.journal import Journal

log = logging.getLogger(__name__)

# Tiered compaction threshold: this many directories in one tier are merged into one in the next tier.
FOLDERS_PER_MERGE = 32


class PublishedTable:
    """A table that supports replace and append. Metadata (`notes`) is committed atomically with the data."""

    partition_columns: tuple[str, ...] = ()

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.path = path
        self._format = file_format
        self._options = dict(options or {})
        self.refresh()

    def refresh(self) -> None:
        """Load the latest table version. Committing against a stale version fails."""
        self._journal = Journal(self.spark, f"{self.path}/journal")

    @property
    def version(self) -> int:
        """The number of commits to the table."""
        return self._journal.length

    @property
    def exists(self) -> bool:
        return self.version > 0

    @property
    def notes(self) -> dict[str, Any]:
        return self._journal.last.get("notes", {})

    @property
    def folders(self) -> list[str]:
        """The data directories of the current version, oldest first."""
        return [self._folder(write_id) for write_id in self._writes]

    def read(self) -> DataFrame:
        return self._read(self.folders)

    def read_last_write(self) -> DataFrame:
        """Read only the rows added by the latest write."""
        return self._read(self.folders[-1:])

    def read_before_last_write(self) -> DataFrame:
        """Read the current version, excluding rows added by the latest write."""
        return self._read(self.folders[:-1])

    def replace(self, df: DataFrame, **notes: Any) -> None:
        self._record({self._write(df): 0}, df.schema, notes)

    def append(self, df: DataFrame, **notes: Any) -> None:
        self._record({**self._merged_writes(), self._write(df): 0}, df.schema, notes)

    @property
    def _writes(self) -> dict[str, int]:
        """The current write IDs, oldest first, each mapped to its tier (how many times its rows were compacted)."""
        return self._journal.last.get("writes", {})

    @property
    def _schema(self) -> StructType:
        return StructType.fromJson(self._journal.last["schema"])

    def _folder(self, write_id: str) -> str:
        return f"{self.path}/data/write={write_id}"

    def _merged_writes(self) -> dict[str, int]:
        """Compact any full tiers and return the resulting writes. This limits small files from streaming appends."""
        return self._merge_generations(self._writes, FOLDERS_PER_MERGE, self._read)

    def _merge_generations(
        self,
        writes: dict[str, int],
        threshold: int,
        read: Callable[[list[str]], DataFrame],
    ) -> dict[str, int]:
        for tier in sorted(set(writes.values())):
            tier_writes = [write_id for write_id in writes if writes[write_id] == tier]
            if len(tier_writes) >= threshold:
                compacted_id = self._write(
                    read([self._folder(write_id) for write_id in tier_writes])
                )
                writes = {
                    write_id: writes[write_id]
                    for write_id in writes
                    if write_id not in tier_writes
                } | {compacted_id: tier + 1}
        return writes

    def _write(self, df: DataFrame) -> str:
        write_id = f"v{self.version + 1}-{uuid4().hex}"
        writer = df.write.format(self._format).options(**self._options)
        writer.partitionBy(*self.partition_columns).save(self._folder(write_id))
        return write_id

    def _record(
        self, writes: dict[str, int], schema: StructType, notes: dict[str, Any]
    ) -> None:
        self._journal.record(
            {
                "writes": writes,
                "schema": schema.jsonValue(),
                "notes": {**self.notes, **notes},
            }
        )
        log.info("Published version %d of %s", self.version, self.path)

    def _read(self, paths: list[str]) -> DataFrame:
        if not self.exists:
            raise FileNotFoundError(f"no table has been published at {self.path}")
        if not paths:
            return create_empty_df(self.spark, self._schema)
        reader = self.spark.read.format(self._format).schema(self._schema)
        return (
            reader.options(basePath=f"{self.path}/data", **self._options)
            .load(paths)
            .drop("write")
        )


class ScreenedTable(PublishedTable):
    """A table of typed rows and quarantined rows, written in one pass and committed together.

    Rows are partitioned into ``screening=accepted`` and ``screening=quarantined``; see `with_validation_status`.
    """

    partition_columns = ("screening",)

    def accepted(self) -> DataFrame:
        return (
            self.read()
            .filter(F.col("screening") == "accepted")
            .drop("screening", "raw")
        )

    def quarantined(self) -> DataFrame:
        """Return the rejected rows, with their original strings in the ``raw`` struct."""
        return self.read().filter(F.col("screening") == "quarantined").drop("screening")


def with_validation_status(
    df: DataFrame, is_valid: Column, raw_columns: Sequence[str]
) -> DataFrame:
    """Mark rows as accepted or quarantined for a `ScreenedTable`. Only quarantined rows keep their raw values."""
    return df.withColumns(
        {
            "raw": F.when(is_valid, None).otherwise(F.struct(*raw_columns)),
            "screening": F.when(is_valid, "accepted").otherwise("quarantined"),
        }
    ).drop(*raw_columns)


class KeyedTable(PublishedTable):
    """A merge-on-read table with one row per key, where an upsert writes only the changed rows.

    Reads apply the deltas to the latest base snapshot. Deltas are compacted in groups of `max_changes`, and the
    base is rewritten only once their total size reaches its size, keeping write volume proportional to the upserts.
    """

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str], max_changes: int = 16
    ):
        super().__init__(spark, path)
        self.keys = list(keys)
        self._max_changes = max_changes

    def read(self, key_filter: KeyList | None = None) -> DataFrame:
        """Read all rows, or those matching `key_filter`. The filter is applied first, so other keys are never shuffled."""

        def read_filtered(paths: list[str]) -> DataFrame:
            return (
                key_filter.matching(self._read(paths))
                if key_filter
                else self._read(paths)
            )

        df = read_filtered(self.folders[:1])
        if delta_paths := self.folders[1:]:
            deltas = read_filtered(delta_paths)
            latest_deltas = self._newest(deltas) if len(delta_paths) > 1 else deltas
            df = df.join(deltas, self.keys, "left_anti").unionByName(latest_deltas)
        return df.select(self._schema.names).drop("table_version")

    def replace(self, df: DataFrame, **notes: Any) -> None:
        super().replace(self._numbered(df), **notes)

    def append(self, df: DataFrame, **notes: Any) -> None:
        """Upsert rows. Keys must be unique and non-null."""
        super().append(self._numbered(df), **notes)

    upsert = append

    def upsert_if_any(self, df: DataFrame) -> int:
        """Upsert `df`, evaluating it only once, and return its row count. No version is committed if it is empty."""
        df = self._numbered(df)
        write_id = self._write(df)
        row_count = (
            self.spark.read.schema(df.schema).parquet(self._folder(write_id)).count()
        )
        if row_count:
            self._record({**self._merged_writes(), write_id: 0}, df.schema, {})
        else:
            Location(self.spark, self._folder(write_id)).remove()
        return row_count

    def _merged_writes(self) -> dict[str, int]:
        if len(self.folders) <= self._max_changes:
            return self._writes
        base_size, *delta_sizes = (
            Location(self.spark, path).size() for path in self.folders
        )
        if sum(delta_sizes) >= base_size:
            return {self._write(self.read()): 0}
        base_write, *delta_writes = self._writes.items()
        compacted_writes = self._merge_generations(
            dict(delta_writes),
            self._max_changes,
            lambda paths: self._newest(self._read(paths)),
        )
        return dict([base_write]) | compacted_writes

    def _newest(self, deltas: DataFrame) -> DataFrame:
        recency_rank = F.row_number().over(
            Window.partitionBy(self.keys).orderBy(F.desc("table_version"))
        )
        return (
            deltas.withColumn("table_age", recency_rank)
            .filter(F.col("table_age") == 1)
            .drop("table_age")
        )

    def _numbered(self, df: DataFrame) -> DataFrame:
        """Tag rows with their commit version so that later writes take precedence."""
        return df.withColumn("table_version", F.lit(self.version + 1))


class DailyTotals(PublishedTable):
    """Totals by key and day, partitioned by day. Appends read and rewrite only the affected partitions."""

    def __init__(self, spark: SparkSession, path: str, key: str, day_col: str):
        super().__init__(spark, path)
        self._key = key
        self._day = day_col
        self.partition_columns = (day_col,)

    def read(self) -> DataFrame:
        return super().read().select(self._schema.names)

    def append(self, df: DataFrame, **notes: Any) -> None:
        """Add the measure columns to the stored totals. `df` is evaluated twice, and its day column must be non-null."""
        partitions = {
            f"{self._day}={day}" for (day,) in df.select(self._day).distinct().collect()
        }
        unchanged_writes = {
            write_id: 0
            for write_id in self._writes
            if write_id.rpartition("/")[2] not in partitions
        }
        if affected_paths := [
            self._folder(write_id)
            for write_id in self._writes
            if write_id not in unchanged_writes
        ]:
            df = df.unionByName(self._read(affected_paths))
        sums = (
            F.sum(name).alias(name)
            for name in df.columns
            if name not in (self._key, self._day)
        )
        totals = df.groupBy(self._key, self._day).agg(*sums)
        write_id = self._write(totals.hint("rebalance", self._day))
        self._record(
            unchanged_writes
            | {f"{write_id}/{partition}": 0 for partition in sorted(partitions)},
            totals.schema,
            notes,
        )
