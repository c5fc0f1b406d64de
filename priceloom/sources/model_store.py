"""Versioned storage for price models."""

import logging
import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from priceloom.learning.model import PriceModel
from priceloom.runtime.files import Location
from priceloom.runtime.inline import create_empty_df
from priceloom.schemas import TABLES
from priceloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_TABLE = "saved_models"
_PRIMARY_KEY = ["model_key", "model_version"]


class ModelStore:
    """A model registry combining models exported to the data directory with those registered in the output directory.

    The store is append-only. A key's current model is its highest version, so there is no
    separate pointer that could reference a partially written model.
    """

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self.registered = warehouse.output_table(_TABLE)

    def versions(self) -> DataFrame:
        """Return one row per model key and version."""
        spark = self._warehouse.spark
        if Location(spark, self._warehouse.input_path(_TABLE)).exists():
            exported = self._unregistered(self._warehouse.read_input(_TABLE))
        else:
            exported = create_empty_df(spark, TABLES[_TABLE])
        return (
            exported.unionByName(self.registered.read())
            if self.registered.exists
            else exported
        )

    def load(
        self, model_key: str, model_version: int | None = None
    ) -> PriceModel | None:
        """Load the given version of a model, defaulting to the latest. Return None if not found."""
        versions = self.versions().filter(F.col("model_key") == model_key)
        if model_version is not None:
            versions = versions.filter(F.col("model_version") == model_version)
        latest_row = versions.orderBy(F.desc("model_version")).first()
        if latest_row is None:
            log.warning(
                "No model found for key %r; nothing can be priced with it", model_key
            )
            return None
        return PriceModel.from_row(latest_row)

    def greatest_version(self, model_key: str | None = None) -> int | None:
        """Return the highest version for `model_key`, or across all keys if it is omitted."""
        versions = self.versions()
        if model_key is not None:
            versions = versions.filter(F.col("model_key") == model_key)
        return versions.agg(F.max("model_version")).first()[0]

    def next_version(self, model_key: str | None = None) -> int:
        """Return the current Unix time in seconds or the highest version plus one, whichever is greater."""
        return max(int(time.time()), (self.greatest_version(model_key) or 0) + 1)

    def registered_as(self, model_version: int) -> DataFrame:
        """Return the registered models with the given version, across all keys."""
        if not self.registered.exists:
            return create_empty_df(self._warehouse.spark, TABLES[_TABLE])
        return self.registered.read().filter(F.col("model_version") == model_version)

    def has_registered(self, model_key: str, model_version: int) -> bool:
        return (
            not self.registered_as(model_version)
            .filter(F.col("model_key") == model_key)
            .isEmpty()
        )

    def register(self, models: DataFrame) -> None:
        """Register models atomically, skipping versions that are already registered."""
        self.registered.append(self._unregistered(models.select(*TABLES[_TABLE].names)))

    def save(self, model: PriceModel, model_key: str, model_version: int) -> None:
        """Register a single model."""
        key_cols = {
            "model_key": F.lit(model_key),
            "model_version": F.lit(model_version).cast("long"),
        }
        self.register(model.to_frame(self._warehouse.spark).withColumns(key_cols))

    def _unregistered(self, models: DataFrame) -> DataFrame:
        return (
            models.join(self.registered.read(), _PRIMARY_KEY, "left_anti")
            if self.registered.exists
            else models
        )
