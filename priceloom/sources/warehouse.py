"""Access to a job's input and output tables."""

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from priceloom.runtime.files import Location
from priceloom.runtime.scratch import generate_scratch_path
from priceloom.schemas import TABLES, check_schema
from priceloom.session import get_core_count
from priceloom.shop.catalogue import with_published_prices
from priceloom.sources.csv_files import read_lines
from priceloom.sources.published import KeyedTable, PublishedTable

_NEGLIGIBLE_BYTES = 128 * 1024
_BLOCK_BYTES = 32 * 1024 * 1024


class Warehouse:
    """A read-only data directory of ``<table>.parquet`` tables, overlaid with an output directory.

    Every job reads the current contents of the data directory, overlaid with the prices and promotion feed changes
    that earlier jobs wrote to the output directory. If no output directory is given, results are written to a new
    directory under ``spark.checkpoint.dir``.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, output_dir: str | None = None
    ):
        self.spark = spark
        self._data_dir = data_dir
        self._output_dir = output_dir

    @property
    def output_dir(self) -> str:
        self._output_dir = self._output_dir or generate_scratch_path(
            self.spark, "output"
        )
        return self._output_dir

    def input_path(self, table: str) -> str:
        return f"{self._data_dir}/{table}.parquet"

    def output_path(self, name: str) -> str:
        return f"{self.output_dir}/{name}"

    def progress_path(self, job: str, model_key: str | None = None) -> str:
        """Return the journal path for a resumable job. Each model key has its own journal."""
        return self.output_path(
            f"progress/{job}"
            + ("" if model_key is None else f"/key-{quote(model_key, safe='')}")
        )

    def output_table(self, name: str) -> PublishedTable:
        return PublishedTable(self.spark, self.output_path(name))

    def catalogue(self) -> KeyedTable:
        """Return the stored ``products`` table that prices are written back to; see `priceloom.shop.catalogue`."""
        return KeyedTable(self.spark, self.output_path("products"), ["product_id"])

    def read_input(self, table: str) -> DataFrame:
        """Read a table from the data directory using its declared schema."""
        return self.spark.read.schema(TABLES[table]).parquet(self.input_path(table))

    def read(self, table: str) -> DataFrame:
        """Read a table's declared columns with any published changes applied."""
        return self._overlaid(table, self.read_input(table))

    def read_shop(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Read the inputs to every repricing job: products, orders and promotions."""
        return (
            self.read("products"),
            self.read("product_orders"),
            self.read("promotions"),
        )

    def read_checked(self, table: str) -> DataFrame:
        """Read all stored columns of a table, validating that the declared columns are present."""
        df = self.spark.read.parquet(self.input_path(table))
        check_schema(table, df.schema)
        return self._overlaid(table, df)

    def with_feed_changes(self, promotions: DataFrame) -> DataFrame:
        """Return promotions with the merged feed changes upserted and flagged by ``from_feed``."""
        promotions = promotions.withColumn("from_feed", F.lit(False))
        merged_table = self.output_table("promotions")
        if not merged_table.exists:
            return promotions
        changes = merged_table.read().filter("from_feed")
        unchanged = promotions.join(changes, "promotion_id", "left_anti")
        return unchanged.unionByName(changes, allowMissingColumns=True).select(
            promotions.columns
        )

    def read_lines(self, table: str, csv_path: str | None = None) -> DataFrame:
        """Read numbered CSV lines from `csv_path` if given, otherwise from the landing table."""
        return (
            self._spread(read_lines(self.spark, csv_path), csv_path)
            if csv_path
            else self.read_spread(table)
        )

    def read_spread(self, table: str) -> DataFrame:
        """Read an input table, repartitioning as needed for work that costs far more per row than the scan."""
        return self._spread(self.read_input(table), self.input_path(table))

    def _spread(self, df: DataFrame, path: str) -> DataFrame:
        """Repartition by the leading key columns if the input is too small to give every core a block."""
        size_bytes = Location(self.spark, path).size()
        num_cores = get_core_count(self.spark)
        should_repartition = _NEGLIGIBLE_BYTES < size_bytes < num_cores * _BLOCK_BYTES
        return df.repartition(num_cores, *df.columns[:2]) if should_repartition else df

    def _overlaid(self, table: str, df: DataFrame) -> DataFrame:
        if self._output_dir and table == "promotions":
            return self.with_feed_changes(df).drop("from_feed")
        if (
            self._output_dir
            and table == "products"
            and (catalogue := self.catalogue()).exists
        ):
            return with_published_prices(df, catalogue.read())
        return df
