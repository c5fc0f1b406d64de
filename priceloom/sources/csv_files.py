"""Read CSV files as numbered raw lines or as typed DataFrames with columns matched by header."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from priceloom.functions.numbers import whole_number
from priceloom.functions.times import parse_iso_time
from priceloom.operators.csv_lines import parse_fields_by_header
from priceloom.runtime.scratch import materialize
from priceloom.sources.published import PublishedTable

# Export format: a header validated on read, ISO dates and timestamps, and unquoted empty column names.
CSV_OPTIONS = {
    "header": "true",
    "enforceSchema": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "emptyValue": "",
}


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read all files under `path` into rows of ``file_name``, ``line_no`` (1-based) and ``line_text``.

    Large files are read in parallel, one block per task. Only the per-block line counts are sorted,
    so numbering never shuffles a whole file into a single partition. If `path` points to a
    published export, the files of its current version are read.
    """
    paths = PublishedTable(spark, path).folders or [path]
    lines = materialize(
        spark.read.text(paths, recursiveFileLookup=True).select(
            F.col("_metadata.file_path").alias("file_uri"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("serial"),
            F.col("value").alias("line_text"),
        )
    )
    cumulative_line_count = F.sum("line_count").over(
        Window.partitionBy("file_uri").orderBy("block")
    )
    blocks = (
        lines.groupBy("file_uri", "block")
        .agg(F.count("*").alias("line_count"), F.max("serial").alias("last_serial"))
        .withColumn("shift", cumulative_line_count - F.col("last_serial"))
        # Escape literal plus signs in the path, which URL decoding would otherwise turn into spaces.
        .withColumn(
            "file_name", F.url_decode(F.replace("file_uri", F.lit("+"), F.lit("%2B")))
        )
    )
    return lines.join(blocks, ["file_uri", "block"]).select(
        "file_name", (F.col("serial") + F.col("shift")).alias("line_no"), "line_text"
    )


def read_pay_counts(
    spark: SparkSession, path: str, default_seller_id: int
) -> DataFrame:
    """Read daily purchase counts from CSV files, resolving columns from each file's header.

    The expected columns are ``user_id``, ``count_date`` and ``pay_count``. A single-shop file may
    have only ``Date`` and ``Pay_count``; its rows are assigned to `default_seller_id`.
    """
    headers = {
        "user_id": "user_id",
        "count_date": "count_date",
        "pay_count": "pay_count",
        "shop_date": "Date",
        "shop_count": "Pay_count",
    }
    seller_id = F.col("user_id")
    return parse_fields_by_header(read_lines(spark, path), headers).select(
        F.when(seller_id.isNull(), default_seller_id)
        .otherwise(whole_number(seller_id))
        .alias("user_id"),
        parse_iso_time(F.coalesce("count_date", "shop_date"))
        .cast("date")
        .alias("count_date"),
        whole_number(F.coalesce("pay_count", "shop_count")).alias("pay_count"),
    )
