"""Parse numbered CSV lines (``file_name``, ``line_no``, ``line_text``) into columns."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from priceloom.functions.csv_fields import field_text, is_blank, split_fields
from priceloom.functions.numbers import readable_number, whole_number
from priceloom.runtime.scratch import materialize

LINE_KEY = ("file_name", "line_no")


def parse_numbers_by_position(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse each data line into the numeric columns of `schema` by position, ignoring the header.

    A value is null if its field is missing, empty or unparseable. Adds ``field_count`` and ``status``,
    which is the first match among ``blank``, ``extra_fields``, ``bad_number``, ``incomplete`` and ``ok``.
    """
    raw_cols = {
        f"{name}_text": field_text(F.get("fields", index))
        for index, name in enumerate(schema.names)
    }
    parsed_cols = {}
    for field in schema:
        parse = (
            whole_number
            if isinstance(field.dataType, IntegralType)
            else readable_number
        )
        parsed_cols[field.name] = parse(F.col(f"{field.name}_text")).try_cast(
            field.dataType
        )
    status = (
        F.when(is_blank("line_text"), "blank")
        .when(F.col("field_count") > len(schema), "extra_fields")
        .when(
            F.expr(
                " OR ".join(
                    f"`{name}_text` != '' AND `{name}` IS NULL" for name in parsed_cols
                )
            ),
            "bad_number",
        )
        .when(
            F.expr(" OR ".join(f"`{name}` IS NULL" for name in parsed_cols)),
            "incomplete",
        )
        .otherwise("ok")
    )
    return (
        lines.filter(F.col("line_no") != 1)
        .withColumn("fields", split_fields("line_text"))
        .withColumns({"field_count": F.size("fields"), **raw_cols})
        .withColumns(parsed_cols)
        .select(
            *LINE_KEY, "line_text", "field_count", status.alias("status"), *parsed_cols
        )
    )


def parse_fields_by_header(lines: DataFrame, headers: Mapping[str, str]) -> DataFrame:
    """Extract string fields from each non-blank data line, using each file's header to locate them.

    `headers` maps output columns to header names. Names must match exactly, and the first occurrence
    of a duplicate name is used. A value is null if the header, the column or the field is missing.
    """
    names = F.transform(split_fields("line_text"), field_text)
    indexes = {
        f"{column}_index": F.array_position("names", header).cast("int") - 1
        for column, header in headers.items()
    }
    layouts = (
        lines.filter(F.col("line_no") == 1)
        .select("file_name", names.alias("names"))
        .withColumns(indexes)
    )
    # Materializing gives the layouts a known size, so the join avoids shuffling lines unless there are very many files.
    layouts = materialize(layouts.drop("names"))
    return (
        lines.filter((F.col("line_no") != 1) & ~is_blank("line_text"))
        .join(layouts, "file_name", "left")
        .withColumn("fields", split_fields("line_text"))
        .select(
            *LINE_KEY,
            *(
                field_text(F.get("fields", f"{column}_index")).alias(column)
                for column in headers
            ),
        )
    )
