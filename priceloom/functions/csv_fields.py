"""Field parsing for the platform's CSV dialect, where every comma is a delimiter, even inside quotes."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_fields(line: Column | str) -> Column:
    """Split a line into raw fields, preserving empty fields."""
    return F.split(line, ",")


def field_text(raw: Column) -> Column:
    """Trim surrounding spaces from a field and strip one pair of enclosing double quotes."""
    text = F.trim(raw)
    return F.when(text.like('"%"'), F.substring(text, 2, F.length(text) - 2)).otherwise(
        text
    )


def is_blank(line: Column | str) -> Column:
    """Return true if the line is empty or contains only spaces."""
    return F.trim(line) == ""
