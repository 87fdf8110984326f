"""Strict parsing of CSV cells into the payment schema's types, shared by ingestion and validation.

A valid int is an optionally signed integer without spaces. A valid double uses decimal or scientific notation
and may have leading or trailing spaces.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    lit,
    ltrim,
    octet_length,
    regexp_replace,
    replace,
    when,
)
from pyspark.sql.types import DoubleType, IntegerType, StructField

# Spark's casts also accept " 7" as an int, and "12f", "NaN" or "0x1p3" as a double. This character allowlist
# rejects those formats at a fraction of the cost of a regular expression.
_NUMBER_CHARACTERS = {IntegerType(): "0123456789+-", DoubleType(): "0123456789.+-eE "}


def parse_cell(field: StructField) -> Column:
    """Parse the string column named by ``field``. Strings are unchanged and malformed numbers become null."""
    cell = col(field.name)
    if field.dataType not in _NUMBER_CHARACTERS:
        return cell
    return when(
        ltrim(cell, lit(_NUMBER_CHARACTERS[field.dataType])) == "",
        cell.try_cast(field.dataType),
    )


def cell_count(line: Column) -> Column:
    """Count the cells in a CSV line, ignoring commas inside double quotes."""
    unquoted = when(line.contains('"'), regexp_replace(line, '"[^"]*"', "")).otherwise(
        line
    )
    return octet_length(unquoted) - octet_length(replace(unquoted, lit(","))) + 1
