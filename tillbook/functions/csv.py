"""Strict RFC 4180 CSV parsing and formatting, with one record per line.

Spark's CSV parser tolerates invalid quoting and its casts accept malformed values. Ingestion must
reject both, so line structure and value formats are validated before Spark parses them.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    format_string,
    from_csv,
    left,
    length,
    lit,
    regexp_replace,
    replace,
    when,
)
from pyspark.sql.types import DataType, DateType, DecimalType, IntegerType

from tillbook.functions.dates import ISO_DATE, parse_date
from tillbook.functions.money import parse_decimal
from tillbook.functions.text import matches_fully

# Possessive quantifiers prevent backtracking on long free-text fields.
_FIELD_PATTERN = r'(?:(?:"[^"]*+")++|[^",\r\n]*+)'


def without_final_return(line: Column) -> Column:
    """Strip the trailing carriage return left by a CRLF line ending."""
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def get_record_error(line: Column | str, field_count: int) -> Column:
    """Return the line's error code, or null if it is a valid record with `field_count` fields."""
    return when(
        ~matches_fully(
            line, f"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{field_count - 1}}}+"
        ),
        when(
            matches_fully(line, f"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"),
            "wrong_field_count",
        ).otherwise("bad_quoting"),
    )


def count_separators(line: Column) -> Column:
    """Count the field delimiters in a line, or return null if its quoting is invalid."""
    separators = regexp_replace(line, '"[^"]*+"|[^",]++', "")
    return when(
        matches_fully(line, f"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"),
        length(separators),
    )


def parse_record(line: Column | str, columns: list[str]) -> Column:
    """Parse a well-formed record into a struct of untrimmed strings, with empty fields as null."""
    return from_csv(
        line, ", ".join(f"{name} string" for name in columns), {"escape": '"'}
    )


def parse_typed_value(text: Column, data_type: DataType) -> Column:
    """Parse a field as `data_type`, or return null if it doesn't strictly match the type's format."""
    if isinstance(data_type, DecimalType):
        return parse_decimal(text)
    if isinstance(data_type, DateType):
        return parse_date(text, [ISO_DATE])
    if isinstance(data_type, IntegerType):
        return when(matches_fully(text, "[+-]?[0-9]+"), text.try_cast(data_type))
    return text


def format_record(columns: list[str]) -> Column:
    """Format the columns as one CSV record, quoting fields only where required."""

    def format_field(name: str) -> Column:
        text = col(name).cast("string")
        quoted = format_string('"%s"', replace(text, lit('"'), lit('""')))
        return when(text.rlike('[",\r\n]'), quoted).otherwise(coalesce(text, lit("")))

    return concat_ws(",", *map(format_field, columns))
