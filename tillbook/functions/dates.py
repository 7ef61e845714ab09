"""Date and time expressions. The bank uses one local time, so all are time zone independent."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    date_format,
    expr,
    last_day,
    lit,
    trunc,
    try_to_date,
    weekday,
    when,
)

from tillbook.functions.text import matches_fully

ISO_DATE = "yyyy-MM-dd"

# Date formats found in raw exports, mapped to mutually exclusive regexes.
DATE_PATTERNS = {
    ISO_DATE: "[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "dd/MM/yyyy": "[0-9]{2}/[0-9]{2}/[0-9]{4}",
    "MM-dd-yyyy": "[0-9]{2}-[0-9]{2}-[0-9]{4}",
    "dd-MMM-yyyy": "[0-9]{2}-[A-Za-z]{3}-[0-9]{4}",
}
TIME_PATTERN = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
SECONDS_PER_DAY = 24 * 60 * 60
HOUR_SQL = "try_cast(substr(transaction_time, 1, 2) AS int)"


def parse_date(
    text: Column | str, forms: Iterable[str] = tuple(DATE_PATTERNS)
) -> Column:
    """Parse a valid date that fully matches one of the formats in `forms`; otherwise return null."""

    def parse_with_format(fmt: str) -> Column:
        nonzero_year_pattern = DATE_PATTERNS[fmt].replace(
            "[0-9]{4}", "(?!0000)[0-9]{4}"
        )
        # Without a format, Spark uses a cast, which is much faster than a formatter.
        parsed_date = try_to_date(text, None if fmt == ISO_DATE else fmt)
        return when(matches_fully(text, nonzero_year_pattern), parsed_date)

    return coalesce(*map(parse_with_format, forms))


def detect_date_format(text: Column | str) -> Column:
    """Return the format whose regex matches the text, even if the date itself is invalid."""
    return coalesce(
        *(
            when(matches_fully(text, pattern), fmt)
            for fmt, pattern in DATE_PATTERNS.items()
        )
    )


def month_start(date_col: Column | str = "transaction_date") -> Column:
    """Truncate a date to its month. Jobs group by this and format only the few aggregated rows."""
    return trunc(date_col, "month")


def parse_month_start(month: str) -> date:
    """Return the first day of a month given as yyyy-MM."""
    return date.fromisoformat(f"{month}-01")


def in_month(month: str) -> Column:
    """Match transactions in a month (yyyy-MM), using a predicate that allows data skipping."""
    start = lit(parse_month_start(month))
    return col("transaction_date").between(start, last_day(start)) & (
        col("month") == start
    )


def format_month(date_col: Column | str = "month") -> Column:
    return date_format(date_col, "yyyy-MM")


def day_of_week(date_col: Column | str) -> Column:
    """Return the ISO day of the week, from 1 (Monday) to 7 (Sunday)."""
    return weekday(date_col) + 1


def is_weekend(date_col: Column | str) -> Column:
    return day_of_week(date_col) >= 6


def has_valid_time() -> Column:
    return matches_fully("transaction_time", TIME_PATTERN)


def transaction_epoch_seconds() -> Column:
    """Convert the transaction date and time to epoch seconds. Rows must satisfy `has_valid_time`."""
    return expr(
        f"unix_date(transaction_date) * {SECONDS_PER_DAY}L + {HOUR_SQL} * 3600"
        " + try_cast(substr(transaction_time, 4, 2) AS int) * 60"
        " + try_cast(substr(transaction_time, 7, 2) AS int)"
    )


def epoch_seconds_to_timestamp(seconds: Column) -> Column:
    return expr("timestamp_ntz '1970-01-01 00:00:00'") + seconds.cast("interval second")
