"""Parsing of monetary amounts, and decimal arithmetic that is exact to the cent."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    contains,
    floor,
    lit,
    replace,
    signum,
    sqrt,
    try_divide,
    try_mod,
    when,
)

from tillbook.functions.text import to_column, matches_fully, strip
from tillbook.schemas import MONEY, TOTAL

CURRENCY_SIGN = "₹"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"


def parse_decimal(text: Column | str) -> Column:
    """Parse a plain decimal, rounding half up to cents.

    Returns null for scientific notation, malformed input and values that overflow.
    """
    return when(matches_fully(text, DECIMAL_PATTERN), to_column(text).try_cast(MONEY))


def parse_money(text: Column | str) -> Column:
    """Parse a formatted amount such as " ₹1,23,456.5", or return null if it is unparseable."""
    unformatted = replace(replace(text, lit(CURRENCY_SIGN)), lit(","))
    # Most amounts are already plain decimals, so try that first to skip the string replacements.
    return coalesce(parse_decimal(text), parse_decimal(strip(unformatted)))


def has_currency_formatting(text: Column | str) -> Column:
    """Check whether an amount contains the currency sign or commas."""
    return contains(text, lit(CURRENCY_SIGN)) | contains(text, lit(","))


def total(amount: Column | str) -> Column:
    """Sum amounts or partial sums, casting to the `TOTAL` type shared by all reports."""
    return F.sum(amount).cast(TOTAL)


def null_to_zero(amount: Column | str) -> Column:
    """Replace a null total with 0.00."""
    return coalesce(amount, lit(0)).cast(TOTAL)


def to_cents(amount: Column) -> Column:
    return (amount * 100).cast("long")


def from_cents(cents: Column) -> Column:
    return (cents * Decimal("0.01")).cast(TOTAL)


def amount_band(amount: Column) -> Column:
    """Map an amount to an order-preserving bucket index.

    Buckets are narrower for small amounts, where values are densest. The money type's range spans
    two million buckets, each at most two million cents wide.
    """
    return floor(signum(amount) * sqrt(F.abs(amount)) * 10)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded quotient, or null if the denominator is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def rounded_ratio(numerator: Column, denominator: Column, factor: int = 1) -> Column:
    """Return `factor * numerator / denominator` to two decimal places, or null on division by zero.

    Ties round away from zero. Decimal division rounds its last digit, so rounding again can be off
    by a cent. Truncating the quotient to exactly three decimal places avoids double rounding.
    """
    dividend = numerator.cast(TOTAL) * (1000 * factor)
    divisor = denominator.cast(TOTAL)
    thousandths = try_divide(dividend - try_mod(dividend, divisor), divisor)
    return (thousandths / 1000).cast(TOTAL)


def percentage(numerator: Column, denominator: Column) -> Column:
    return rounded_ratio(numerator, denominator, factor=100)
