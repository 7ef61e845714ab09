"""Business rules and constants, defined once so that all jobs apply them consistently."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when

OUTLIER_LIMIT = 1_000_000
UNCATEGORIZED = "Uncategorized"
UNKNOWN = "Unknown"

INFLOW_TYPES = ["Credit", "Deposit"]
OUTFLOW_TYPES = ["Debit", "Withdrawal"]
TRANSACTION_TYPES = [*INFLOW_TYPES, *OUTFLOW_TYPES, "Transfer"]

# Chronological sort keys for a customer's transactions. Null times sort first within a day.
TIME_ORDER = ["transaction_date", "transaction_time"]
POSTING_ORDER = [*TIME_ORDER, "transaction_id"]


def exceeds_outlier_limit(amount: Column) -> Column:
    return amount > OUTLIER_LIMIT


def is_not_outlier() -> Column:
    return col("is_outlier") == 0


def is_debit() -> Column:
    return col("transaction_type") == "Debit"


def is_spend() -> Column:
    """Match debits that aren't flagged as outliers, regardless of status."""
    return is_debit() & is_not_outlier()


def has_amount() -> Column:
    return col("amount").isNotNull()


def has_status(*statuses: str) -> Column:
    return col("status").isin(*statuses)


def affects_balance() -> Column:
    """Match successful, non-outlier transactions, the only ones that count towards a balance."""
    return has_status("Success") & is_not_outlier()


def is_inflow() -> Column:
    return col("transaction_type").isin(INFLOW_TYPES)


def signed_amount() -> Column:
    """Return the balance change. Transfers count as outflows, as their direction isn't recorded."""
    amount = col("amount")
    return when(is_inflow(), amount).otherwise(-amount)
