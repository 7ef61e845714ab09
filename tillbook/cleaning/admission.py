"""Validate raw rows and arrivals before they are loaded into the fact table.

Both validators add `reasons`: a comma-separated list of failed checks, empty for a valid row.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull

from tillbook.functions.text import concat_true_condition_names
from tillbook.operators.keys import with_membership
from tillbook.schemas import TRANSACTIONS


def validate_parsed_rows(parsed_df: DataFrame, customers_df: DataFrame) -> DataFrame:
    """Validate standardised rows, in which blank or unparseable raw values are null."""
    return _add_rejection_reasons(parsed_df, customers_df, "bad_date")


def validate_arrivals(arrivals_df: DataFrame, customers_df: DataFrame) -> DataFrame:
    """Validate typed arrivals. IDs must match exactly, and empty strings don't count as missing."""
    return _add_rejection_reasons(arrivals_df, customers_df, "missing_date")


def _add_rejection_reasons(
    df: DataFrame, customers_df: DataFrame, null_date_reason: str
) -> DataFrame:
    reasons = concat_true_condition_names(
        {
            "missing_id": isnull("transaction_id"),
            "missing_name": isnull("customer_name"),
            "missing_account_type": isnull("account_type"),
            null_date_reason: isnull("transaction_date"),
            "unknown_customer": ~col("_known"),
        }
    )
    flagged_df = with_membership(
        df, "customer_id", customers_df.select("customer_id"), "_known"
    )
    return flagged_df.select(*df.columns, reasons.alias("reasons"))


def get_valid_rows(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter("reasons = ''").drop("reasons")


def rejected(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter("reasons <> ''")


def get_valid_arrivals(validated_df: DataFrame) -> DataFrame:
    """Return valid arrivals, filling nulls with the fact table's defaults."""
    return get_valid_rows(validated_df).fillna(dict(TRANSACTIONS.defaults))
