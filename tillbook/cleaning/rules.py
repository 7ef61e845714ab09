"""Cleaning rules that convert raw strings to typed values, shared by batch and streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, lower, struct, when

from tillbook.functions.banking import (
    TRANSACTION_TYPES,
    UNCATEGORIZED,
    UNKNOWN,
    exceeds_outlier_limit,
)
from tillbook.functions.dates import parse_date
from tillbook.functions.money import parse_money
from tillbook.functions.text import (
    lookup_canonical_value,
    strip,
    tidy_name,
    title_case,
    trimmed,
)
from tillbook.operators.joins import lookup_join
from tillbook.operators.quantiles import UPPER_MEDIAN, compute_exact_quantiles
from tillbook.schemas import SPELLING_RULES, STAGING
from tillbook.sources.tables import DataDir, read_table

# Columns that have spelling rules, mapped to their defaults for missing values.
SPELLING_FIELD_DEFAULTS = {
    "account_type": None,
    "category": UNCATEGORIZED,
    "city": None,
    "payment_mode": UNKNOWN,
    "status": UNKNOWN,
}

# Up to this many spelling rules are inlined as literals in the plan, avoiding a join per field.
INLINE_RULES = 500


class SpellingRules:
    """Maps raw values to canonical values using the spelling rules table."""

    def __init__(self, rules_df: DataFrame):
        self._table = rules_df
        self._first_rules = rules_df.take(INLINE_RULES + 1)

    def with_canonical(self, raw_df: DataFrame, field: str) -> DataFrame:
        """Add a `canonical` column with the field's canonical value, or null if no rule matches."""
        if len(self._first_rules) <= INLINE_RULES:
            field_rules = (
                rule for rule in self._first_rules if rule.field_name == field
            )
            canonical_by_spelling = {
                rule.spelling: rule.canonical for rule in field_rules
            }
            return raw_df.withColumn(
                "canonical", lookup_canonical_value(field, canonical_by_spelling)
            )
        lookup_df = self._table.filter(col("field_name") == field).drop("field_name")
        keyed_df = raw_df.withColumn("spelling", lower(strip(field)))
        return lookup_join(keyed_df, lookup_df, ["spelling"]).drop("spelling")


def read_spelling_rules(spark: SparkSession, data_dir: DataDir) -> SpellingRules:
    return SpellingRules(read_table(spark, data_dir, SPELLING_RULES))


def _parse_raw_date(name: str) -> Column:
    # Few dates have surrounding whitespace, so strip it only if the first parse fails.
    return coalesce(parse_date(name), parse_date(strip(name)))


def _parse_transaction_type(name: str) -> Column:
    canonical_type = lookup_canonical_value(
        name, {txn_type.lower(): txn_type for txn_type in TRANSACTION_TYPES}
    )
    return coalesce(canonical_type, title_case(trimmed(name)))


# Parsers for the columns that have no spelling rules.
_COLUMN_PARSERS: dict[str, Callable[[str], Column]] = {
    "transaction_id": trimmed,
    "customer_id": trimmed,
    "customer_name": tidy_name,
    "transaction_date": _parse_raw_date,
    "transaction_time": trimmed,
    "transaction_type": _parse_transaction_type,
    "amount": parse_money,
    "balance_after_transaction": parse_money,
}


def standardise(
    raw_df: DataFrame,
    spelling_rules: SpellingRules,
    columns: Sequence[str] = tuple(STAGING.columns),
) -> DataFrame:
    """Trim the given raw columns, normalise their spelling and parse them into typed values.

    The lambda in `title_case` excludes this projection from whole-stage codegen, so Spark splits
    it into small methods. A single fused method would be too large for the JVM's JIT compiler.
    """
    df = raw_df.withColumns(
        {
            name: parser(name)
            for name, parser in _COLUMN_PARSERS.items()
            if name in columns
        }
    )
    for name, default in SPELLING_FIELD_DEFAULTS.items():
        if name in columns:
            normalised_value = coalesce(
                "canonical", title_case(trimmed(name)), lit(default)
            )
            df = spelling_rules.with_canonical(df, name).withColumn(
                name, normalised_value
            )
            df = df.drop("canonical")
    return df


def imputation_medians(rows: DataFrame, weight: str = "1") -> DataFrame:
    """Compute the upper `median` amount per standardised `category`, and overall (null category).

    Using the upper median ensures that every imputed amount is an observed value. `weight` is a
    SQL expression for the number of records each row represents.
    """
    # Each amount contributes to its category's median, if it has a category, and to the overall one.
    amounts_df = (
        rows.selectExpr("*", "explode(array(false, true)) AS pooled")
        .filter("pooled OR category IS NOT NULL")
        .selectExpr(
            "if(pooled, NULL, category) AS category", "amount", f"{weight} AS weight"
        )
    )
    medians_df = compute_exact_quantiles(
        amounts_df, ["category"], {"median": UPPER_MEDIAN}, "weight"
    )
    return medians_df.dropna(subset="median")


def compute_required_medians(parsed_df: DataFrame, weight: str = "1") -> DataFrame:
    """Return imputation medians only for categories with missing amounts.

    This avoids keeping unneeded medians for free-text notes pasted into the category column.
    """
    return imputation_medians(parsed_df, weight).filter("missing_count > 0")


def compute_staging_medians(
    staging: DataFrame, spelling_rules: SpellingRules
) -> DataFrame:
    """Compute the required imputation medians over all staging rows, including duplicates."""
    return compute_required_medians(
        standardise(staging, spelling_rules, ["category", "amount"])
    )


def impute_amounts(rows: DataFrame, medians_df: DataFrame) -> DataFrame:
    """Impute null amounts from stored medians, record the `median_source` and flag outliers."""
    overall_median = medians_df.filter("category IS NULL").select("median").scalar()
    median_source_sql = (
        "CASE WHEN amount IS NULL THEN if(median IS NULL, 'overall', 'category') END"
    )
    return (
        lookup_join(rows, medians_df.select("category", "median"), ["category"])
        .withColumn("median_source", expr(median_source_sql))
        .withColumn("amount", coalesce("amount", "median", overall_median))
        .withColumn(
            "is_outlier", when(exceeds_outlier_limit(col("amount")), 1).otherwise(0)
        )
        .drop("median")
    )


def has_wrong_sign(account_type: Column, balance: Column) -> Column:
    """Check for a negative credit card balance, which is always a data entry error."""
    return ((account_type == "Credit Card") & (balance < 0)).eqNullSafe(True)


def parse_raw_rows(raw_df: DataFrame, spelling_rules: SpellingRules) -> DataFrame:
    """Standardise raw rows, preserving the original values in a `raw` struct column."""
    return standardise(
        raw_df.withColumn("raw", struct(*STAGING.columns)), spelling_rules
    )


def clean_raw_rows(
    raw_df: DataFrame, spelling_rules: SpellingRules, medians_df: DataFrame
) -> DataFrame:
    """Clean raw rows into the fact table's 14 columns, plus `median_source` and `balance_fixed`."""
    return repair_parsed_rows(standardise(raw_df, spelling_rules), medians_df)


def repair_parsed_rows(parsed_df: DataFrame, medians_df: DataFrame) -> DataFrame:
    """Impute amounts, fix card balances and flag outliers (the second step of `clean_raw_rows`)."""
    balance = col("balance_after_transaction")
    return (
        impute_amounts(parsed_df, medians_df)
        .withColumn("balance_fixed", has_wrong_sign(col("account_type"), balance))
        .withColumn(
            "balance_after_transaction",
            when(col("balance_fixed"), -balance).otherwise(balance),
        )
    )


def has_parseable_date() -> Column:
    """Check whether a raw row has a parseable date, which the fact table requires."""
    return _parse_raw_date("transaction_date").isNotNull()


def cleaning_counts(cleaned_df: DataFrame) -> DataFrame:
    """Return one row of cleaning metrics from cleaned, deduplicated rows with a `copies` column."""
    return cleaned_df.selectExpr(
        "coalesce(sum(copies), 0) AS raw_rows",
        "coalesce(sum(copies - 1), 0) AS duplicates_removed",
        "count(median_source) AS missing_amount_imputed",
        "count_if(balance_fixed) AS negative_balances_fixed",
        "count_if(is_outlier = 1) AS outliers_flagged",
    )
