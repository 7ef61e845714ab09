"""Data quality profiles of the raw export, computed before cleaning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, isnull, length, when, zeroifnull

from tillbook.cleaning.rules import SpellingRules, has_wrong_sign, read_spelling_rules
from tillbook.functions.banking import exceeds_outlier_limit
from tillbook.functions.dates import DATE_PATTERNS, ISO_DATE
from tillbook.functions.money import has_currency_formatting, parse_money, percentage
from tillbook.functions.text import PADDING_PATTERN, is_blank, matches_fully, strip
from tillbook.operators.dedup import deduplicate_with_counts
from tillbook.operators.summaries import build_dimension
from tillbook.schemas import STAGING
from tillbook.sources.outputs import OutputFolder
from tillbook.sources.tables import DataDir, read_table

# The columns that together identify one payment.
IDENTIFYING_COLUMNS = [
    "transaction_id",
    "customer_id",
    "transaction_date",
    "transaction_time",
    "amount",
    "payment_mode",
    "status",
]

_DATE_FORMAT_COLUMNS = {
    "yyyy-MM-dd": "yyyy_mm_dd",
    "dd/MM/yyyy": "dd_mm_yyyy",
    "MM-dd-yyyy": "mm_dd_yyyy",
    "dd-MMM-yyyy": "dd_mon_yyyy",
}


def _count_by_condition(df: DataFrame, conditions: dict[str, Column]) -> DataFrame:
    """Return one row with the match count for each condition and the total row count.

    Match counts are null for an empty table, to distinguish it from a table with no defects.
    """
    counts = (
        F.sum(when(cond, 1).otherwise(0)).alias(name)
        for name, cond in conditions.items()
    )
    return df.agg(*counts, F.count("*").alias("total_rows"))


def missing_value_profile(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count the raw rows whose category, payment mode or amount is null, empty or only spaces."""
    missing_checks = {
        f"missing_{name}": expr(f"coalesce(trim({name}), '') = ''")
        for name in ("category", "payment_mode", "amount")
    }
    return _count_by_condition(read_table(spark, data_dir, STAGING), missing_checks)


def date_format_profile(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count the untrimmed raw dates that match the pattern of each known date format."""
    format_checks = {
        name: matches_fully("transaction_date", DATE_PATTERNS[date_format])
        for date_format, name in _DATE_FORMAT_COLUMNS.items()
    }
    return _count_by_condition(read_table(spark, data_dir, STAGING), format_checks)


def top_duplicate_groups(
    spark: SparkSession, data_dir: DataDir, top: int = 10
) -> DataFrame:
    """Return the largest duplicate groups, comparing the identifying columns as raw text."""
    return (
        deduplicate_with_counts(
            read_table(spark, data_dir, STAGING).select(*IDENTIFYING_COLUMNS)
        )
        .filter("copies > 1")
        .orderBy(desc("copies"), *IDENTIFYING_COLUMNS)
        .limit(top)
    )


def text_formatted_amounts(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List the raw rows whose amount contains the currency symbol or commas."""
    staging = read_table(spark, data_dir, STAGING)
    return staging.filter(has_currency_formatting("amount")).select(
        "transaction_id", "amount"
    )


def staging_outliers(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List the raw rows whose parsed amount exceeds the outlier limit."""
    return (
        read_table(spark, data_dir, STAGING)
        .select("transaction_id", "customer_id", "category", "amount")
        .withColumn("parsed_amount", parse_money("amount"))
        .filter(exceeds_outlier_limit(col("parsed_amount")))
    )


def defect_rates(
    deduplicated_df: DataFrame, spelling_rules: SpellingRules
) -> DataFrame:
    """Compute the count and percentage of raw rows with each defect.

    Expects deduplicated rows with their occurrence count in `copies`.
    """
    is_iso = matches_fully(
        "transaction_date", PADDING_PATTERN + DATE_PATTERNS[ISO_DATE] + PADDING_PATTERN
    )
    conditions = {
        "missing_category": is_blank("category"),
        "missing_payment_mode": is_blank("payment_mode"),
        "missing_amount": is_blank("amount"),
        "non_iso_date": isnull("transaction_date") | ~is_iso,
        "text_amount": has_currency_formatting("amount"),
        "outlier_amount": exceeds_outlier_limit(parse_money("amount")),
        "account_variant": col("canonical") != strip("account_type"),
        "negative_card_balance": has_wrong_sign(
            col("canonical"), parse_money("balance_after_transaction")
        ),
    }
    copies = col("copies")
    defect_counts = {name: when(cond, copies) for name, cond in conditions.items()}
    defect_counts = {"duplicate_row": copies - 1, **defect_counts}
    defect_pct = percentage(col("row_count"), col("all_rows")).cast("decimal(5,2)")
    return (
        spelling_rules.with_canonical(deduplicated_df, "account_type")
        .agg(
            F.sum(copies).alias("all_rows"),
            *(
                zeroifnull(F.sum(count)).alias(name)
                for name, count in defect_counts.items()
            ),
        )
        .unpivot("all_rows", list(defect_counts), "defect", "row_count")
        .select("defect", "row_count", defect_pct.alias("percentage"))
    )


def staging_defect_rates(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Write the quality report with the rate of each known defect in the raw export."""
    deduplicated_df = deduplicate_with_counts(read_table(spark, data_dir, STAGING))
    report = defect_rates(deduplicated_df, read_spelling_rules(spark, data_dir))
    outputs = OutputFolder(spark, output_dir, "staging_defect_rates")
    return outputs.table("quality_report").replace(report)


def staging_column_profile(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute each raw column's null, blank, padded and distinct counts, and its maximum length."""
    profiles = (
        read_table(spark, data_dir, STAGING)
        .unpivot([], STAGING.columns, "column_name", "value")
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("repeats"))
        .withColumn("core", strip("value"))
        .groupBy("column_name")
        .agg(
            expr("sum(repeats) FILTER (WHERE value IS NULL)").alias("null_count"),
            expr("sum(repeats) FILTER (WHERE core = '')").alias("blank_count"),
            expr("sum(repeats) FILTER (WHERE core NOT IN ('', value))").alias(
                "padded_count"
            ),
            F.count("value").alias("distinct_count"),
            F.max(length("value")).alias("max_length"),
        )
    )
    count_cols = ["null_count", "blank_count", "padded_count", "distinct_count"]
    columns_df = build_dimension(spark, "column_name", STAGING.columns)
    return columns_df.join(profiles, "column_name", "left").fillna(0, count_cols)
