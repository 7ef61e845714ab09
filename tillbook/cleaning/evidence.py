"""Audit reports for reviewing how the cleaning rules change the raw export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    regexp_replace,
    struct,
    when,
)

from tillbook.cleaning.rules import (
    clean_raw_rows,
    cleaning_counts,
    has_wrong_sign,
    impute_amounts,
    read_spelling_rules,
    compute_staging_medians,
    standardise,
)
from tillbook.functions.dates import detect_date_format, parse_date
from tillbook.functions.money import parse_money
from tillbook.functions.text import empty_to_null, is_blank, strip, tidy_name, trimmed
from tillbook.operators.dedup import deduplicate_with_counts
from tillbook.operators.quantiles import (
    LOWER_MEDIAN,
    UPPER_MEDIAN,
    compute_exact_quantiles,
)
from tillbook.schemas import STAGING
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import DataDir, read_table


def cleaning_summary(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count duplicates removed, amounts imputed, card balances fixed and outliers flagged.

    The last three are counted over distinct raw rows, including those with invalid dates or IDs.
    """
    staging_df = read_table(spark, data_dir, STAGING)
    spelling_rules = read_spelling_rules(spark, data_dir)
    medians_df = materialize(compute_staging_medians(staging_df, spelling_rules))
    return cleaning_counts(
        clean_raw_rows(deduplicate_with_counts(staging_df), spelling_rules, medians_df)
    )


def category_medians(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute the exact lower and upper median amount per cleaned category in the raw export."""
    spelling_rules = read_spelling_rules(spark, data_dir)
    amounts_df = standardise(
        read_table(spark, data_dir, STAGING), spelling_rules, ["category", "amount"]
    )
    return compute_exact_quantiles(
        amounts_df,
        ["category"],
        {"lower_median": LOWER_MEDIAN, "upper_median": UPPER_MEDIAN},
    )


def imputed_amount_log(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List each distinct raw row with a missing or unparseable amount, and its imputed median."""
    staging_df = read_table(spark, data_dir, STAGING)
    spelling_rules = read_spelling_rules(spark, data_dir)
    unparseable_df = deduplicate_with_counts(
        staging_df.filter(parse_money("amount").isNull())
    )
    missing_amounts_df = standardise(
        unparseable_df.withColumn("raw_amount", trimmed("amount")),
        spelling_rules,
        ["transaction_id", "category", "amount"],
    )
    return impute_amounts(
        missing_amounts_df,
        materialize(compute_staging_medians(staging_df, spelling_rules)),
    ).selectExpr(
        "transaction_id",
        "category",
        "raw_amount",
        "amount AS imputed_amount",
        "median_source",
    )


def repaired_balance_log(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List each distinct raw row whose negative credit card balance is made positive by cleaning."""
    raw_balance = col("balance_after_transaction")
    balance = parse_money(raw_balance)
    candidates_df = deduplicate_with_counts(
        read_table(spark, data_dir, STAGING).filter(raw_balance.contains("-"))
    )
    return (
        standardise(
            candidates_df, read_spelling_rules(spark, data_dir), ["account_type"]
        )
        .filter(has_wrong_sign(col("account_type"), balance))
        .select(
            trimmed("transaction_id").alias("transaction_id"),
            trimmed("customer_id").alias("customer_id"),
            raw_balance.alias("raw_balance"),
            F.abs(balance).alias("repaired_balance"),
            "copies",
        )
    )


def amount_parse_audit(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Profile raw amount formats and count the parse failures for each.

    In a pattern such as "₹9,9.9", 9 represents any run of digits. Blank amounts have no pattern.
    """
    return (
        read_table(spark, data_dir, STAGING)
        .select(
            regexp_replace(trimmed("amount"), "[0-9]+", "9").alias("amount_shape"),
            parse_money("amount").alias("amount"),
        )
        .groupBy("amount_shape")
        .agg(
            count("*").alias("row_count"),
            count_if(isnull("amount")).alias("unreadable_count"),
            F.min("amount").alias("least_amount"),
            F.max("amount").alias("greatest_amount"),
        )
    )


def name_cleaning_audit(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List each raw customer name that cleaning changes, with its cleaned value.

    Use this report to find valid names that title casing corrupts, such as "McAllister".
    """
    return (
        read_table(spark, data_dir, STAGING)
        .groupBy(empty_to_null("customer_name").alias("raw_name"))
        .agg(count("*").alias("row_count"))
        .select("raw_name", tidy_name("raw_name").alias("cleaned_name"), "row_count")
        .filter("NOT raw_name <=> cleaned_name")
    )


def date_parse_audit(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Show how each distinct raw date is parsed, and whether its day/month order is ambiguous."""
    is_ambiguous_sql = (
        "date_form IN ('dd/MM/yyyy', 'MM-dd-yyyy')"
        " AND day(parsed_date) <= 12 AND day(parsed_date) <> month(parsed_date)"
    )
    return (
        read_table(spark, data_dir, STAGING)
        .groupBy(trimmed("transaction_date").alias("date_text"))
        .agg(count("*").alias("row_count"))
        .withColumn("parsed_date", parse_date("date_text"))
        .withColumn(
            "date_form", when(isnotnull("parsed_date"), detect_date_format("date_text"))
        )
        .withColumn("could_swap", expr(f"coalesce({is_ambiguous_sql}, false)"))
        .select("date_text", "date_form", "parsed_date", "could_swap", "row_count")
    )


def dedup_by_transaction_id(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Deduplicate raw rows by trimmed transaction ID, keeping the row that sorts first.

    A `version_count` above 1 indicates conflicting rows for the same ID.
    """
    staging_df = read_table(spark, data_dir, STAGING)
    non_key_columns = [
        f"least.{name}" for name in STAGING.columns if name != "transaction_id"
    ]
    return (
        deduplicate_with_counts(staging_df.filter(~is_blank("transaction_id")))
        .groupBy(strip("transaction_id").alias("id"))
        .agg(
            F.min(struct(*STAGING.columns)).alias("least"),
            F.sum("copies").alias("row_count"),
            count("*").alias("version_count"),
        )
        .selectExpr(
            "id AS transaction_id", *non_key_columns, "row_count", "version_count"
        )
    )
