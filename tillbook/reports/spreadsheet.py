"""Spark equivalents of common spreadsheet formulas, for tables too large for a spreadsheet.

Text matching is case-insensitive and on the whole value, as in spreadsheet criteria and lookups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, lower, min_by, when

from tillbook.functions.banking import exceeds_outlier_limit
from tillbook.functions.dates import format_month
from tillbook.functions.money import null_to_zero, parse_money
from tillbook.functions.text import trimmed
from tillbook.operators.joins import lookup_join
from tillbook.operators.sampling import stratified_sample
from tillbook.schemas import CUSTOMERS, STAGING, TRANSACTIONS
from tillbook.sources.outputs import OutputFolder
from tillbook.sources.tables import DataDir, read_table, read_transactions


def _equals_ignore_case(column: str, value: str) -> Column:
    return lower(column) == lower(lit(value))


def conditional_totals(
    spark: SparkSession,
    data_dir: DataDir,
    category: str = "Groceries",
    since: str = "2024-01-01",
    status: str = "Failed",
) -> DataFrame:
    """Sum a category's amounts since a date, and count its rows with `status` across all dates."""
    in_date_range = col("transaction_date") >= lit(since).cast("date")
    return (
        read_table(spark, data_dir, TRANSACTIONS)
        .filter(_equals_ignore_case("category", category))
        .agg(
            null_to_zero(F.sum(when(in_date_range, col("amount")))).alias(
                "amount_since"
            ),
            count_if(_equals_ignore_case("status", status)).alias("failed_count"),
        )
    )


def lookup_and_label_rows(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Enrich staging rows with the customer master name (or 'Not found') and an outlier label."""
    customer_names_df = (
        read_table(spark, data_dir, CUSTOMERS)
        .groupBy(lower("customer_id").alias("folded_id"))
        .agg(min_by("customer_name", "customer_id").alias("master_name"))
    )
    staging_df = read_table(spark, data_dir, STAGING).select(
        trimmed("transaction_id").alias("transaction_id"),
        trimmed("customer_id").alias("customer_id"),
        parse_money("amount").alias("amount"),
    )
    keyed_df = staging_df.withColumn("folded_id", lower("customer_id"))
    return lookup_join(keyed_df, customer_names_df, ["folded_id"]).select(
        "transaction_id",
        "customer_id",
        coalesce("master_name", lit("Not found")).alias("looked_up_name"),
        "amount",
        when(exceeds_outlier_limit(col("amount")), "Outlier")
        .otherwise("OK")
        .alias("amount_label"),
    )


def sample_for_spreadsheet(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    one_in: int = 100,
    seed: int = 0,
) -> DataFrame:
    """Draw a reproducible, weighted sample of transactions, stratified by month and category.

    The sample is written with all its columns to the `sample` table and to CSV.
    """
    transactions_df = read_transactions(spark, data_dir)
    sample_df = stratified_sample(
        transactions_df, ["month", "category"], "transaction_id", one_in, seed
    )
    outputs = OutputFolder(spark, output_dir, "sample_for_spreadsheet")
    saved_df = outputs.table("sample").replace(
        sample_df.withColumn("month", format_month())
    )
    outputs.csv("sample").replace(saved_df)
    return saved_df.select(
        "transaction_id",
        "month",
        "category",
        "customer_id",
        "amount",
        "payment_mode",
        "weight",
    )
