"""The two reporting views for SQL users and BI tools, and the reports built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, zeroifnull

from tillbook.functions.banking import is_spend
from tillbook.functions.dates import in_month, format_month
from tillbook.functions.money import rounded_ratio, total
from tillbook.operators.joins import preaggregated_lookup_join
from tillbook.reports.customers import spend_desc_order, read_customers_with_region
from tillbook.reports.tallies import DataDirWithSpend, read_transaction_aggregates
from tillbook.schemas import CUSTOMERS, MONEY, STAGING, STAR_TABLES
from tillbook.sources.outputs import OutputFolder
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import (
    DataDir,
    has_table,
    prepend_layer,
    read_spend,
    read_table,
)

MONTHLY_VIEW = "v_monthly_summary"
CUSTOMER_VIEW = "v_customer_spend"

SUMMARY_KEY = ["month", "region", "category"]
REPORT_MONTH = "2024-12"


def with_region(
    df: DataFrame, data_dir: DataDir, *measures: str, how: str = "inner"
) -> DataFrame:
    """Add the customer's `region` to rows whose measures will be summed downstream.

    Customers without a branch are dropped unless `how` is "left".
    """
    customers_df = read_customers_with_region(df.sparkSession, data_dir)
    regions_df = customers_df.select("customer_id", "region").dropna()
    return preaggregated_lookup_join(df, regions_df, "customer_id", measures, how)


def _read_spend_measures(
    spark: SparkSession, data_dir: DataDir, month: str | None = None
) -> DataFrame:
    spend_df = read_spend(spark, data_dir)
    return (spend_df if month is None else spend_df.filter(in_month(month))).selectExpr(
        "customer_id", "month", "category", "1 AS transactions", "amount"
    )


def with_summed_spend(spark: SparkSession, data_dir: DataDir) -> DataDirWithSpend:
    """Return the data directories with spend pre-aggregated in one scan for the monthly reports."""
    # Emit each row twice: once for its customer's region, and once with a null customer_id for the
    # bank-wide totals, which must not be affected by duplicates in the customer master.
    exploded_df = (
        _read_spend_measures(spark, data_dir)
        .withColumn("pooled", expr("explode(array(false, true))"))
        .withColumn("customer_id", expr("if(pooled, NULL, customer_id)"))
    )
    aggregates_df = materialize(
        with_region(exploded_df, data_dir, "transactions", "amount", how="left")
        .filter("pooled OR region IS NOT NULL")
        .groupBy(*SUMMARY_KEY)
        .agg(
            F.sum("transactions").alias("transactions"), total("amount").alias("amount")
        )
    )
    aggregated_data_dir = DataDirWithSpend(prepend_layer({}, data_dir))
    aggregated_data_dir.bank_wide = aggregates_df.filter("region IS NULL")
    aggregated_data_dir.by_region = aggregates_df.filter("region IS NOT NULL")
    return aggregated_data_dir


def monthly_view(
    spark: SparkSession, data_dir: DataDir, month: str | None = None
) -> DataFrame:
    """Build the DataFrame for `v_monthly_summary`, optionally filtered to one month."""
    if isinstance(data_dir, DataDirWithSpend) and month is None:
        regional_df = data_dir.by_region
    else:
        spend_df = _read_spend_measures(spark, data_dir, month)
        regional_df = with_region(spend_df, data_dir, "transactions", "amount")
    return (
        regional_df.groupBy(*SUMMARY_KEY)
        .agg(
            F.sum("transactions").alias("transaction_count"),
            total("amount").alias("total_spend"),
        )
        .withColumn("month", format_month())
    )


def customer_view(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Build the DataFrame for `v_customer_spend`."""
    spend_df = (
        read_transaction_aggregates(spark, data_dir)
        .filter(is_spend())
        .groupBy("customer_id")
        .agg(
            total("amount").alias("total_spend"),
            F.sum("amounts").alias("amounts"),
            F.sum("transactions").alias("transactions"),
        )
    )
    avg_amount = rounded_ratio(col("total_spend"), col("amounts")).cast(MONEY)
    return (
        read_table(spark, data_dir, CUSTOMERS)
        .join(spend_df, "customer_id", "left")
        .select(
            "customer_id",
            "customer_name",
            "age",
            "gender",
            "city",
            "account_type",
            "total_spend",
            avg_amount.alias("avg_transaction"),
            zeroifnull("transactions").alias("num_transactions"),
        )
    )


def monthly_region_summary(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Register and return `v_monthly_summary`: spend by month, branch region and category."""
    monthly_view(spark, data_dir).createOrReplaceTempView(MONTHLY_VIEW)
    return spark.table(MONTHLY_VIEW)


def largest_totals(
    summary: DataFrame, month: str = REPORT_MONTH, top: int = 5
) -> DataFrame:
    """Return the top `v_monthly_summary` rows by total spend for one month."""
    month_totals_df = summary.filter(col("month") == month)
    return month_totals_df.orderBy(desc("total_spend"), "region", "category").limit(top)


def top_region_categories(
    spark: SparkSession, data_dir: DataDir, month: str = REPORT_MONTH, top: int = 5
) -> DataFrame:
    """Return one month's largest region and category totals in `v_monthly_summary`.

    The full view is registered. Spark can't push down a filter on the formatted month as a date
    range, so the query applies that range directly to the underlying scan.
    """
    monthly_region_summary(spark, data_dir)
    return largest_totals(monthly_view(spark, data_dir, month), month, top)


def _top_spenders_from_view(spark: SparkSession, top: int) -> DataFrame:
    return spark.table(CUSTOMER_VIEW).orderBy(*spend_desc_order()).limit(top)


def highest_spenders(
    spark: SparkSession, data_dir: DataDir, top: int = 10
) -> DataFrame:
    """Register `v_customer_spend` and return the top customers by total spend."""
    customer_view(spark, data_dir).createOrReplaceTempView(CUSTOMER_VIEW)
    return _top_spenders_from_view(spark, top)


def customer_spend_summary(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None, top: int = 10
) -> DataFrame:
    """Register `v_customer_spend`: the total, average and count of spend transactions per customer.

    Customers without spend are included with a count of 0. The view is backed by the
    `customer_spend` table, so querying it doesn't rescan the fact table. Its `top` rows are written
    to the `highest_spenders` table.
    """
    outputs = OutputFolder(spark, output_dir, "customer_spend_summary")
    saved_df = outputs.table("customer_spend").replace(customer_view(spark, data_dir))
    saved_df.createOrReplaceTempView(CUSTOMER_VIEW)
    outputs.table("highest_spenders").replace(_top_spenders_from_view(spark, top))
    return saved_df


def register_views(spark: SparkSession, data_dir: DataDir) -> None:
    """Register the dataset as temporary views for `spark.sql`.

    The views are `branches`, `customers`, `transactions`, both reporting views and, if the staging
    table exists, `raw_transactions_staging`.
    """
    for name, table in STAR_TABLES.items():
        read_table(spark, data_dir, table).createOrReplaceTempView(name)
    monthly_view(spark, data_dir).createOrReplaceTempView(MONTHLY_VIEW)
    customer_view(spark, data_dir).createOrReplaceTempView(CUSTOMER_VIEW)
    if has_table(spark, data_dir, STAGING):
        read_table(spark, data_dir, STAGING).createOrReplaceTempView(STAGING.name)


def run_sql(
    spark: SparkSession, data_dir: DataDir, statement: str = "SHOW VIEWS"
) -> DataFrame:
    """Run an ad hoc Spark SQL statement against the star schema and the reporting views."""
    register_views(spark, data_dir)
    return spark.sql(statement)
