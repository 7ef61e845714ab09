"""Measures and data feeds for the spreadsheet and BI dashboards.

Every feed first pre-aggregates the facts into additive measures. Panels and totals are rolled up
from those measures, and ratios are computed last.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, grouping, lit, zeroifnull

from tillbook.functions.banking import has_status
from tillbook.functions.dates import in_month, format_month
from tillbook.functions.money import safe_divide, total
from tillbook.operators.summaries import build_dimension, with_total_row
from tillbook.reports.customers import spend_desc_order
from tillbook.session import run_concurrently
from tillbook.sources.outputs import OutputFolder, OutputTable
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import DataDir, read_spend, read_transactions

CARDS = "cards"
TOP_CUSTOMERS = 10


def apply_slicers(
    df: DataFrame, month: str | None, city: str | None = None
) -> DataFrame:
    """Filter transactions by month (yyyy-MM) and city, allowing Parquet predicate pushdown."""
    if month is not None:
        df = df.filter(in_month(month))
    if city is not None:
        df = df.filter(col("city") == city)
    return df


def _parts(df: DataFrame, *keys: str) -> DataFrame:
    aggregates = df.groupBy(*keys).agg(
        total("amount").alias("total_spend"),
        count("*").alias("total_transactions"),
        count_if(has_status("Failed")).alias("failures"),
    )
    return (
        aggregates.withColumn("month", format_month())
        if "month" in keys
        else aggregates
    )


def _additive_aggregates() -> list[Column]:
    return [
        total("total_spend").alias("total_spend"),
        zeroifnull(F.sum("total_transactions")).alias("total_transactions"),
        F.sum("failures").alias("failures"),
    ]


def _kpi_columns() -> list[Column]:
    """Return the four KPI columns. The average is per transaction, so null amounts lower it."""
    spend = col("total_spend")
    transaction_count = col("total_transactions")
    return [
        spend,
        transaction_count,
        safe_divide(spend, transaction_count).alias("avg_transaction_value"),
        safe_divide(col("failures"), transaction_count).alias("failed_rate"),
    ]


def _aggregate_panels(df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Aggregate the additive measures by `panel` and `label` in a single scan.

    The cards panel gets a row even when the input is empty.
    """
    stack_args = ", ".join(
        [f"'{name}', {name}" for name in dimensions] + [f"'{CARDS}', 'all'"]
    )
    empty_cards = build_dimension(df.sparkSession, "panel", [CARDS]).withColumn(
        "label", lit("all")
    )
    return (
        _parts(df, *dimensions)
        .selectExpr(
            "*", f"stack({len(dimensions) + 1}, {stack_args}) AS (panel, label)"
        )
        .unionByName(empty_cards, allowMissingColumns=True)
        .groupBy("panel", "label")
        .agg(*_additive_aggregates())
    )


def _write_panels(
    feed: DataFrame, panels: list[str], target: Callable[[str], OutputTable]
) -> None:
    write_tasks = (
        partial(target(panel).replace, feed.filter(col("panel") == panel).drop("panel"))
        for panel in panels
    )
    run_concurrently(feed.sparkSession, *write_tasks)


def kpi_measures(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute total, count, average value and failure rate per transaction type and overall."""
    by_type = _parts(read_transactions(spark, data_dir), "transaction_type")
    with_total = with_total_row(by_type, "transaction_type")
    return with_total.select("is_total", "transaction_type", *_kpi_columns())


def aggregate_slicer_combinations(
    aggregates: DataFrame, *measures: Column
) -> DataFrame:
    """Cube the aggregates by month and city to cover every combination of the two slicers."""
    return aggregates.cube("month", "city").agg(
        grouping("month").cast("boolean").alias("all_months"),
        grouping("city").cast("boolean").alias("all_cities"),
        *measures,
    )


def slicer_kpi_cube(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Precompute the spend KPIs for every combination of the month and city slicers."""
    cube = aggregate_slicer_combinations(
        _parts(read_spend(spark, data_dir), "month", "city"), *_additive_aggregates()
    )
    return cube.select("all_months", "all_cities", "month", "city", *_kpi_columns())


def spreadsheet_dashboard_feeds(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    month: str | None = None,
    city: str | None = None,
) -> DataFrame:
    """Build the spreadsheet dashboard feeds: cards and pivots by category, month, city and status.

    Includes all transactions that match the slicer filters, and writes each panel as CSV.
    """
    dimensions = ["category", "month", "city", "status"]
    transactions = apply_slicers(read_transactions(spark, data_dir), month, city)
    feed = materialize(
        _aggregate_panels(transactions, dimensions)
        .select("panel", "label", *_kpi_columns())
        .selectExpr(
            "panel",
            "label",
            "total_transactions AS transaction_count",
            "total_spend AS total_amount",
            "failed_rate",
        )
    )
    outputs = OutputFolder(spark, output_dir, "spreadsheet_dashboard_feeds")
    _write_panels(feed, [CARDS, *dimensions], outputs.csv)
    return feed


def bi_dashboard_feeds(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    month: str | None = None,
    city: str | None = None,
) -> DataFrame:
    """Build the BI dashboard feeds: KPI cards, spend by month, category and city, top customers.

    Includes the spend that matches the slicer filters, and writes one table per panel.
    """
    dimensions = ["month", "category", "city"]
    spend_df = apply_slicers(read_spend(spark, data_dir), month, city)
    customer_panel = (
        _parts(spend_df, "customer_id")
        .orderBy(*spend_desc_order())
        .limit(TOP_CUSTOMERS)
        .withColumnRenamed("customer_id", "label")
        .withColumn("panel", lit("customer"))
    )
    panels = materialize(
        _aggregate_panels(spend_df, dimensions).unionByName(customer_panel)
    )
    grand_total = panels.filter(col("panel") == CARDS).first()["total_spend"]
    share = safe_divide(col("total_spend"), lit(grand_total))
    feed = panels.select("panel", "label", *_kpi_columns(), share.alias("spend_share"))
    outputs = OutputFolder(spark, output_dir, "bi_dashboard_feeds")
    _write_panels(feed, [CARDS, *dimensions, "customer"], outputs.table)
    return feed
