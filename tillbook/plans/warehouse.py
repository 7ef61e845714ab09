"""The whole warehouse flow, from delivered CSV files to the standing reports."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from tillbook.functions.banking import is_spend
from tillbook.functions.dates import format_month
from tillbook.functions.money import total
from tillbook.operators.joins import preaggregated_lookup_join
from tillbook.operators.summaries import count_table_rows
from tillbook.plans.loading import load_star_schema
from tillbook.plans.raw_export import clean_and_insert_transactions
from tillbook.plans.report_suite import run_report_suite
from tillbook.quality import profiles
from tillbook.reports.customers import read_customers_with_region
from tillbook.schemas import CUSTOMERS, SPELLING_RULES, STAGING
from tillbook.session import run_concurrently
from tillbook.sources.outputs import OutputFolder
from tillbook.sources.scratch import scratch_scope
from tillbook.sources.tables import (
    DataDir,
    prepend_layer,
    read_stored_facts,
    fingerprint_tables,
)

_STAGING_CHECKS = (
    profiles.missing_value_profile,
    profiles.top_duplicate_groups,
    profiles.date_format_profile,
    profiles.text_formatted_amounts,
    profiles.staging_outliers,
)


def deliveries_to_reports(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Load the deliveries, clean and post the raw rows, write every report; return control totals.

    The stages are `load_star_schema`, five checks of the loaded staging table,
    `clean_and_insert_transactions` and `run_report_suite`, and each writes its tables to the output
    folder. A restart skips those that are finished. The totals are read from the stored fact table,
    by month, region and `origin`: "posted" before, "delivered" in a file or "cleaned" from staging.
    """
    outputs = OutputFolder(spark, output_dir, "deliveries_to_reports")
    books = prepend_layer(outputs.path, data_dir)

    def clean_and_post() -> DataFrame:
        return count_table_rows(
            rows_added=clean_and_insert_transactions(spark, books, outputs.path)
        )

    with scratch_scope():
        load_star_schema(spark, data_dir, outputs.path)
        version = fingerprint_tables(spark, books, STAGING, SPELLING_RULES, CUSTOMERS)
        stages = {
            check.__name__: partial(check, spark, books) for check in _STAGING_CHECKS
        }
        stages["staging_posted"] = clean_and_post
        steps = (
            partial(outputs.once, name, version, build)
            for name, build in stages.items()
        )
        run_concurrently(spark, *steps)
    run_report_suite(spark, books, outputs.path)
    return _control_totals(spark, books)


def _control_totals(spark: SparkSession, books: DataDir) -> DataFrame:
    parts = read_stored_facts(spark, books).select(
        "customer_id",
        coalesce("origin", lit("posted")).alias("origin"),
        "month",
        lit(1).alias("rows"),
        when(is_spend(), 1).otherwise(0).alias("spend_rows"),
        when(is_spend(), col("amount")).alias("spend"),
    )
    regions = read_customers_with_region(spark, books).select("customer_id", "region")
    return (
        preaggregated_lookup_join(
            parts, regions, "customer_id", ["rows", "spend_rows", "spend"]
        )
        .groupBy("origin", "month", "region")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum("spend_rows").alias("spend_count"),
            total("spend").alias("total_spend"),
        )
        .withColumn("month", format_month())
    )
