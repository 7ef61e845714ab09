"""Export the standard reports as CSV files, preserving each report's sort order."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, spark_partition_id

from tillbook.functions.csv import format_record
from tillbook.quality.profiles import staging_outliers
from tillbook.reports import balances, customers, payments, spend, views
from tillbook.reports.orders import get_report_sort_order
from tillbook.reports.tallies import with_summed_tallies
from tillbook.session import run_concurrently
from tillbook.sources.csv_files import assign_line_numbers
from tillbook.sources.outputs import OutputFolder
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import DataDir

_EXPORTED_REPORTS = {
    "staging_outliers": staging_outliers,
    "monthly_spend_by_category": spend.monthly_spend_by_category,
    "top_customers_by_net_change": customers.top_customers_by_net_change,
    "branch_volume": customers.branch_volume,
    "status_share": payments.status_share,
    "running_balance": balances.timed_running_balance,
    "top_spender_ranks": customers.top_spender_ranks,
    "monthly_spend_growth": spend.monthly_spend_growth,
    "top_customers_by_spend": customers.top_customers_by_spend,
    "busiest_customers": customers.busiest_customers,
    "top_region_categories": views.top_region_categories,
    "highest_spenders": views.highest_spenders,
}


def export_ordered_reports(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Write each sorted report to `<report>_csv`, and return every record with its line number.

    Reading a report's files in filename order yields its records in sort order. The ledger is
    range-partitioned and sorted across all tasks. Ties are broken by the CSV line text.
    """
    outputs = OutputFolder(spark, output_dir, "export_ordered_reports")
    report_inputs = with_summed_tallies(spark, data_dir)

    def export_report(report: str) -> DataFrame:
        # A global sort reads its input twice, first to sample the range boundaries.
        report_df = materialize(_EXPORTED_REPORTS[report](spark, report_inputs))
        output_cols = report_df.drop("transaction_time").columns
        csv_line = format_record(output_cols)
        sorted_df = report_df.withColumn("line_text", csv_line).orderBy(
            *get_report_sort_order(report), "line_text"
        )
        outputs.csv(report).replace(sorted_df.select(*output_cols))
        return sorted_df.select(
            lit(report).alias("file_name"),
            spark_partition_id().alias("piece"),
            lit("report").alias("file_kind"),
            "line_text",
        )

    exported_dfs = run_concurrently(
        spark, *(partial(export_report, report) for report in _EXPORTED_REPORTS)
    )
    lines_df = assign_line_numbers(reduce(DataFrame.union, exported_dfs))
    return lines_df.select(col("file_name").alias("report"), "line_no", "line_text")
