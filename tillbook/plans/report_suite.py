"""Generate the standard reports in a single restartable run."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.summaries import count_table_rows
from tillbook.reports import balances, customers, payments, spend, views
from tillbook.reports.orders import get_report_sort_order
from tillbook.reports.tallies import with_summed_tallies
from tillbook.schemas import STAR_TABLES
from tillbook.session import run_concurrently
from tillbook.sources.outputs import OutputFolder
from tillbook.sources.tables import DataDir, check_schema, fingerprint_tables

# Report builders, grouped by their source data.
_SPEND_REPORTS = {
    "monthly_spend_by_category": spend.monthly_spend_by_category,
    "monthly_spend_growth": spend.monthly_spend_growth,
    "monthly_region_summary": views.monthly_view,
}
_AGGREGATE_REPORTS = {
    # The running balance only uses the aggregates to determine its size.
    "running_balance": balances.running_balance,
    "top_customers_by_net_change": customers.top_customers_by_net_change,
    "branch_volume": customers.branch_volume,
    "status_share": payments.status_share,
    "top_spender_ranks": customers.top_spender_ranks,
    "top_customers_by_spend": customers.top_customers_by_spend,
    "busiest_customers": customers.busiest_customers,
    "customer_spend_summary": views.customer_view,
}
_MONTHLY_VIEW_REPORTS = {"top_region_categories": views.largest_totals}
STANDARD_REPORTS = (*_SPEND_REPORTS, *_AGGREGATE_REPORTS, *_MONTHLY_VIEW_REPORTS)
# These have one row per transaction or customer, so they are left unsorted to avoid a shuffle.
_UNSORTED_REPORTS = {"running_balance", "customer_spend_summary"}

_VIEWS = [
    (views.MONTHLY_VIEW, "monthly_region_summary", views.monthly_view),
    (views.CUSTOMER_VIEW, "customer_spend_summary", views.customer_view),
]


def run_report_suite(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    reports: Sequence[str] = STANDARD_REPORTS,
) -> DataFrame:
    """Write the requested standard reports (all by default) and return their stored row counts.

    Input schemas are validated first. A restart on unchanged inputs skips completed reports.
    Both reporting temp views are registered, backed by the written reports if those were requested.
    Small reports are written sorted; `export_ordered_reports` also sorts the running balance.
    """
    if not reports or not set(reports) <= set(STANDARD_REPORTS):
        raise ValueError(
            f"choose from {', '.join(STANDARD_REPORTS)}; got {list(reports)}"
        )
    schema_checks = (
        partial(check_schema, spark, data_dir, table) for table in STAR_TABLES.values()
    )
    run_concurrently(spark, *schema_checks)

    outputs = OutputFolder(spark, output_dir, "run_report_suite")
    version = fingerprint_tables(spark, data_dir, *STAR_TABLES.values())
    written_reports: dict[str, DataFrame] = {}

    def write_reports(
        builders: Mapping[str, Callable[..., DataFrame]], *inputs: object
    ) -> None:
        def build(name: str) -> DataFrame:
            df = builders[name](*inputs)
            return (
                df
                if name in _UNSORTED_REPORTS
                else df.orderBy(*get_report_sort_order(name), *df.columns)
            )

        requested = [name for name in builders if name in reports]
        steps = (
            partial(outputs.once, name, version, partial(build, name))
            for name in requested
        )
        written_reports.update(zip(requested, run_concurrently(spark, *steps)))

    def write_with_shared_aggregates(
        builders: Mapping[str, Callable[..., DataFrame]], preaggregate: Callable
    ) -> None:
        requested = (name for name in builders if name in reports)
        has_multiple_pending = (
            sum(not outputs.table(name).has(version) for name in requested) > 1
        )
        write_reports(
            builders,
            spark,
            preaggregate(spark, data_dir) if has_multiple_pending else data_dir,
        )

    run_concurrently(
        spark,
        partial(write_with_shared_aggregates, _AGGREGATE_REPORTS, with_summed_tallies),
        partial(write_with_shared_aggregates, _SPEND_REPORTS, views.with_summed_spend),
    )
    for view, report, build in _VIEWS:
        df = (
            written_reports[report]
            if report in written_reports
            else build(spark, data_dir)
        )
        df.createOrReplaceTempView(view)
    write_reports(_MONTHLY_VIEW_REPORTS, spark.table(views.MONTHLY_VIEW))
    return count_table_rows(**written_reports).unpivot([], None, "report", "row_count")
