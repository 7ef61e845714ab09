"""Multi-step batch jobs that write tables: loading, cleaning, posting and publishing."""

from tillbook.plans.database import publish_reporting_database, publish_tables
from tillbook.plans.loading import (
    load_staging_csv,
    load_star_schema,
    read_customers_csv,
    read_transactions_csv,
    stage_csv_files,
)
from tillbook.plans.ordered_export import export_ordered_reports
from tillbook.plans.posting import (
    insert_ignore_transactions,
    refresh_monthly_summary,
    upsert_transactions,
)
from tillbook.plans.publishing import (
    bi_star_model,
    export_star_csv,
    find_transactions,
    store_transactions_by_month,
    verify_csv_export,
)
from tillbook.plans.raw_export import (
    clean_and_insert_transactions,
    clean_transactions,
    quarantine_staging_rows,
    raw_to_monthly_summary,
)
from tillbook.plans.report_suite import run_report_suite
from tillbook.plans.warehouse import deliveries_to_reports
from tillbook.plans.weekly_posting import maintain_live_fact_table

__all__ = [
    "bi_star_model",
    "clean_and_insert_transactions",
    "clean_transactions",
    "deliveries_to_reports",
    "export_ordered_reports",
    "export_star_csv",
    "find_transactions",
    "insert_ignore_transactions",
    "load_staging_csv",
    "load_star_schema",
    "maintain_live_fact_table",
    "publish_reporting_database",
    "publish_tables",
    "quarantine_staging_rows",
    "raw_to_monthly_summary",
    "read_customers_csv",
    "read_transactions_csv",
    "refresh_monthly_summary",
    "run_report_suite",
    "stage_csv_files",
    "store_transactions_by_month",
    "upsert_transactions",
    "verify_csv_export",
]
