"""Reports on the star schema. Row order is not guaranteed, except in top-N reports."""

from tillbook.reports.balances import (
    monthly_statements,
    overdraft_ledger,
    running_balance,
)
from tillbook.reports.calendar import calendar_daily_spend, weekday_weekend_spend
from tillbook.reports.customers import (
    branch_volume,
    busiest_customers,
    customer_spend_ranking,
    customers_without_transactions,
    spend_by_demographic,
    top_customer_traits,
    top_customers_by_net_change,
    top_customers_by_spend,
    top_customers_per_branch,
    top_spender_ranks,
)
from tillbook.reports.dashboards import (
    bi_dashboard_feeds,
    kpi_measures,
    slicer_kpi_cube,
    spreadsheet_dashboard_feeds,
)
from tillbook.reports.estimates import (
    approx_active_customers,
    approx_amount_quantiles,
    approx_heavy_customers,
)
from tillbook.reports.patterns import (
    payment_failure_incidents,
    recurring_payments,
    spend_growth_drivers,
)
from tillbook.reports.payments import (
    category_status_crosstab,
    failed_payment_retries,
    failure_rate_by_payment_mode,
    status_share,
)
from tillbook.reports.spend import (
    calendar_month_growth,
    category_affinity,
    monthly_spend_by_category,
    monthly_spend_growth,
    outlier_impact,
    spend_seasonality,
    top_spend_categories,
)
from tillbook.reports.spreadsheet import (
    conditional_totals,
    lookup_and_label_rows,
    sample_for_spreadsheet,
)
from tillbook.reports.views import (
    customer_spend_summary,
    highest_spenders,
    monthly_region_summary,
    run_sql,
    top_region_categories,
)

__all__ = [
    "approx_active_customers",
    "approx_amount_quantiles",
    "approx_heavy_customers",
    "bi_dashboard_feeds",
    "branch_volume",
    "busiest_customers",
    "calendar_daily_spend",
    "calendar_month_growth",
    "category_affinity",
    "category_status_crosstab",
    "conditional_totals",
    "customer_spend_ranking",
    "customer_spend_summary",
    "customers_without_transactions",
    "failed_payment_retries",
    "failure_rate_by_payment_mode",
    "highest_spenders",
    "kpi_measures",
    "lookup_and_label_rows",
    "monthly_region_summary",
    "monthly_spend_by_category",
    "monthly_spend_growth",
    "monthly_statements",
    "outlier_impact",
    "overdraft_ledger",
    "payment_failure_incidents",
    "recurring_payments",
    "run_sql",
    "running_balance",
    "sample_for_spreadsheet",
    "slicer_kpi_cube",
    "spend_by_demographic",
    "spend_growth_drivers",
    "spend_seasonality",
    "spreadsheet_dashboard_feeds",
    "status_share",
    "top_customer_traits",
    "top_customers_by_net_change",
    "top_customers_by_spend",
    "top_customers_per_branch",
    "top_region_categories",
    "top_spend_categories",
    "top_spender_ranks",
    "weekday_weekend_spend",
]
