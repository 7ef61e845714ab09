"""Sort orders for the standard reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import asc, desc

REPORT_SORT_KEYS = {
    "staging_outliers": ["parsed_amount:desc"],
    "monthly_spend_by_category": ["month", "total_spend:desc"],
    "top_customers_by_net_change": ["net_change:desc", "customer_id", "customer_name"],
    "branch_volume": ["transaction_count:desc"],
    "status_share": ["transaction_count:desc"],
    "running_balance": ["customer_id", "transaction_date", "transaction_time"],
    "top_spender_ranks": ["total_spend:desc", "customer_id", "customer_name"],
    "monthly_spend_growth": ["month"],
    "top_customers_by_spend": ["total_spend:desc", "customer_id"],
    "busiest_customers": ["transaction_count:desc", "customer_id"],
    "monthly_region_summary": ["month", "region", "category"],
    "top_region_categories": ["total_spend:desc", "region", "category"],
    "highest_spenders": ["total_spend:desc", "customer_id"],
}


def sort_key(text: str) -> Column:
    """Parse "column" or "column:desc" into a sort expression. Nulls sort as the smallest value."""
    return desc(text.removesuffix(":desc")) if text.endswith(":desc") else asc(text)


def get_report_sort_order(report_name: str) -> list[Column]:
    return [sort_key(spec) for spec in REPORT_SORT_KEYS[report_name]]
