"""Data quality: raw export profiling, typed table audits and transaction anomaly detection."""

from tillbook.quality.anomalies import (
    balance_continuity_breaks,
    category_amount_outliers,
    suspected_double_charges,
    trimmed_category_means,
)
from tillbook.quality.audits import (
    allowed_value_violations,
    category_rule_violations,
    constraint_audit,
    master_data_drift,
    staging_fact_reconciliation,
    star_schema_audit,
    table_row_counts,
    unfit_value_audit,
)
from tillbook.quality.profiles import (
    date_format_profile,
    missing_value_profile,
    staging_column_profile,
    staging_defect_rates,
    staging_outliers,
    text_formatted_amounts,
    top_duplicate_groups,
)

__all__ = [
    "allowed_value_violations",
    "balance_continuity_breaks",
    "category_amount_outliers",
    "category_rule_violations",
    "constraint_audit",
    "date_format_profile",
    "master_data_drift",
    "missing_value_profile",
    "staging_column_profile",
    "staging_defect_rates",
    "staging_fact_reconciliation",
    "staging_outliers",
    "star_schema_audit",
    "table_row_counts",
    "suspected_double_charges",
    "text_formatted_amounts",
    "top_duplicate_groups",
    "trimmed_category_means",
    "unfit_value_audit",
]
