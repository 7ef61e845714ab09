"""Data cleaning rules and audit reports on their effect on the raw export."""

from tillbook.cleaning.evidence import (
    amount_parse_audit,
    category_medians,
    cleaning_summary,
    date_parse_audit,
    dedup_by_transaction_id,
    imputed_amount_log,
    name_cleaning_audit,
    repaired_balance_log,
)
from tillbook.cleaning.spelling import spelling_audit, suggest_spelling_rules

__all__ = [
    "amount_parse_audit",
    "category_medians",
    "cleaning_summary",
    "date_parse_audit",
    "dedup_by_transaction_id",
    "imputed_amount_log",
    "name_cleaning_audit",
    "repaired_balance_log",
    "spelling_audit",
    "suggest_spelling_rules",
]
