"""Incremental aggregation of restated transactions: retract the old version and add the new one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import when

from tillbook.functions.money import total

# `amount_count` lets a total revert to null when its last non-null amount is retracted.
SPEND_MEASURES = ["transaction_count", "total_spend", "amount_count"]
SPEND_MEASURES_SCHEMA = (
    "transaction_count long, total_spend decimal(22,2), amount_count long"
)


def compute_spend_deltas(changes_df: DataFrame, *keys: str) -> DataFrame:
    """Convert each transaction to deltas for its group's `SPEND_MEASURES`, based on its `sign`."""
    return changes_df.selectExpr(
        *keys,
        "sign AS transaction_count",
        "if(sign > 0, amount, -amount) AS total_spend",
        "if(amount IS NULL, 0, sign) AS amount_count",
    )


def apply_spend_deltas(summary_df: DataFrame, deltas_df: DataFrame) -> DataFrame:
    """Merge the deltas into the summary, dropping groups with no remaining transactions."""
    keys = [name for name in summary_df.columns if name not in SPEND_MEASURES]
    return (
        summary_df.union(deltas_df.select(*summary_df.columns))
        .groupBy(*keys)
        .agg(
            F.sum("transaction_count").alias("transaction_count"),
            when(F.sum("amount_count") > 0, total("total_spend")).alias("total_spend"),
            F.sum("amount_count").alias("amount_count"),
        )
        .filter("transaction_count > 0")
    )
