"""Additive transaction aggregates that let several reports share one scan and one shuffle.

In each aggregate row, `transactions` is the row count, `amounts` is the count of non-null amounts
and `amount` is their sum. A single transaction fits the same schema, so reports give the same
result with or without pre-aggregation.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, zeroifnull

from tillbook.functions.banking import has_amount
from tillbook.functions.money import total
from tillbook.schemas import TRANSACTIONS
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import DataDir, prepend_layer, read_spend, read_table

AGGREGATE_KEY = [
    "customer_id",
    "customer_name",
    "transaction_type",
    "status",
    "is_outlier",
]


class DataDirWithAggregates(list):
    """Data directories with precomputed aggregates of their fact table."""

    tallies: DataFrame


class DataDirWithSpend(list):
    """Data directories with their spend pre-aggregated by month and category."""

    bank_wide: DataFrame
    by_region: DataFrame


def read_transaction_aggregates(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return precomputed aggregates if available, otherwise one row per transaction."""
    if isinstance(data_dir, DataDirWithAggregates):
        return data_dir.tallies
    return read_table(spark, data_dir, TRANSACTIONS).select(
        *AGGREGATE_KEY,
        lit(1).alias("transactions"),
        has_amount().cast("int").alias("amounts"),
        "amount",
    )


def read_spend_aggregates(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return precomputed bank-wide spend if available, otherwise one row per spend transaction."""
    if isinstance(data_dir, DataDirWithSpend):
        return data_dir.bank_wide
    return read_spend(spark, data_dir).withColumn("transactions", lit(1))


def count_from_aggregates(data_dir: DataDir, condition: Column) -> int | None:
    """Count transactions matching a condition on AGGREGATE_KEY; None if not pre-aggregated."""
    if not isinstance(data_dir, DataDirWithAggregates):
        return None
    return (
        data_dir.tallies.filter(condition)
        .agg(zeroifnull(F.sum("transactions")))
        .first()[0]
    )


def with_summed_tallies(
    spark: SparkSession, data_dir: DataDir
) -> DataDirWithAggregates:
    """Return the data directories with aggregates materialized once for downstream reports."""
    aggregates_df = (
        read_transaction_aggregates(spark, data_dir)
        .groupBy(*AGGREGATE_KEY)
        .agg(
            F.sum("transactions").alias("transactions"),
            F.sum("amounts").alias("amounts"),
            total("amount").alias("amount"),
        )
    )
    aggregated_data_dir = DataDirWithAggregates(prepend_layer({}, data_dir))
    aggregated_data_dir.tallies = materialize(aggregates_df)
    return aggregated_data_dir
