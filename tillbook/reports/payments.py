"""Payment health reports on failed, pending and retried transactions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    expr,
    lit,
    lower,
    rank,
    struct,
    when,
)

from tillbook.functions.banking import has_amount, has_status
from tillbook.functions.dates import has_valid_time, transaction_epoch_seconds
from tillbook.functions.money import percentage, total
from tillbook.operators.ordered import with_nearest_value
from tillbook.reports.tallies import read_transaction_aggregates
from tillbook.schemas import TRANSACTIONS
from tillbook.sources.tables import DataDir, read_table

STATUSES = ["Success", "Failed", "Pending"]


def status_share(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Report the count and percentage of transactions by status."""
    status_counts_df = (
        read_transaction_aggregates(spark, data_dir)
        .groupBy("status")
        .agg(F.sum("transactions").alias("transaction_count"))
    )
    share = percentage(col("transaction_count"), col("all_rows"))
    return (
        status_counts_df.withColumn(
            "all_rows", status_counts_df.agg(F.sum("transaction_count")).scalar()
        )
        .withColumn("percentage", share.cast("decimal(5,2)"))
        .drop("all_rows")
    )


def failure_rate_by_payment_mode(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Rank payment modes by transaction failure rate."""
    return (
        read_table(spark, data_dir, TRANSACTIONS)
        .groupBy("payment_mode")
        .agg(
            count("*").alias("transaction_count"),
            count_if(has_status("Failed")).alias("failed_count"),
            count_if(has_status("Pending")).alias("pending_count"),
        )
        .withColumn("failed_rate", expr("failed_count / transaction_count"))
        .withColumn("pending_rate", expr("pending_count / transaction_count"))
        .withColumn("failure_rank", rank().over(Window.orderBy(desc("failed_rate"))))
    )


def category_status_crosstab(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Cross-tabulate counts and amounts by category, with statuses as columns.

    As in a spreadsheet pivot table, a cell with no matching rows is null.
    """
    pivot_values = [status.lower() for status in STATUSES] + ["other"]
    return (
        read_table(spark, data_dir, TRANSACTIONS)
        .withColumn(
            "heading", when(has_status(*STATUSES), lower("status")).otherwise("other")
        )
        .groupBy("category")
        .pivot("heading", pivot_values)
        .agg(count(lit(1)).alias("count"), total("amount").alias("amount"))
        .select(
            "category",
            *(
                f"{status}_{measure}"
                for measure in ("count", "amount")
                for status in pivot_values
            ),
        )
    )


def failed_payment_retries(
    spark: SparkSession, data_dir: DataDir, within_seconds: int = 3600
) -> DataFrame:
    """Match each failed payment to its earliest successful retry within the time limit, if any.

    A retry has the same customer, type and amount. To avoid a self-join, attempts are sorted by
    time, with failures first within the same second, and each failure takes the next success.
    """
    payment_key = ["customer_id", "transaction_type", "amount"]
    attempts_df = (
        read_table(spark, data_dir, TRANSACTIONS)
        .filter(has_status("Failed", "Success") & has_amount() & has_valid_time())
        .select(
            *payment_key,
            transaction_epoch_seconds().alias("moment"),
            has_status("Success").alias("succeeded"),
            "transaction_id",
            "payment_mode",
        )
    )
    order_cols = ["moment", "succeeded", "transaction_id"]
    successful_attempt = when(col("succeeded"), struct("moment", "transaction_id"))
    retry_delay = col("retry.moment") - col("moment")
    return (
        with_nearest_value(
            attempts_df,
            payment_key,
            order_cols,
            successful_attempt,
            "retry",
            following=True,
        )
        .filter("NOT succeeded")
        .select(
            "transaction_id",
            "customer_id",
            "payment_mode",
            "amount",
            when(retry_delay <= within_seconds, col("retry.transaction_id")).alias(
                "retry_id"
            ),
            when(retry_delay <= within_seconds, retry_delay).alias("seconds_to_retry"),
        )
    )
