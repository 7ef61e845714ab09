"""Detect anomalies in posted transactions by comparing them with related transactions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when

from tillbook.functions.banking import (
    POSTING_ORDER,
    has_amount,
    has_status,
    is_debit,
    is_not_outlier,
    signed_amount,
)
from tillbook.functions.dates import has_valid_time, transaction_epoch_seconds
from tillbook.operators.clipping import compute_sigma_clipped_stats
from tillbook.operators.joins import lookup_join
from tillbook.operators.ordered import with_nearest_value
from tillbook.operators.quantiles import (
    LOWER_QUARTILE,
    UPPER_QUARTILE,
    compute_exact_quantiles,
)
from tillbook.schemas import TOTAL, TRANSACTIONS
from tillbook.sources.scratch import materialize_for_sizing
from tillbook.sources.tables import DataDir, read_table


def category_amount_outliers(
    spark: SparkSession, data_dir: DataDir, iqr_multiplier: int = 3
) -> DataFrame:
    """Return debits that are unusually large for their category, which a fixed threshold misses.

    The upper fence is Q3 + `iqr_multiplier` * IQR, using each category's exact quartiles.
    """
    debits_df = (
        read_table(spark, data_dir, TRANSACTIONS)
        .filter(is_debit() & has_amount())
        .select("transaction_id", "category", "amount", "is_outlier")
    )
    quartiles_df = compute_exact_quantiles(
        debits_df, ["category"], {"low": LOWER_QUARTILE, "high": UPPER_QUARTILE}
    )
    upper_fence = col("high") + iqr_multiplier * (col("high") - col("low"))
    fences_df = quartiles_df.select(
        "category", upper_fence.cast(TOTAL).alias("upper_fence")
    )
    return lookup_join(
        debits_df, materialize_for_sizing(fences_df), ["category"], "inner"
    ).filter("amount > upper_fence")


def trimmed_category_means(
    spark: SparkSession, data_dir: DataDir, num_stddevs: int = 4
) -> DataFrame:
    """Compute the sigma-clipped mean debit per category, without relying on the outlier flag.

    Amounts more than `num_stddevs` standard deviations from the mean are removed iteratively
    until none remain.
    """
    debits_df = read_table(spark, data_dir, TRANSACTIONS).filter(is_debit())
    return compute_sigma_clipped_stats(debits_df, "category", num_stddevs)


def balance_continuity_breaks(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return transactions whose recorded balance doesn't reconcile with the previous balance.

    Only successful transactions change the balance. A transfer may be a credit or a debit.
    """
    is_successful = has_status("Success")
    transactions_df = (
        read_table(spark, data_dir, TRANSACTIONS)
        .filter(is_not_outlier())
        .select(
            "customer_id",
            *POSTING_ORDER,
            col("balance_after_transaction").alias("recorded_balance"),
            when(is_successful, signed_amount()).otherwise(0).alias("change"),
            col("transaction_type").eqNullSafe("Transfer").alias("either_way"),
        )
    )
    expected_balance = col("previous_balance") + col("change")
    return (
        with_nearest_value(
            transactions_df,
            ["customer_id"],
            POSTING_ORDER,
            struct("recorded_balance"),
            "before",
        )
        .withColumn("previous_balance", col("before.recorded_balance"))
        .filter("recorded_balance <> previous_balance + change")
        .filter("NOT (either_way AND recorded_balance = previous_balance - change)")
        .select(
            "transaction_id",
            "customer_id",
            "previous_balance",
            "recorded_balance",
            expected_balance.cast(TOTAL).alias("expected_balance"),
            (col("recorded_balance") - expected_balance)
            .cast(TOTAL)
            .alias("difference"),
        )
    )


def suspected_double_charges(
    spark: SparkSession, data_dir: DataDir, within_seconds: int = 60
) -> DataFrame:
    """Return successful debits that occur at most `within_seconds` after a matching debit.

    Debits match on customer, amount and payment mode. Their ids differ, so deduplication can't
    catch them.
    """
    match_keys = ["customer_id", "amount", "payment_mode"]
    sort_columns = ["moment", "transaction_id"]
    debits_df = (
        read_table(spark, data_dir, TRANSACTIONS)
        .filter(is_debit() & has_status("Success") & has_amount() & has_valid_time())
        .select(
            *match_keys, transaction_epoch_seconds().alias("moment"), "transaction_id"
        )
    )
    return (
        with_nearest_value(
            debits_df, match_keys, sort_columns, struct(*sort_columns), "before"
        )
        .selectExpr(
            "transaction_id",
            "customer_id",
            "amount",
            "before.transaction_id AS previous_id",
            "moment - before.moment AS seconds_apart",
        )
        .filter(col("seconds_apart") <= within_seconds)
    )
