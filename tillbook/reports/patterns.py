"""Time-series reports: spend growth drivers, recurring payments and payment failure incidents.

Each job first aggregates the fact table by month or hour, so window sizes are bounded by the
number of periods.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_distinct,
    count_if,
    dense_rank,
    expr,
    floor,
    isnotnull,
    lag,
    lead,
    months_between,
    nullif,
    row_number,
    struct,
    when,
)

from tillbook.functions.banking import has_status, is_not_outlier
from tillbook.functions.dates import (
    has_valid_time,
    transaction_epoch_seconds,
    epoch_seconds_to_timestamp,
    format_month,
)
from tillbook.functions.money import null_to_zero, total
from tillbook.operators.joins import lookup_join
from tillbook.schemas import TOTAL
from tillbook.sources.scratch import materialize_for_sizing
from tillbook.sources.tables import DataDir, read_spend, read_transactions


def spend_growth_drivers(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Break down each month's change in spend by new, returning, continuing and lapsed customers.

    A customer is new in their first month with spend, continuing if they also spent in the previous
    month, and otherwise returning. They are lapsed if they spent in the previous month but not the
    current one. The segments sum to the month's bank-wide change. The first month is excluded
    because it has no baseline.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("month")
    prev_active_month = lag("month").over(customer_window)
    next_month = add_months("month", 1)
    is_continuing = prev_active_month == add_months("month", -1)
    movement = when(prev_active_month.isNull(), "new").when(is_continuing, "continuing")
    active_months_df = (
        read_spend(spark, data_dir)
        .groupBy("customer_id", "month")
        .agg(total("amount").alias("spend"))
        .select(
            "month",
            "spend",
            movement.otherwise("returning").alias("movement"),
            when(is_continuing, lag("spend").over(customer_window)).alias("previous"),
            nullif(next_month, lead("month").over(customer_window)).alias("lapses_in"),
        )
    )
    global_window = Window.partitionBy()
    return (
        active_months_df.selectExpr(
            "stack(2, month, movement, spend, previous, lapses_in, 'lapsed', NULL, spend)"
            " AS (month, movement, spend, previous)"
        )
        .filter("month IS NOT NULL")
        .groupBy("month", "movement")
        .agg(
            count("*").alias("customer_count"),
            null_to_zero(F.sum("spend")).alias("total_spend"),
            null_to_zero(F.sum("previous")).alias("prev_month_spend"),
        )
        # The last month here is past the end of the data, so all of its customers appear lapsed.
        .withColumn("last", F.max("month").over(global_window))
        .withColumn("first", F.min("month").over(global_window))
        .filter("first < month AND month < last")
        .drop("first", "last")
        .withColumn("spend_change", expr("total_spend - prev_month_spend").cast(TOTAL))
        .withColumn("month", format_month())
    )


def recurring_payments(
    spark: SparkSession, data_dir: DataDir, min_months: int = 3
) -> DataFrame:
    """Find recurring payments and income with the same customer, type and amount.

    Returns one row per streak of at least `min_months` consecutive months, with its most frequent
    category. `still_running` is true if the streak reaches the latest month in the data.
    """
    transactions_df = read_transactions(spark, data_dir)
    series_key = ["customer_id", "transaction_type", "amount"]
    # Gaps and islands: a month minus its dense rank is constant across consecutive months.
    streak_id = add_months(
        "month", -dense_rank().over(Window.partitionBy(*series_key).orderBy("month"))
    )
    most_frequent = F.min(when(isnotnull("category"), struct(-col("rows"), "category")))
    return (
        transactions_df.filter(is_not_outlier() & (col("amount") > 0))
        .groupBy(*series_key, "month", "category")
        .count()
        .withColumn("run", streak_id)
        .groupBy(*series_key, "run", "category")
        .agg(
            F.min("month").alias("first"),
            F.max("month").alias("last"),
            F.sum("count").alias("rows"),
        )
        .groupBy(*series_key, "run")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("rows").alias("transaction_count"),
            most_frequent["category"].alias("category"),
        )
        .select(
            *series_key,
            format_month("first").alias("first_month"),
            format_month("last").alias("last_month"),
            (months_between("last", "first").cast("int") + 1).alias("month_count"),
            "transaction_count",
            "category",
            (col("last") == transactions_df.agg(F.max("month")).scalar()).alias(
                "still_running"
            ),
        )
        .filter(col("month_count") >= min_months)
    )


def payment_failure_incidents(
    spark: SparkSession, data_dir: DataDir, min_failures: int = 2, deviations: int = 3
) -> DataFrame:
    """Find incidents: consecutive hours in which a payment mode had an anomalous failure rate.

    An hour is anomalous if its failure count is at least `min_failures` and more than `deviations`
    binomial standard deviations above the count expected from the mode's overall rate. Rows without
    a valid time or a mode are ignored. Each incident includes the number of affected customers and
    the total failed amount.
    """
    hourly_key = ["payment_mode", "hour"]
    is_failed = has_status("Failed")
    transactions_df = (
        read_transactions(spark, data_dir)
        .filter(has_valid_time() & isnotnull("payment_mode"))
        .withColumn("hour", floor(transaction_epoch_seconds() / 3600))
    )
    mode_window = Window.partitionBy("payment_mode")
    # Cross-multiply to compare whole numbers, so rounding can't flag an hour at the exact limit.
    excess = expr("failures * all_rows - rows * all_failures")
    variance = expr("rows * all_failures * (all_rows - all_failures)")
    anomalous_hours_df = materialize_for_sizing(
        transactions_df.groupBy(*hourly_key)
        .agg(count("*").alias("rows"), count_if(is_failed).alias("failures"))
        .withColumns(
            {
                f"all_{name}": F.sum(name).over(mode_window).cast("double")
                for name in ("rows", "failures")
            }
        )
        .filter(col("failures") >= min_failures)
        .filter((excess > 0) & (excess * excess > deviations**2 * variance))
        .withColumn(
            "incident", col("hour") - row_number().over(mode_window.orderBy("hour"))
        )
        .withColumn(
            "rows", F.sum("rows").over(Window.partitionBy("payment_mode", "incident"))
        )
        .selectExpr(
            *hourly_key, "incident", "rows", "all_failures / all_rows AS usual_rate"
        )
    )
    failures_df = transactions_df.filter(is_failed).select(
        *hourly_key, "customer_id", "amount"
    )
    return (
        lookup_join(failures_df, anomalous_hours_df, hourly_key, "inner")
        .groupBy("payment_mode", "incident", "rows", "usual_rate")
        .agg(
            epoch_seconds_to_timestamp(F.min("hour") * 3600).alias("started_at"),
            epoch_seconds_to_timestamp((F.max("hour") + 1) * 3600).alias("ended_at"),
            col("rows").alias("transaction_count"),
            count("*").alias("failed_count"),
            expr("rows * usual_rate").alias("expected_failures"),
            count_distinct("customer_id").alias("customers_affected"),
            total("amount").alias("failed_amount"),
        )
        .drop("incident", "rows", "usual_rate")
    )
