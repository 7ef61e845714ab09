"""Spend reports by category and over time.

Spend is every debit that isn't flagged as an outlier, regardless of status. Null categories form
their own group, and a total is null if all amounts in the group are null. Windows run over
aggregated totals, so their size is bounded by the number of months or categories.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    count_if,
    desc,
    expr,
    lag,
    month,
    rank,
    when,
)

from tillbook.functions.banking import (
    UNCATEGORIZED,
    has_amount,
    is_debit,
    is_not_outlier,
)
from tillbook.functions.dates import format_month
from tillbook.functions.money import null_to_zero, percentage, safe_divide, total
from tillbook.operators.cooccurrence import count_cooccurrences
from tillbook.operators.summaries import rank_top_n, with_total_row
from tillbook.reports.tallies import read_spend_aggregates
from tillbook.sources.tables import DataDir, read_spend, read_transactions


def monthly_spend_by_category(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Report the count and sum of spend transactions per month and category."""
    return (
        read_spend_aggregates(spark, data_dir)
        .groupBy("month", "category")
        .agg(
            F.sum("transactions").alias("transaction_count"),
            total("amount").alias("total_spend"),
        )
        .withColumn("month", format_month())
    )


def monthly_spend_growth(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Report each month's spend and its percentage growth over the previous month with spend."""
    spend = col("total_spend")
    prev_spend = col("prev_month_spend")
    return (
        read_spend_aggregates(spark, data_dir)
        .groupBy("month")
        .agg(total("amount").alias("total_spend"))
        .withColumn("prev_month_spend", lag(spend).over(Window.orderBy("month")))
        .withColumn("mom_growth_pct", percentage(spend - prev_spend, prev_spend))
        .withColumn("month", format_month())
    )


def calendar_month_growth(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Report spend growth over the previous calendar month, per category and bank-wide.

    Unlike in `monthly_spend_growth`, growth is null if the previous calendar month had no spend.
    """
    monthly_df = (
        read_spend(spark, data_dir)
        .groupBy("category", "month")
        .agg(total("amount").alias("total_spend"))
    )
    category_window = Window.partitionBy("is_total", "category").orderBy("month")
    is_consecutive = lag("month").over(category_window) == add_months("month", -1)
    prev_spend = col("prev_month_spend")
    return (
        with_total_row(monthly_df, "category", within=["month"])
        .withColumn(
            "prev_month_spend",
            when(is_consecutive, lag("total_spend").over(category_window)),
        )
        .select(
            "is_total",
            "category",
            format_month().alias("month"),
            "total_spend",
            "prev_month_spend",
            safe_divide(null_to_zero("total_spend") - prev_spend, prev_spend).alias(
                "mom_growth"
            ),
        )
    )


def top_spend_categories(
    spark: SparkSession, data_dir: DataDir, top: int = 3
) -> DataFrame:
    """Return the top categories by spend, with their individual and cumulative shares."""
    category_totals_df = (
        read_spend(spark, data_dir)
        .groupBy("category")
        .agg(total("amount").alias("total_spend"))
    )
    running_total = F.sum("total_spend").over(Window.orderBy("spend_position"))
    return (
        rank_top_n(
            category_totals_df, [desc("total_spend"), "category"], top, "spend_position"
        )
        .withColumns(
            {
                "so_far": running_total,
                "whole": category_totals_df.agg(total("total_spend")).scalar(),
            }
        )
        .withColumn("share_pct", percentage(col("total_spend"), col("whole")))
        .withColumn("cumulative_pct", percentage(col("so_far"), col("whole")))
        .drop("so_far", "whole")
    )


def spend_seasonality(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compare average spend by month of year; a seasonal index above 1 is above average."""
    return (
        read_spend(spark, data_dir)
        .filter(has_amount())
        .groupBy("month")
        .agg(total("amount").alias("spend"))
        .groupBy(month("month").alias("month_of_year"))
        .agg(count("*").cast("int").alias("years_seen"), total("spend").alias("spend"))
        .withColumn("mean", expr("spend / years_seen"))
        .select(
            "month_of_year",
            "years_seen",
            col("mean").cast("double").alias("avg_spend"),
            safe_divide(col("mean"), avg("mean").over(Window.partitionBy())).alias(
                "seasonal_index"
            ),
            rank().over(Window.orderBy(desc("mean"))).alias("peak_rank"),
        )
    )


def category_affinity(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Run a market basket analysis on spend categories to guide product offers.

    A basket is one customer's known categories in one month. `confidence` is the share of baskets
    with the first category that also contain the second. A `lift` above 1 means the pair co-occurs
    more often than expected by chance.
    """
    categorized_df = read_spend(spark, data_dir).filter(
        col("category") != UNCATEGORIZED
    )
    return count_cooccurrences(
        categorized_df, ["customer_id", "month"], "category"
    ).selectExpr(
        "first AS category_a",
        "second AS category_b",
        "with_both AS basket_count",
        "with_both / with_first AS confidence",
        "(with_both / with_first) / (with_second / all_baskets) AS lift",
    )


def outlier_impact(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compare total and mean debits with and without flagged outliers, per category and overall."""
    non_outlier_amount = when(is_not_outlier(), col("amount"))
    category_totals_df = (
        read_transactions(spark, data_dir)
        .filter(is_debit())
        .groupBy("category")
        .agg(
            count("*").alias("transaction_count"),
            count_if(~is_not_outlier()).alias("outlier_count"),
            total("amount").alias("total_with"),
            total(non_outlier_amount).alias("total_without"),
            count("amount").alias("amounts_with"),
            count(non_outlier_amount).alias("amounts_without"),
        )
    )
    return with_total_row(category_totals_df, "category").select(
        "is_total",
        "category",
        "transaction_count",
        "outlier_count",
        "total_with",
        "total_without",
        safe_divide(col("total_with"), col("amounts_with")).alias("mean_with"),
        safe_divide(col("total_without"), col("amounts_without")).alias("mean_without"),
        safe_divide(col("total_with"), col("total_without")).alias("inflation"),
    )
