"""Reports built on a continuous date dimension, so days without transactions are included."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    quarter,
    sequence,
    when,
    zeroifnull,
)

from tillbook.functions.dates import day_of_week, is_weekend, format_month
from tillbook.functions.money import null_to_zero, safe_divide, total
from tillbook.sources.outputs import OutputFolder
from tillbook.sources.tables import DataDir, read_spend, read_transactions


def build_date_dimension(transactions: DataFrame) -> DataFrame:
    """Build a date dimension with one row per day from the first to the last transaction."""
    date_col = "calendar_date"
    date_range = sequence(F.min("transaction_date"), F.max("transaction_date"))
    return (
        transactions.agg(date_range.alias("days"))
        .select(explode("days").alias(date_col))
        .select(
            date_col,
            format_month(date_col).alias("month"),
            quarter(date_col).alias("quarter_of_year"),
            day_of_week(date_col).alias("day_of_week"),
            is_weekend(date_col).alias("is_weekend"),
        )
    )


def calendar_daily_spend(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Write the `calendar` table and return daily spend, with 0 for days without spend."""
    outputs = OutputFolder(spark, output_dir, "calendar_daily_spend")
    calendar = outputs.table("calendar").replace(
        build_date_dimension(read_transactions(spark, data_dir))
    )
    daily_spend = (
        read_spend(spark, data_dir)
        .groupBy(col("transaction_date").alias("calendar_date"))
        .agg(
            count("*").alias("transaction_count"), total("amount").alias("total_spend")
        )
    )
    return calendar.join(daily_spend, "calendar_date", "left").withColumns(
        {
            "transaction_count": zeroifnull("transaction_count"),
            "total_spend": null_to_zero("total_spend"),
        }
    )


def _day_type(date_col: str) -> Column:
    return when(is_weekend(date_col), "weekend").otherwise("weekday").alias("day_type")


def weekday_weekend_spend(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compare each category's spend on weekdays and at weekends, in total and per calendar day."""
    day_counts = (
        build_date_dimension(read_transactions(spark, data_dir))
        .groupBy(_day_type("calendar_date"))
        .agg(count("*").cast("int").alias("calendar_days"))
    )
    return (
        read_spend(spark, data_dir)
        .groupBy("category", _day_type("transaction_date"))
        .agg(
            count("*").alias("transaction_count"), total("amount").alias("total_spend")
        )
        .join(day_counts, "day_type")
        .select(
            "category", "day_type", "transaction_count", "total_spend", "calendar_days"
        )
        .withColumn(
            "spend_per_day", safe_divide(col("total_spend"), col("calendar_days"))
        )
    )
