"""Seasonal forecast of monthly spend by region.

Regions share the same holiday peaks, and individual regional series are noisy, so the forecast is
top-down. Bank-wide spend is forecast as the same month of the prior year times year-over-year
growth, then allocated to regions by their share of trailing twelve-month spend.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, greatest, inline, lit, struct, when

from tillbook.functions.money import null_to_zero, total
from tillbook.reports.views import with_region
from tillbook.sources.outputs import OutputFolder
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import DataDir, read_spend

HORIZON_MONTHS = 3
MONTHS_PER_YEAR = 12


def forecast_spend_ratio(
    monthly_totals: Mapping[int, float], cutoff: int, target: int
) -> float:
    """Forecast bank-wide spend in month `target` as a fraction of trailing twelve-month spend.

    Months are consecutive integers. The trailing window ends at `cutoff`, and later months are
    ignored. With less than a year of history, the forecast falls back to the monthly average.
    """
    first_month = min(monthly_totals, default=cutoff + 1)
    trailing_months = range(max(first_month, cutoff - MONTHS_PER_YEAR + 1), cutoff + 1)
    trailing_spend = sum(monthly_totals.get(month, 0.0) for month in trailing_months)
    if trailing_spend <= 0:
        return 0.0
    if target - MONTHS_PER_YEAR < first_month:
        return 1 / len(trailing_months)
    yoy_months = [
        month for month in trailing_months if month - MONTHS_PER_YEAR >= first_month
    ]
    current_spend = sum(monthly_totals.get(month, 0.0) for month in yoy_months)
    prior_spend = sum(
        monthly_totals.get(month - MONTHS_PER_YEAR, 0.0) for month in yoy_months
    )
    growth = current_spend / prior_spend if prior_spend > 0 else 1.0
    return monthly_totals.get(target - MONTHS_PER_YEAR, 0.0) * growth / trailing_spend


def forecast_monthly_spend(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Forecast each region's spend three months ahead, and backtest on the last three months.

    Writes `spend_forecast` and `backtest_error`. The latter compares each region's absolute error
    with that of a naive baseline that repeats the last observed month.
    """
    spend_df = read_spend(spark, data_dir).select("customer_id", "month", "amount")
    history_df = materialize(
        with_region(spend_df, data_dir, "amount")
        .groupBy("region", "month")
        .agg(total("amount").alias("spend"))
        .withColumn(
            "number", expr(f"year(month) * {MONTHS_PER_YEAR} + month(month) - 1")
        )
    )
    monthly_df = history_df.groupBy("number").agg(
        null_to_zero(F.sum("spend")).cast("double")
    )
    # Safe to collect: one row per calendar month.
    monthly_totals = dict(monthly_df.collect())
    latest_month = max(monthly_totals, default=0)

    def sum_spend(start: int, end: int) -> Column:
        return null_to_zero(
            expr(f"sum(spend) FILTER (WHERE number BETWEEN {start} AND {end})")
        )

    def build_forecast(phase: str, cutoff: int, target: int) -> Column:
        trailing_spend = sum_spend(cutoff - MONTHS_PER_YEAR + 1, cutoff).cast("double")
        expected_spend = trailing_spend * forecast_spend_ratio(
            monthly_totals, cutoff, target
        )
        return struct(
            lit(
                f"{target // MONTHS_PER_YEAR:04d}-{target % MONTHS_PER_YEAR + 1:02d}"
            ).alias("month"),
            lit(phase).alias("phase"),
            when(lit(target <= latest_month), sum_spend(target, target)).alias(
                "actual_spend"
            ),
            greatest(expected_spend, lit(0.0)).alias("forecast_spend"),
            sum_spend(cutoff, cutoff).alias("last_known_spend"),
        )

    forecast_cols = (
        build_forecast(phase, cutoff, cutoff + horizon)
        for phase, cutoff in (
            ("backtest", latest_month - HORIZON_MONTHS),
            ("future", latest_month),
        )
        for horizon in range(1, HORIZON_MONTHS + 1)
    )
    regions_df = history_df.groupBy("region").agg(array(*forecast_cols).alias("months"))
    region_months_df = regions_df.select("region", inline("months"))
    outputs = OutputFolder(spark, output_dir, "forecast_monthly_spend")
    forecasts_df = outputs.table("spend_forecast").replace(region_months_df)
    outputs.table("backtest_error").replace(
        forecasts_df.filter("phase = 'backtest'")
        .groupBy("region")
        .agg(
            total("actual_spend").alias("actual_spend"),
            expr("sum(abs(forecast_spend - actual_spend))").alias("absolute_error"),
            expr("double(sum(abs(last_known_spend - actual_spend)))").alias(
                "naive_error"
            ),
        )
    )
    return forecasts_df.drop("last_known_spend")
