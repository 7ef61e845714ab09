"""Approximate reports that scan the data once and shuffle mergeable sketches instead of rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    spark_partition_id,
)

from tillbook.functions.banking import has_amount
from tillbook.functions.dates import format_month
from tillbook.reports.dashboards import aggregate_slicer_combinations
from tillbook.sources.tables import DataDir, read_transactions

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
QUANTILE_ACCURACY = 5_000

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
DISTINCT_PRECISION = 14

# Tracking this many customers bounds each count's error to 0.05% of the table's row count.
TRACKED_CUSTOMERS = 6_000
HEAVY_HITTER_SHARE = 0.0015
MERGE_GROUPS = 512


def approx_amount_quantiles(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Estimate each category's median, 90th and 99th percentile amount.

    Each estimate is an observed amount, with a rank error of at most 0.02% of the category's rows.
    """
    percentiles = percentile_approx(
        "amount", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        read_transactions(spark, data_dir)
        .filter(has_amount())
        .groupBy("category")
        .agg(
            count("*").alias("amount_count"),
            *(percentiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def approx_active_customers(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Estimate distinct customers per month and city, without double counting in the totals."""
    sketches = (
        read_transactions(spark, data_dir)
        .groupBy("month", "city")
        .agg(
            count("*").alias("transactions"),
            hll_sketch_agg("customer_id", DISTINCT_PRECISION).alias("customers"),
        )
        .withColumn("month", format_month())
    )
    return aggregate_slicer_combinations(
        sketches,
        F.sum("transactions").alias("transaction_count"),
        hll_sketch_estimate(hll_union_agg("customers")).alias("active_customers"),
    ).select(
        "all_months",
        "all_cities",
        "month",
        "city",
        "transaction_count",
        "active_customers",
    )


def approx_heavy_customers(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find heavy-hitter customers and estimate their transaction counts.

    Customers with over 0.2% of all transactions are always included, and those under 0.1% never
    are. Per-task sketches are merged in two stages, so no single task has to merge them all.
    """
    top_k = int(1 / HEAVY_HITTER_SHARE) * 2
    combine_sql = f"approx_top_k_combine(sketch, {TRACKED_CUSTOMERS})"
    return (
        read_transactions(spark, data_dir)
        .select(
            "customer_id", (spark_partition_id() % MERGE_GROUPS).alias("merge_group")
        )
        .groupBy("merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(customer_id, {TRACKED_CUSTOMERS})").alias(
                "sketch"
            ),
            count("*").alias("size"),
        )
        # Group by a constant so that an empty table, which has no sketch to merge, yields no rows.
        .groupBy(lit("all"))
        .agg(expr(combine_sql).alias("sketch"), F.sum("size").alias("total_rows"))
        .selectExpr(f"inline(approx_top_k_estimate(sketch, {top_k}))", "total_rows")
        .selectExpr("item AS customer_id", "count AS estimated_count", "total_rows")
        .filter(col("estimated_count") > HEAVY_HITTER_SHARE * col("total_rows"))
    )
