"""Customer segmentation by share of spend per category."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, get, lit, map_from_arrays, when

from tillbook.functions.banking import is_debit
from tillbook.functions.money import null_to_zero, safe_divide, total
from tillbook.operators.clustering import (
    points_literal,
    squared_distance_sql,
    assign_clusters,
)
from tillbook.schemas import CATEGORY_RULES
from tillbook.sources.outputs import OutputFolder
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import DataDir, read_spend, read_table


def _build_spending_profiles(spend_df: DataFrame, categories: list[str]) -> DataFrame:
    """Return each customer's `total_spend` in `categories` and a `profile` of category shares."""
    # Decimal sums are exact, so profiles don't depend on row order.
    subtotals = (
        F.sum(when(col("category") == name, col("amount"))) for name in categories
    )
    shares = (
        safe_divide(null_to_zero(subtotal), F.sum("amount")) for subtotal in subtotals
    )
    return (
        spend_df.filter((col("amount") > 0) & col("category").isin(categories))
        .groupBy("customer_id")
        .agg(
            total("amount").alias("total_spend"),
            array(*shares).cast("array<double>").alias("profile"),
        )
    )


def customer_segments(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    segments: int = 5,
) -> DataFrame:
    """Cluster customers by their share of spend in each debit category.

    `distance` is the Euclidean distance from a customer's profile to the segment centroid. Also
    writes the `segments` table with each segment's size and centroid.
    """
    rules_df = read_table(spark, data_dir, CATEGORY_RULES).filter(is_debit())
    categories = sorted(row.category for row in rules_df.select("category").collect())
    profiles_df = materialize(
        _build_spending_profiles(read_spend(spark, data_dir), categories)
    )
    clustered_df, centroids = assign_clusters(
        profiles_df, "profile", segments, "segment"
    )
    centroid = get(points_literal(centroids), "segment")

    shares_by_category = map_from_arrays(
        lit(categories).cast("array<string>"), centroid
    )
    OutputFolder(spark, output_dir, "customer_segments").table("segments").replace(
        clustered_df.groupBy("segment")
        .agg(count("*").alias("customer_count"))
        .withColumn("mean_profile", shares_by_category)
    )
    sq_distance = squared_distance_sql("profile", "mean", len(categories))
    return clustered_df.withColumn("mean", centroid).selectExpr(
        "customer_id", "total_spend", "segment", f"sqrt({sq_distance}) AS distance"
    )
