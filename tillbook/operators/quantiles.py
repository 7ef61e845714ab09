"""Exact quantiles of amounts, computed without sorting or collecting a whole group."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tillbook.functions.money import amount_band
from tillbook.operators.joins import lookup_join
from tillbook.sources.scratch import materialize_for_sizing

# SQL expressions for 1-based ranks among a group's n amounts in ascending order.
LOWER_MEDIAN = "(n + 1) div 2"
UPPER_MEDIAN = "n div 2 + 1"
LOWER_QUARTILE = "(n + 3) div 4"
UPPER_QUARTILE = "(3 * n + 3) div 4"


def compute_exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    rank_exprs: Mapping[str, str],
    weight_expr: str = "1",
) -> DataFrame:
    """Return `amount_count`, `missing_count` and the `amount` at each named rank, per group.

    The input is scanned once to build a histogram. Cumulative counts across bands locate the band
    containing each rank, and cumulative counts within that band locate the amount. The money type
    bounds both windows regardless of group size. `weight_expr` is a SQL expression for each row's
    frequency weight.
    """
    histogram_df = materialize_for_sizing(
        df.groupBy(*keys, "amount")
        .agg(F.sum(expr(weight_expr)).alias("repeats"))
        .withColumn("band", amount_band(col("amount")))
    )

    group_window = Window.partitionBy(*keys)
    contains_target_rank = " OR ".join(
        f"{rank} BETWEEN before + 1 AND before + size" for rank in rank_exprs.values()
    )
    target_bands_df = (
        histogram_df.groupBy(*keys, "band")
        .agg(F.sum("repeats").alias("band_rows"))
        .withColumn("size", expr("if(band IS NULL, 0, band_rows)"))
        .withColumns(
            {
                "before": F.sum("size").over(group_window.orderBy("band"))
                - col("size"),
                "n": F.sum("size").over(group_window),
                "missing": expr("sum(band_rows - size)").over(group_window),
            }
        )
        .filter(f"n = 0 OR {contains_target_rank}")
    )

    band_window = Window.partitionBy(*keys, "band").orderBy("amount")
    return (
        lookup_join(
            histogram_df,
            materialize_for_sizing(target_bands_df),
            [*keys, "band"],
            "inner",
        )
        .repartition(*keys)
        .withColumn("reached", col("before") + F.sum("repeats").over(band_window))
        .groupBy(*keys)
        .agg(
            F.max("n").alias("amount_count"),
            F.max("missing").alias("missing_count"),
            *(
                expr(f"min(amount) FILTER (WHERE reached >= {rank})").alias(name)
                for name, rank in rank_exprs.items()
            ),
        )
    )
