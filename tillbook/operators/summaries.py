"""Helpers for building reports from aggregated data."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, row_number


def build_dimension(
    spark: SparkSession, col_name: str, values: Iterable[str]
) -> DataFrame:
    """Return one row per value, so that reports can include categories with no data."""
    return spark.range(1, numPartitions=1).select(
        explode(lit(list(values))).alias(col_name)
    )


def count_table_rows(**tables: DataFrame) -> DataFrame:
    """Return one row with a row count column named after each table, computed in a single job."""
    labelled_dfs = (df.select(lit(name).alias("name")) for name, df in tables.items())
    count_exprs = (f"count_if(name = '{name}') AS {name}" for name in tables)
    return reduce(DataFrame.union, labelled_dfs).selectExpr(*count_exprs)


def with_total_row(
    grouped_df: DataFrame, key: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add rows flagged `is_total` that sum every measure over `key`.

    Unlike `rollup`, this returns a grand total even for an empty table, and it doesn't double the
    aggregation's input rows: both sides of the union reuse the same shuffle output.
    """
    measures = [
        field for field in grouped_df.schema if field.name not in (key, *within)
    ]
    totals_df = grouped_df.groupBy(*within).agg(
        *(
            F.sum(field.name).cast(field.dataType).alias(field.name)
            for field in measures
        )
    )
    count_cols = [name for name, data_type in totals_df.dtypes if data_type == "bigint"]
    return grouped_df.withColumn("is_total", lit(False)).unionByName(
        totals_df.fillna(0, count_cols).withColumn("is_total", lit(True)),
        allowMissingColumns=True,
    )


def rank_top_n(
    df: DataFrame, order_by: Sequence[Column | str], n: int, rank_col: str
) -> DataFrame:
    """Return the top `n` rows, ranked from 1. The limit is applied before the window."""
    top_df = df.orderBy(*order_by).limit(n)
    return top_df.select(
        row_number().over(Window.orderBy(*order_by)).alias(rank_col), "*"
    )
