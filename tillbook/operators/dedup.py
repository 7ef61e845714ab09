"""Deduplication operators. These use aggregates, so hot keys are reduced before the shuffle."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, struct, xxhash64

from tillbook.operators.sieve import split_by_bloom_filter
from tillbook.sources.scratch import is_small


def replace_empty_with_null(df: DataFrame) -> DataFrame:
    """Normalize empty strings to null in an all-string DataFrame so duplicates compare equal."""
    return df.selectExpr(*(f"nullif({name}, '') AS {name}" for name in df.columns))


def deduplicate_with_counts(df: DataFrame) -> DataFrame:
    """Deduplicate an all-string DataFrame, adding each row's occurrence count as `copies`.

    Empty strings are treated as null. For large inputs, only the row hashes and the candidate
    duplicates are shuffled.
    """
    df = replace_empty_with_null(df)
    if is_small(df):
        return _count_identical_rows(df)
    row_hash = xxhash64(*df.columns)
    dup_hashes_df = (
        df.groupBy(row_hash.alias("hash")).count().filter("count > 1").select("hash")
    )
    candidates_df, unique_df = split_by_bloom_filter(df, row_hash, dup_hashes_df)
    return _count_identical_rows(candidates_df).union(
        unique_df.withColumn("copies", lit(1))
    )


def _count_identical_rows(df: DataFrame) -> DataFrame:
    # Grouping by a single struct is faster in Spark than grouping by the individual columns.
    grouped = df.groupBy(struct(*df.columns).alias("_row"))
    return grouped.agg(count("*").alias("copies")).select("_row.*", "copies")


def first_per_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Return the first row per key by `order_by`, nulls first. Other columns break ties."""
    return _one_per_key(df, key, order_by, F.min)


def last_per_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Return the last row per key by `order_by`. Other columns break ties."""
    return _one_per_key(df, key, order_by, F.max)


def _one_per_key(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    other_cols = [name for name in df.columns if name != key and name not in order_by]
    deduped_df = df.groupBy(key).agg(
        agg_func(struct(*order_by, *other_cols)).alias("_row")
    )
    return deduped_df.select(key, "_row.*").select(*df.columns)
