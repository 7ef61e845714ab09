"""Enforce primary and foreign key constraints on insert, since Parquet does not."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit, struct, xxhash64

from tillbook.operators.dedup import first_per_key
from tillbook.operators.joins import broadcast_matches, null_safe_join, lookup_join
from tillbook.operators.sieve import split_by_bloom_filter
from tillbook.sources.scratch import is_small, materialize, materialize_for_sizing


def with_membership(
    df: DataFrame, column: str, lookup_df: DataFrame, flag_col: str
) -> DataFrame:
    """Add `flag_col`, indicating whether the value of `column` exists in `lookup_df`.

    `lookup_df` must have a single column of unique values. If both sides are large, only distinct
    values are joined. The unmatched ones are usually few enough to broadcast, which avoids
    shuffling `df`.
    """
    keys_df = lookup_df.toDF(column)
    broadcast_df = broadcast_matches(df, keys_df, [column])
    if broadcast_df is not None:
        flagged_df = broadcast_df.withColumn(flag_col, lit(True))
        return null_safe_join(df, flagged_df, [column], "left").fillna(
            {flag_col: False}
        )
    unmatched_df = materialize_for_sizing(
        df.select(column).distinct().join(keys_df, column, "left_anti")
    )
    flagged_df = lookup_join(
        df, unmatched_df.withColumn(flag_col, lit(False)), [column]
    )
    return flagged_df.withColumn(flag_col, coalesce(flag_col, isnotnull(column)))


def _select_existing_keys(df: DataFrame, target_df: DataFrame, key: str) -> DataFrame:
    # Without a hint, Spark would underestimate a single column of a large table and broadcast it.
    broadcast_df = broadcast_matches(df, target_df.select(key), [key])
    return target_df.select(key).hint("merge") if broadcast_df is None else broadcast_df


def exclude_existing_keys(df: DataFrame, target_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key is not in `target_df`. `df` must have one row per key."""
    return df.join(_select_existing_keys(df, target_df, key), key, "left_anti")


def keep_existing_keys(df: DataFrame, target_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key is in `target_df`, the complement of `exclude_existing_keys`."""
    return df.join(_select_existing_keys(df, target_df, key), key, "left_semi")


def with_is_stored(df: DataFrame, target_df: DataFrame, key: str) -> DataFrame:
    """Add `is_stored`, true if the key exists in `target_df`. `df` must have one row per key."""
    existing_df = _select_existing_keys(df, target_df, key).withColumn(
        "is_stored", lit(True)
    )
    return df.join(existing_df, key, "left").fillna({"is_stored": False})


def first_per_new_key(
    df: DataFrame,
    target_df: DataFrame,
    key: str,
    order_by: Sequence[str],
    conflicts_df: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate like `first_per_key`, excluding keys that already exist in `target_df`.

    For large inputs, duplicate and existing keys are found using only the key column, and only rows
    that may conflict are shuffled. `df` should be cheap to rescan. Callers that have materialized
    those keys (or a superset) with an `is_stored` column can pass them as `conflicts_df`.
    """
    if is_small(df):
        return exclude_existing_keys(first_per_key(df, key, order_by), target_df, key)
    if conflicts_df is None:
        key_counts_df = with_is_stored(df.groupBy(key).count(), target_df, key)
        conflicts_df = materialize(
            key_counts_df.filter("is_stored OR count > 1").drop("count")
        )
    candidates_df, new_df = split_by_bloom_filter(
        df, xxhash64(key), conflicts_df.select(xxhash64(key))
    )
    deduped_df = first_per_key(candidates_df, key, order_by)
    return exclude_existing_keys(
        deduped_df, conflicts_df.filter("is_stored"), key
    ).unionByName(new_df)


def flag_key_conflicts(
    df: DataFrame,
    target_df: DataFrame,
    key: str,
    order_by: Sequence[str],
    among: str = "true",
) -> DataFrame:
    """Flag rows whose key exists in `target_df` (`is_stored`) or in an earlier row (`is_repeat`).

    Rows are ordered by `order_by`, and only those matching the SQL predicate `among` count as
    occurrences of a key. Conflicting keys are found using only the key and ordering columns, and
    are usually few enough to broadcast.
    """
    sort_key = struct(*order_by)
    key_stats_df = (
        df.filter(f"{key} IS NOT NULL AND ({among})")
        .groupBy(key)
        .agg(F.min(sort_key).alias("_first"), count("*").alias("_claims"))
    )
    conflicts_df = (
        with_is_stored(key_stats_df, target_df, key)
        .filter("is_stored OR _claims > 1")
        .drop("_claims")
    )
    return (
        lookup_join(df, materialize_for_sizing(conflicts_df), [key])
        .withColumn("is_repeat", sort_key > col("_first"))
        .fillna(False, ["is_stored", "is_repeat"])
        .drop("_first")
    )
