"""Many-to-one joins that handle key skew and avoid broadcasting large tables.

Throughout this module, `lookup_df` has one row per join key, and `df` may have any number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    pmod,
    spark_partition_id,
    xxhash64,
)

from tillbook.operators.skew import SkewedGroups, find_skewed_groups, group_hash
from tillbook.session import create_literal_df
from tillbook.sources.scratch import is_small, materialize

# Salts are hash-partitioned, so each task needs several small salt buckets to balance the load.
SALTS_PER_SLICE = 8
# Null is not a valid value for these keys. Plain equality lets Spark reuse existing partitioning.
_ID_COLUMNS = {"transaction_id", "customer_id", "branch_code", "file_name", "_salt"}


def null_safe_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` with null-safe equality, except for ID columns, which use plain equality."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"{key} {'=' if key in _ID_COLUMNS else '<=>'} {alias}"
        for key, alias in aliases.items()
    )
    joined_df = left_df.join(right_df.withColumnsRenamed(aliases), expr(condition), how)
    return joined_df.drop(*aliases.values())


def broadcast_matches(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame | None:
    """Return the lookup rows needed by `df` with a broadcast hint, or None if they are too large.

    If `df` is small, a large lookup table is first filtered with a broadcast semi join. This avoids
    shuffling the table and leaves at most as many rows as `df` has.
    """
    if not is_small(lookup_df) and is_small(df):
        keys_df = broadcast(df.select(*keys).distinct())
        lookup_df = materialize(null_safe_join(lookup_df, keys_df, keys, "left_semi"))
    return broadcast(lookup_df) if is_small(lookup_df) else None


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Enrich `df` with the columns of the matching lookup row. `how` is "left" or "inner".

    If neither side is known to be small, falls back to a shuffle join that salts the skewed keys
    of `df`, including null.
    """
    broadcast_df = broadcast_matches(df, lookup_df, keys)
    if broadcast_df is not None:
        return null_safe_join(df, broadcast_df, keys, how)
    skew = find_skewed_groups(df, keys)
    if skew is None:
        return null_safe_join(df, lookup_df, keys, how)
    return _salted_join(df, lookup_df, skew, how)


def preaggregated_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    measures: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join like `lookup_join`, for cases where `measures` are only summed downstream.

    Before a shuffle join, measures are pre-aggregated by all other columns to remove key skew.
    Evaluation is lazy, so filters on the result can still be pushed down to the scan.
    """
    if is_small(lookup_df):
        return df.join(broadcast(lookup_df), key, how)
    grouped = df.groupBy(*(name for name in df.columns if name not in measures))
    return grouped.agg(*(F.sum(name).alias(name) for name in measures)).join(
        lookup_df, key, how
    )


def _salted_join(
    df: DataFrame, lookup_df: DataFrame, skew: SkewedGroups, how: str
) -> DataFrame:
    """Salt each skewed key in proportion to its size, replicate its lookup row per salt, and join."""
    max_salts = (
        (group, SALTS_PER_SLICE * cuts) for group, cuts in skew.cuts_per_group.items()
    )
    salts_df = create_literal_df(
        df.sparkSession, max_salts, "_group long, _last_salt long"
    )

    def with_max_salt(side_df: DataFrame) -> DataFrame:
        joined_df = side_df.join(
            broadcast(salts_df), group_hash(skew.keys) == col("_group"), "left"
        )
        return joined_df.fillna({"_last_salt": 0}).drop("_group")

    # The partition ID spreads exact duplicates across salts; unlike rand(), it ignores row order.
    row_hash = xxhash64(*df.columns, spark_partition_id())
    salted_df = with_max_salt(df).withColumn(
        "_salt", pmod(row_hash, col("_last_salt") + 1)
    )
    replicated_df = with_max_salt(lookup_df).withColumn(
        "_salt", expr("explode(sequence(0L, _last_salt))")
    )
    return null_safe_join(salted_df, replicated_df, [*skew.keys, "_salt"], how).drop(
        "_salt", "_last_salt"
    )
