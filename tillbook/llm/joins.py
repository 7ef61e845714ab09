"""Many-to-one DataFrame joins for skewed data, where one key may hold a third of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tillbook.sources.scratch import is_small, stored_bytes

# Only keys with over 1 / MAX_SALTED_KEYS of the rows are salted, which bounds the broadcast size.
MAX_SALTED_KEYS = 10_000
ROWS_PER_SALT = 128
SALTS_PER_PARTITION = 4


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a stored table if its files are within the library's size limit."""
    return broadcast(df) if is_small(df) else df


def skew_aware_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    salt_by: str,
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join `df` to a lookup table with one or very few rows per key, salting hot keys.

    Rows with a hot key are salted by a hash of their `salt_by` column, and the matching lookup rows
    are replicated for each salt. Callers can pass precomputed row counts per key as `counts`, with
    the join key and a `count` column. If the lookup table's files are within Spark's auto-broadcast
    threshold, a broadcast join is used instead.
    """
    spark = df.sparkSession
    threshold = spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    if stored_bytes(lookup_df) <= threshold:
        return df.join(broadcast(lookup_df), join_key, how)

    counts = df.groupBy(join_key).count() if counts is None else counts
    max_salts = lit(SALTS_PER_PARTITION * get_shuffle_partitions(spark))
    skew_threshold = counts.agg(F.sum("count") / MAX_SALTED_KEYS).scalar()
    is_hot = (col("count") > ROWS_PER_SALT) & (col("count") > skew_threshold)
    hot_key_salts = least(ceil(col("count") / ROWS_PER_SALT), max_salts)
    hot_keys_df = broadcast(
        counts.filter(is_hot).select(join_key, hot_key_salts.alias("_salts"))
    )
    num_salts = coalesce("_salts", lit(1))
    salted_df = df.join(hot_keys_df, join_key, "left").select(
        *df.columns, pmod(xxhash64(salt_by), num_salts).alias("_salt")
    )
    replicated_df = lookup_df.join(hot_keys_df, join_key, "left").select(
        *lookup_df.columns, explode(sequence(lit(0), num_salts - 1)).alias("_salt")
    )
    return salted_df.join(replicated_df, [join_key, "_salt"], how).drop("_salt")
