"""Bloom filtering to isolate the few rows that need a shuffle, so the rest can skip it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    zeroifnull,
)

from tillbook.sources.scratch import materialize

# Maximum number of 64-bit words (one per row) in the filter. Bounds the broadcast for any input.
SIEVE_WORDS = 1 << 19


def _word(key_hash: Column) -> Column:
    return pmod(shiftright(key_hash, 6), SIEVE_WORDS)


def _bit_mask(key_hash: Column) -> Column:
    return call_function(
        "shiftleft", lit(1).cast("long"), pmod(key_hash, 64).cast("int")
    )


def split_by_bloom_filter(
    df: DataFrame, key_hash: Column, hashes_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose hash may be in the single-column `hashes_df`, and all others.

    There are no false negatives. The false positive rate grows with the number of hashes, so the
    first DataFrame still needs an exact check.
    """
    target_hash = hashes_df[0]
    bloom_df = hashes_df.groupBy(_word(target_hash).alias("_word")).agg(
        bit_or(_bit_mask(target_hash)).alias("_bits")
    )
    join_condition = _word(key_hash) == col("_word")
    joined_df = df.join(broadcast(materialize(bloom_df)), join_condition, "left")
    might_match = zeroifnull("_bits").bitwiseAND(_bit_mask(key_hash)) != 0
    candidates_df, unmatched_df = (
        joined_df.filter(cond).select(*df.columns)
        for cond in (might_match, ~might_match)
    )
    return candidates_df, unmatched_df
