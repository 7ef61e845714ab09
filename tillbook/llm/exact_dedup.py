"""Exact text deduplication using an extendible-hash index on shared storage.

Each text is keyed by a 63-bit hash. The index directory maps a key's leading bits to a bucket (a
key range) and doubles while any bucket overflows (Fagin et al. 1979). The task that processes a
bucket resolves hash collisions by chaining, so equality depends on bytes, never on the hash alone.

This module uses only DataFrame operations, which run in the JVM.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    octet_length,
    row_number,
    sha2,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

from tillbook.llm.corpus import select_id_and_text, apply_dedup_decisions
from tillbook.llm.joins import (
    skew_aware_join,
    broadcast_if_small,
    get_shuffle_partitions,
)
from tillbook.sources.scratch import materialize

KEY_BITS = 63
BUCKET_BYTES = 32 * 1024 * 1024
# Size of an index entry, excluding its text.
ENTRY_BYTES = 48
# Target number of buckets per task. Buckets shrink below BUCKET_BYTES if needed to reach it.
BUCKETS_PER_TASK = 4
# A poorly distributed hash would double the directory indefinitely. After this many doublings
# a bucket stays overfull, which slows its task but doesn't affect correctness.
MAX_DOUBLINGS = 6

TextHash = Callable[[Column], Column]


@dataclass(frozen=True)
class HashIndex:
    """The index tables, all materialized to shared storage.

    `directory` has 2 ** `depth` rows: `slot`, `local_depth` and `bucket`, the first slot of its
    range. `entries` has one row per distinct text: `bucket`, `key`, `link` (its position in the
    collision chain), `chain_length`, `keep_id`, `group_size`, and `text` (only for colliding keys).
    `members` has one row per document: `doc_id`, `key`, `bytes` and `text_sha256`.
    """

    depth: int
    directory: DataFrame
    entries: DataFrame
    members: DataFrame


def find_exact_duplicates(
    documents: DataFrame,
    bucket_bytes: int = BUCKET_BYTES,
    text_hash: TextHash = xxhash64,
) -> DataFrame:
    """Map each (`doc_id`, `text`) row to the row to keep among those with byte-identical text.

    Returns `doc_id`, `keep_id` (the group's largest id), `group_size`, `kept` and `text_sha256`.

    Null text is treated as empty, and texts are compared in full regardless of length. Non-null ids
    take precedence; a group with only null ids has a null `keep_id` and is kept. Duplicate rows are
    each counted and get the same decision. Empty input returns no rows.
    """
    index = build_index(documents, bucket_bytes, text_hash)
    groups_df = index.entries.filter("chain_length = 1").select(
        "key", "keep_id", "group_size"
    )
    counts_df = groups_df.select("key", col("group_size").alias("count"))
    columns = ["doc_id", "keep_id", "group_size", "text_sha256"]
    matched_df = skew_aware_join(
        index.members, groups_df, "key", "doc_id", counts=counts_df
    ).select(*columns)

    collisions_df = index.entries.filter("chain_length > 1")
    if not collisions_df.isEmpty():
        resolved_df = _resolve_hash_collisions(
            _with_hash_keys(documents, text_hash), materialize(collisions_df)
        )
        matched_df = matched_df.unionByName(resolved_df.select(*columns))
    is_kept = col("doc_id").eqNullSafe(col("keep_id"))
    return matched_df.select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "text_sha256"
    )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Deduplicate by text, keeping all columns of the row chosen by `find_exact_duplicates`."""
    return apply_dedup_decisions(documents, find_exact_duplicates(documents))


def build_index(
    documents: DataFrame,
    bucket_bytes: int = BUCKET_BYTES,
    text_hash: TextHash = xxhash64,
) -> HashIndex:
    """Build the hash index. Texts whose key occurs only once skip the byte comparison."""
    keyed_df = _with_hash_keys(documents, text_hash)
    members_df = materialize(
        keyed_df.select("doc_id", "key", octet_length("text").alias("bytes"), _digest())
    )
    key_stats_df = materialize(
        members_df.groupBy("key").agg(
            count("*").alias("count"),
            F.max("doc_id").alias("keep_id"),
            F.max("bytes").alias("bytes"),
        )
    )
    depth, directory_df = _grow_directory(key_stats_df, bucket_bytes)

    # Aggregate duplicates before repartitioning, so a hot text reaches its bucket as a single row.
    shared_keys_df = materialize(
        key_stats_df.filter("count > 1").select("key", "count")
    )
    text_groups_df = (
        skew_aware_join(
            keyed_df,
            shared_keys_df.select("key"),
            "key",
            "doc_id",
            counts=shared_keys_df,
        )
        .groupBy("key", "text")
        .agg(F.max("doc_id").alias("keep_id"), count("*").alias("group_size"))
    )
    singletons_df = key_stats_df.filter("count = 1").select(
        "key", "keep_id", col("count").alias("group_size")
    )
    chain_window = Window.partitionBy("bucket", "key")
    entries_df = (
        text_groups_df.unionByName(singletons_df, allowMissingColumns=True)
        .withColumn("slot", _slot(depth))
        .join(broadcast_if_small(directory_df).select("slot", "bucket"), "slot")
        .repartition("bucket")
        .withColumn("link", row_number().over(chain_window.orderBy("text")))
        .withColumn("chain_length", count("*").over(chain_window))
        .withColumn("text", when(col("chain_length") > 1, col("text")))
        .drop("slot")
    )
    return HashIndex(depth, directory_df, materialize(entries_df), members_df)


def _with_hash_keys(documents: DataFrame, text_hash: TextHash) -> DataFrame:
    """Add the hash `key`, casting `text` to binary so that collation can't affect comparisons."""
    binary_df = select_id_and_text(documents).withColumn(
        "text", col("text").cast("binary")
    )
    hash_value = text_hash(col("text")).cast("long")
    return binary_df.withColumn("key", shiftrightunsigned(hash_value, 64 - KEY_BITS))


def _digest() -> Column:
    return sha2("text", 256).alias("text_sha256")


def _slot(depth: int) -> Column:
    return shiftright("key", KEY_BITS - depth)


def _grow_directory(
    key_stats_df: DataFrame, bucket_bytes: int
) -> tuple[int, DataFrame]:
    """Build the smallest directory that could fit the entries, doubling it while a bucket overflows."""
    spark = key_stats_df.sparkSession
    entry_size = (
        when(col("count") > 1, col("bytes")).otherwise(0).cast("long") + ENTRY_BYTES
    )
    total_bytes = key_stats_df.agg(F.sum(entry_size)).first()[0] or 0
    target_bytes = total_bytes // (BUCKETS_PER_TASK * get_shuffle_partitions(spark))
    capacity = min(bucket_bytes, max(target_bytes, 64 * ENTRY_BYTES))
    # Splitting can't shrink one long text, so cap entry sizes: it takes several to overflow a bucket.
    load = F.sum(least(entry_size, lit(capacity / 8))).alias("load")

    depth = (total_bytes // capacity).bit_length()
    directory_df = spark.range(2**depth).select(
        col("id").alias("slot"), lit(depth).alias("local_depth")
    )
    for _ in range(MAX_DOUBLINGS):
        loads_df = key_stats_df.groupBy(_slot(depth).alias("slot")).agg(load)
        overfull_df = materialize(loads_df.filter(col("load") > capacity))
        if overfull_df.isEmpty():
            break
        directory_df = directory_df.join(
            broadcast_if_small(overfull_df), "slot", "left"
        ).select(
            explode(array(col("slot") * 2, col("slot") * 2 + 1)).alias("slot"),
            (col("local_depth") + col("load").isNotNull().cast("int")).alias(
                "local_depth"
            ),
        )
        depth += 1
    first_slot = expr(f"slot - slot % shiftleft(1L, {depth} - local_depth)")
    return depth, materialize(directory_df.withColumn("bucket", first_slot))


def _resolve_hash_collisions(
    keyed_df: DataFrame, collisions_df: DataFrame
) -> DataFrame:
    """Match each row with a colliding key to the index entry with byte-identical text."""
    counts_df = collisions_df.groupBy("key").agg(F.sum("group_size").alias("count"))
    entries_df = collisions_df.select(
        "key", col("text").alias("linked"), "keep_id", "group_size"
    )
    candidates_df = skew_aware_join(
        keyed_df, entries_df, "key", "doc_id", counts=counts_df
    )
    return candidates_df.filter(col("text") == col("linked")).select("*", _digest())
