"""Shared helpers for document text, ids and fold assignment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_if,
    crc32,
    lit,
    min_by,
    sha2,
    struct,
    to_json,
)

from tillbook.llm.joins import broadcast_if_small
from tillbook.sources.scratch import materialize, repartition_if_small


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table, repartitioning it across all cores if it is too small to be split."""
    return repartition_if_small(spark.read.parquet(f"{data_dir}/{name}.parquet"))


def text_or_empty(column: str = "text") -> Column:
    return coalesce(col(column).cast("string"), lit(""))


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null text with an empty string."""
    return documents.select(col("doc_id").cast("long"), text_or_empty().alias("text"))


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether a row is in `fold`, by the CRC-32 of `doc_id` as a string. Null ids never are."""
    assigned_fold = crc32(col("doc_id").cast("string").cast("binary")) % num_folds
    return assigned_fold.eqNullSafe(fold)


def apply_dedup_decisions(documents: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the documents that deduplication marked as `kept`, with all their columns.

    Decisions are joined on `doc_id` and `text_sha256`. Rows that share both are deduplicated to one.
    The texts are shuffled only if the set of rows to remove is too large to broadcast.
    """

    def build_join_key(digest: Column) -> Column:
        return concat_ws(":", col("doc_id").cast("long"), digest).alias("identity")

    by_key = decisions.groupBy(build_join_key(col("text_sha256")))
    excluded_keys_df = materialize(
        by_key.agg(count_if("kept").alias("kept")).filter("kept != 1")
    )
    keyed_df = documents.select(
        build_join_key(sha2(text_or_empty(), 256)), struct("*").alias("row")
    )
    retained_df = keyed_df.join(
        broadcast_if_small(excluded_keys_df), "identity", "left_anti"
    )

    duplicate_keys_df = excluded_keys_df.filter("kept > 1")
    if not duplicate_keys_df.isEmpty():
        duplicates_df = keyed_df.join(
            broadcast_if_small(duplicate_keys_df), "identity", "left_semi"
        )
        first_row = min_by("row", to_json("row")).alias("row")
        retained_df = retained_df.unionByName(
            duplicates_df.groupBy("identity").agg(first_row)
        )
    return retained_df.select("row.*")
