"""Approximate k-nearest-neighbour search by cosine similarity.

Vectors are hash-partitioned into shards of bounded size, and queries into blocks. Each task indexes
one shard and searches it for one query block. Spark then merges the per-shard top-k results.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from tillbook.llm.projected_search import ProjectedIndex, chi_square_quantile

PROJECTIONS = 12
CONFIDENCE = 0.99
# Approximate total number of vector elements per shard or query block.
ELEMENTS_PER_SHARD = 2_000_000
# Parallelize small tables too. A fixed minimum keeps results independent of cluster size.
MIN_SHARDS = 8
# Number of queries per batched tree traversal.
QUERY_BATCH_SIZE = 512

_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    confidence: float = CONFIDENCE,
    projections: int = PROJECTIONS,
    shard_numbers: int = ELEMENTS_PER_SHARD,
) -> DataFrame:
    """Find the k nearest vectors for each query. Both inputs need `vec_id` and `embedding`.

    Returns `query_id`, a 1-based `rank`, `vec_id` and `score`, the double-precision cosine
    similarity of the original vectors. A true neighbour is found with probability at least
    `confidence`. Ties go to the smaller id. A query with fewer than k candidates returns them all.

    Rows are dropped if the id is null, or the vector is null, empty, all zeros, or contains a null
    or non-finite value. A query's candidates are the vectors with the same dimension and a
    different id. Duplicate rows count once, and queries with the same id share one ranking. Empty
    inputs produce no rows.
    """
    vectors = _filter_valid_vectors(vectors)
    queries = _filter_valid_vectors(queries)
    num_shards = max(_count_required_partitions(vectors, shard_numbers), MIN_SHARDS)
    num_blocks = max(_count_required_partitions(queries, shard_numbers), 1)
    chi2_quantile = chi_square_quantile(confidence, projections)

    def search_shard(vector_table: pa.Table, query_table: pa.Table) -> pa.Table:
        results = [_RESULT_SCHEMA.empty_table()]
        if len(vector_table) and len(query_table):
            index = ProjectedIndex(*_deduplicate_vectors(vector_table), projections)
            ids, query_vectors = _deduplicate_vectors(query_table)
            for start in range(0, len(ids), QUERY_BATCH_SIZE):
                batch = slice(start, start + QUERY_BATCH_SIZE)
                hits = index.search(ids[batch], query_vectors[batch], k, chi2_quantile)
                results.append(
                    pa.table(
                        [ids[batch][hits.queries], *hits[1:]], schema=_RESULT_SCHEMA
                    )
                )
        return pa.concat_tables(results)

    def group_by_shard_and_block(df: DataFrame, shard: Column, block: Column):
        keyed_df = df.select("*", shard.alias("shard"), block.alias("block"))
        return keyed_df.groupBy("length", "shard", "block")

    hits_df = (
        group_by_shard_and_block(
            vectors, _hash_partition_id(num_shards), _explode_partition_ids(num_blocks)
        )
        .cogroup(
            group_by_shard_and_block(
                queries,
                _explode_partition_ids(num_shards),
                _hash_partition_id(num_blocks),
            )
        )
        .applyInArrow(search_shard, "query_id long, vec_id long, score double")
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    df = df.select(
        col("vec_id").cast("long").alias("id"), col("embedding").alias("vector")
    )
    is_finite = forall("vector", lambda x: F.abs(x) < float("inf"))
    is_valid = col("id").isNotNull() & is_finite & exists("vector", lambda x: x != 0)
    return df.filter(is_valid).withColumn("length", size("vector"))


def _count_required_partitions(df: DataFrame, elements_per_partition: int) -> int:
    return math.ceil((df.agg(F.sum("length")).first()[0] or 0) / elements_per_partition)


def _hash_partition_id(num_partitions: int) -> Column:
    return pmod(xxhash64("id", "vector"), lit(num_partitions)).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(num_partitions - 1)))


def _deduplicate_vectors(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and vectors of the distinct rows, in an order independent of the shuffle."""
    ids = table["id"].to_numpy()
    flat_values = table["vector"].combine_chunks().flatten().to_numpy()
    vectors = flat_values.astype(np.float64).reshape(len(ids), -1)
    dedup_keys = np.column_stack([ids, vectors.view(np.int64)])
    _, unique_indices = np.unique(
        dedup_keys.view(f"V{dedup_keys[0].nbytes}"), return_index=True
    )
    return ids[unique_indices], vectors[unique_indices]
