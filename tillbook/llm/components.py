"""Distributed connected components for graphs that may not fit on one machine."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    inline,
    lit,
    struct,
)

from tillbook.llm.joins import skew_aware_join
from tillbook.llm.tasks import coalesce_batches
from tillbook.sources.scratch import materialize

# Number of edges a task contracts per batch.
LOCAL_EDGES = 1_000_000

Batches = Iterator[pa.RecordBatch]

_STAR_EDGE_SCHEMA = "node long, root long"


def connected_components(
    df: DataFrame,
    find_edges: Callable[[Batches], Batches] = iter,
    previous_df: DataFrame | None = None,
) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its component. Roots get no row.

    Edges are two long columns: either `df` itself or the output of `find_edges`, which runs on its
    batches in the same Python worker. `previous_df` is an earlier result to extend with them.

    Each task first contracts its local edges into stars. Pointer jumping and hooking to the
    smallest root then repeat across tasks until the graph is a star forest. Every iteration is
    materialized to shared storage.
    """
    edges = df.mapInArrow(
        lambda batches: _contract_local_components(find_edges(batches)),
        _STAR_EDGE_SCHEMA,
    )
    edges = materialize(edges if previous_df is None else edges.union(previous_df))
    while not _is_star_forest(edges):
        edges = materialize(
            _jump_and_hook(edges).mapInArrow(
                _contract_local_components, _STAR_EDGE_SCHEMA
            )
        )
    return edges


def _contract_local_components(batches: Batches) -> Batches:
    for batch in coalesce_batches(batches, LOCAL_EDGES):
        nodes, endpoints = np.unique(
            [column.to_numpy() for column in batch.columns], return_inverse=True
        )
        endpoints = endpoints.reshape(2, -1)
        roots = np.arange(len(nodes))
        while (
            endpoints := roots[endpoints][:, roots[endpoints[0]] != roots[endpoints[1]]]
        ).size:
            np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(grandparents := roots[roots], roots):
                roots = grandparents
        is_non_root = nodes[roots] != nodes
        yield pa.record_batch(
            {"node": nodes[is_non_root], "root": nodes[roots][is_non_root]}
        )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that no node has multiple roots and no root has a root of its own."""
    endpoints = inline(
        array(
            struct(col("node").alias("id"), lit(1).alias("roots")),
            struct(col("root").alias("id"), lit(0).alias("roots")),
        )
    )
    by_node = edges.select(endpoints).groupBy("id")
    degrees_df = by_node.agg(F.sum("roots").alias("roots"), count("*").alias("ends"))
    return degrees_df.filter("roots > 0 AND ends > 1").count() == 0


def _jump_and_hook(edges: DataFrame) -> DataFrame:
    """Run one round of pointer jumping, then hook each node and its roots to the smallest root.

    A node has at most one edge per local contraction, so its collected set of roots stays small.
    """
    min_roots_df = edges.groupBy("node").agg(F.min("root")).toDF("root", "above")
    grandparents_df = skew_aware_join(edges, min_roots_df, "root", "node", "left")
    roots_df = grandparents_df.groupBy("node").agg(
        collect_set(coalesce("above", "root")).alias("roots")
    )
    nodes_to_hook = explode(array_append("roots", col("node")))
    return roots_df.select(
        nodes_to_hook.alias("node"), array_min("roots").alias("root")
    )
