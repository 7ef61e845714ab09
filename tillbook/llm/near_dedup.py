"""Near-duplicate detection: MinHash LSH finds candidate pairs and exact shingle sets verify them.

1. Identical texts are collapsed into one node, which is hashed to one bucket per signature band.
2. Each bucket forms a star graph: members are compared only with its hub, so there are fewer
   candidate pairs than bucket memberships, regardless of the size of a duplicate cluster.
3. Two members can match each other without matching the hub. If a bucket still spans several
   components, each member outside the largest one becomes the hub of another star. These stars are
   processed within tasks, in tiles of bounded size, and only edges that merge two components are
   emitted. An exact similarity bound excludes texts that merely share a passage from this step.

Near-duplicates that share a bucket always end up in the same component.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    lit,
    lower,
    max_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from tillbook.llm.components import connected_components
from tillbook.llm.corpus import select_id_and_text, apply_dedup_decisions
from tillbook.llm.joins import skew_aware_join, broadcast_if_small
from tillbook.llm.link_rule import LinkRule
from tillbook.llm.minhash import band_buckets
from tillbook.llm.tasks import map_texts, sanitize_text
from tillbook.sources.scratch import materialize, materialize_result

SHINGLE_WORDS = 5
MIN_JACCARD_PERCENT = 80
# Approximate total text size on each side (hubs and members) of a comparison tile.
TILE_BYTES = 512 * 1024


def find_near_duplicates(
    documents_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_JACCARD_PERCENT,
) -> DataFrame:
    """Assign each row of (`doc_id`, `text`) to a connected component of near-duplicates.

    Two texts are linked if the Jaccard similarity of their shingle sets is at least `min_percent`
    percent (inclusive). The LSH bands are tuned for thresholds of 80 or more. Texts are split on
    ASCII whitespace and ASCII-lowercased, and are never truncated.

    Returns `doc_id`, `n_shingles`, `component_id` (the smallest id in the component), `kept`
    (whether `doc_id` equals `component_id`) and `text_sha256`. Null texts and texts without words
    are never linked. `component_id` is null only if the component has no non-null id. Duplicate
    rows get the same result. Empty input returns no rows.
    """
    texts_df = select_id_and_text(documents_df).withColumn(
        "digest", unhex(sha2("text", 256))
    )
    clusters_df = materialize_result(
        partial(_cluster_texts, texts_df, LinkRule(shingle_words, min_percent))
    )
    joined_df = skew_aware_join(
        texts_df.drop("text"), clusters_df, "digest", "doc_id", counts=clusters_df
    )
    component_id = when(col("size") > 0, col("component_id")).otherwise(col("doc_id"))
    return joined_df.select(
        "doc_id",
        col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        col("doc_id").eqNullSafe(component_id).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_near_duplicates(
    documents_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_JACCARD_PERCENT,
) -> DataFrame:
    """Keep one row per component, as chosen by `find_near_duplicates`, preserving all columns."""
    return apply_dedup_decisions(
        documents_df, find_near_duplicates(documents_df, shingle_words, min_percent)
    )


def _cluster_texts(texts: DataFrame, rule: LinkRule) -> DataFrame:
    """Return the `digest`, row `count`, shingle set `size` and `component_id` per distinct text."""
    nodes_df = materialize(_compute_distinct_signatures(texts, rule))
    buckets_df, memberships_df = _find_candidate_buckets(nodes_df)
    candidate_nodes_df = materialize(
        nodes_df.join(memberships_df.select("node").distinct(), "node")
    )
    node_texts_df = materialize(_get_node_texts(texts, candidate_nodes_df))

    edges_df = (
        memberships_df.filter("hub != node")
        .select("hub", "node")
        .repartition("node")
        .distinct()
    )
    hub_counts_df = buckets_df.groupBy("hub").agg(F.max("count").alias("count"))
    signature_pairs_df = _join_edge_endpoints(
        edges_df, hub_counts_df, candidate_nodes_df, "signature"
    )
    candidate_edges_df = materialize(
        signature_pairs_df.mapInArrow(rule.plausible_edges, "hub long, node long")
    )
    text_pairs_df = _join_edge_endpoints(
        candidate_edges_df, hub_counts_df, node_texts_df, "text"
    )
    roots_df = connected_components(text_pairs_df, rule.confirmed_edges)

    neighbours_df = materialize(
        _build_neighbourhoods(memberships_df.filter("count > 2"), roots_df)
    )
    if not neighbours_df.isEmpty():
        members_df = _with_roots(
            _prune_candidates(neighbours_df, node_texts_df, rule), roots_df
        ).join(neighbours_df, "node")
        roots_df = connected_components(
            _build_comparison_tiles(materialize(members_df)),
            rule.further_links,
            roots_df,
        )

    node_roots_df = _with_roots(nodes_df.drop("signature"), roots_df)
    components_df = materialize(
        node_roots_df.groupBy("root")
        .agg(F.min("first_id").alias("smallest_id"), count("*").alias("count"))
        .filter("count > 1")
    )
    labelled_df = skew_aware_join(
        node_roots_df,
        components_df.drop("count"),
        "root",
        "node",
        "left",
        counts=components_df,
    )
    component_id = coalesce("smallest_id", "first_id").alias("component_id")
    return labelled_df.select("digest", "count", "size", component_id)


def _compute_distinct_signatures(texts: DataFrame, rule: LinkRule) -> DataFrame:
    signature_col = map_texts(
        col("text"), lambda: rule.sign, "size long, signature binary"
    )
    return (
        texts.select("doc_id", "digest", signature_col.alias("signed"))
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("first_id"),
            count("*").alias("count"),
            first("signed.size").alias("size"),
            first("signed.signature").alias("signature"),
        )
        .withColumn("node", monotonically_increasing_id())
    )


def _find_candidate_buckets(nodes_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the multi-node LSH buckets with their `hub` and `count`, and their node memberships."""
    bucket_col = explode(band_buckets(col("signature")))
    memberships_df = nodes_df.filter("size > 0").select(
        "node", bucket_col.alias("bucket")
    )
    bucket_stats_df = memberships_df.groupBy("bucket").agg(
        F.min("node").alias("hub"), count("*").alias("count")
    )
    buckets_df = materialize(bucket_stats_df.filter("count > 1"))
    return buckets_df, materialize(
        skew_aware_join(memberships_df, buckets_df, "bucket", "node", counts=buckets_df)
    )


def _get_node_texts(texts: DataFrame, nodes_df: DataFrame) -> DataFrame:
    """Return each node's `size` and `text`. The id in the join key avoids skew on hot digests."""
    lookup_df = materialize(
        nodes_df.select("node", "size", "first_id", col("digest").alias("wanted"))
    )
    join_condition = col("doc_id").eqNullSafe(col("first_id")) & (
        col("digest") == col("wanted")
    )
    matched_df = texts.join(broadcast_if_small(lookup_df), join_condition)
    return matched_df.select(
        "node", "size", sanitize_text(col("text")).alias("text")
    ).distinct()


def _join_edge_endpoints(
    edges_df: DataFrame, hub_counts_df: DataFrame, nodes_df: DataFrame, column: str
) -> DataFrame:
    """Join `column` onto both endpoints of each edge, naming the hub's value `hub_<column>`.

    Only the hub join can be skewed: a node has at most one edge per band, but a hub has no limit.
    """
    node_values_df = nodes_df.select("node", column)
    hub_values_df = node_values_df.toDF("hub", f"hub_{column}")
    return skew_aware_join(
        edges_df.join(node_values_df, "node"),
        hub_values_df,
        "hub",
        "node",
        counts=hub_counts_df,
    )


def _with_roots(df: DataFrame, roots_df: DataFrame) -> DataFrame:
    return df.join(roots_df, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )


def _build_neighbourhoods(memberships_df: DataFrame, roots_df: DataFrame) -> DataFrame:
    """Return the nodes of multi-component buckets, keyed by the largest component's `main_root`.

    Buckets with the same `main_root` are merged across bands into one deduplicated neighbourhood.
    """
    mixed_buckets_df = materialize(
        _with_roots(memberships_df, roots_df)
        .groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(
            max_by("root", struct("count", "root")).alias("main_root"),
            F.sum("count").alias("count"),
            count("*").alias("groups"),
        )
        .filter("groups > 1")
    )
    joined_df = skew_aware_join(
        memberships_df.select("bucket", "node"),
        mixed_buckets_df,
        "bucket",
        "node",
        counts=mixed_buckets_df,
    )
    return joined_df.select("main_root", "node").distinct()


def _prune_candidates(
    neighbours_df: DataFrame, node_texts_df: DataFrame, rule: LinkRule
) -> DataFrame:
    """Return the neighbours' texts that share enough shingles with the rest to possibly match."""
    texts_df = node_texts_df.join(
        broadcast_if_small(neighbours_df), "node", "left_semi"
    )
    shingles = explode(map_texts(col("text"), lambda: rule.shingles, "array<long>"))
    unshared_counts_df = (
        texts_df.select("node", shingles.alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("node").alias("node"), count("*").alias("holders"))
        .filter("holders = 1")
        .groupBy("node")
        .agg(count("*").alias("unshared"))
    )
    shared_count = col("size") - zeroifnull("unshared")
    can_meet_threshold = 100 * shared_count >= rule.min_percent * col("size")
    return (
        texts_df.join(unshared_counts_df, "node", "left")
        .filter(can_meet_threshold)
        .select("node", "text")
    )


def _build_comparison_tiles(members_df: DataFrame) -> DataFrame:
    """Partition each neighbourhood's comparisons into tiles of `hubs` and `members`.

    Every node outside the main component is a hub and is paired with its whole neighbourhood.
    """
    is_hub = col("root") != col("main_root")
    tile_fraction = octet_length("text") / TILE_BYTES
    grid_sizes_df = materialize(
        members_df.groupBy("main_root")
        .agg(
            ceil(F.sum(when(is_hub, tile_fraction))).alias("rows"),
            ceil(F.sum(tile_fraction)).alias("columns"),
            count("*").alias("count"),
        )
        .filter("rows > 0 AND count > 1")
    )
    joined_df = skew_aware_join(
        members_df, grid_sizes_df, "main_root", "node", counts=grid_sizes_df
    )

    def hash_partition(dimension: str) -> Column:
        return pmod(xxhash64("node"), dimension).alias(dimension)

    def replicate_across(dimension: str) -> Column:
        return explode(sequence(lit(0), col(dimension) - 1)).alias(dimension)

    node_struct = struct("node", "root", "text")
    tile_hubs_df = joined_df.filter(is_hub).select(
        "main_root",
        hash_partition("rows"),
        replicate_across("columns"),
        node_struct.alias("hub"),
    )
    tile_members_df = joined_df.select(
        "main_root",
        replicate_across("rows"),
        hash_partition("columns"),
        node_struct.alias("member"),
    )
    return (
        tile_hubs_df.unionByName(tile_members_df, allowMissingColumns=True)
        .groupBy("main_root", "rows", "columns")
        .agg(collect_list("hub").alias("hubs"), collect_list("member").alias("members"))
    )
