import math
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.samples import table, with_clashing_columns
from tests.support import assert_same_rows
from tillbook.llm import queries
from tillbook.llm.neighbours import nearest_neighbours
from tillbook.llm.projected_search import ProjectedIndex, chi_square_quantile

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def cosine_similarity_matrix(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T


def recall(retrieved_pairs, scores, query_ids, k):
    top_k = {
        query_id: np.argsort(-scores[query_id])[1 : k + 1] for query_id in query_ids
    }
    expected_pairs = {
        (query_id, vec_id) for query_id in query_ids for vec_id in top_k[query_id]
    }
    return len(expected_pairs & set(retrieved_pairs)) / len(expected_pairs)


def test_query_has_high_recall_and_exact_scores(spark, corpus):
    embeddings = pq.read_table(f"{corpus}/embeddings.parquet").sort_by("vec_id")
    scores = cosine_similarity_matrix(np.array(embeddings["embedding"].to_pylist()))
    rows = sorted(queries.nearest_embeddings(spark, corpus).collect())
    query_ids = range(0, len(scores), 50)
    assert [row[:2] for row in rows] == list(product(query_ids, range(1, 6)))
    assert all(
        abs(row.score - scores[row.query_id, row.vec_id]) < 1e-14 for row in rows
    )
    assert (
        recall([(row.query_id, row.vec_id) for row in rows], scores, query_ids, 5)
        >= 0.95
    )


def test_search_across_shards_and_blocks_is_independent_of_partitioning(spark):
    vectors = np.random.default_rng(0).normal(size=(4000, 24))
    vectors_df = table(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    baseline_rows, repartitioned_rows = (
        nearest_neighbours(
            df, df.filter("vec_id < 900"), 5, shard_numbers=10_000
        ).collect()
        for df in (vectors_df, vectors_df.repartition(5))
    )
    assert_same_rows(baseline_rows, repartitioned_rows)
    retrieved_pairs = [(row.query_id, row.vec_id) for row in baseline_rows]
    assert (
        recall(retrieved_pairs, cosine_similarity_matrix(vectors), range(900), 5)
        >= 0.98
    )


def test_early_termination_skips_most_vectors_in_clustered_data():
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(200, 48)).repeat(25, axis=0) + rng.normal(
        0, 0.15, (5000, 48)
    )
    ids = np.arange(5000)
    index = ProjectedIndex(ids, vectors, projections=12)
    result = index.search(ids[::50], vectors[::50], 5, chi_square_quantile(0.99, 12))
    assert (
        recall(
            zip(ids[::50][result.queries], result.ids),
            cosine_similarity_matrix(vectors),
            ids[::50],
            5,
        )
        >= 0.98
    )
    assert index.verified < 0.15 * 100 * 5000


def test_breaks_ties_by_smallest_id_among_many_duplicates(spark):
    df = table(
        spark, [(vec_id, [0.1, 0.7, -0.3]) for vec_id in range(4000)], VECTOR_SCHEMA
    )
    result_df = nearest_neighbours(df, df.filter("vec_id IN (1, 3000)"), 2).drop(
        "score"
    )
    assert_same_rows(result_df, [(1, 1, 0), (1, 2, 2), (3000, 1, 0), (3000, 2, 1)])


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    rows = [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (1, [3e300, 4e300]), (2, [-1e-320, 0.0])]
    rows += [
        rows[2],
        (3, [1.0, 0.0, 0.0]),
        (None, [1.0, 0.0]),
        *enumerate(invalid_vectors, 10),
    ]
    df = with_clashing_columns(table(spark, rows, VECTOR_SCHEMA))
    result_df = nearest_neighbours(
        df, df.filter("NOT vec_id <=> 1 AND NOT vec_id <=> 2"), 5
    )
    assert_same_rows(result_df, [(0, 1, 1, 0.6), (0, 2, 2, -1.0)])
    empty_df = table(spark, [], VECTOR_SCHEMA)
    assert nearest_neighbours(empty_df, df, 5).collect() == []
    assert nearest_neighbours(df, empty_df, 5).collect() == []


@pytest.mark.parametrize(
    ("degrees", "quantile"), [(1, 3.841), (2, 5.991), (12, 21.026)]
)
def test_chi_square_quantiles_match_published_values(degrees, quantile):
    assert chi_square_quantile(0.95, degrees) == pytest.approx(quantile, abs=1e-3)
