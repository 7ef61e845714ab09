import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import array, lit

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_query_matches_sql,
    table,
    with_clashing_columns,
    words,
)
from tests.support import as_if_huge, assert_same_rows, settings
from tillbook.llm import minhash, near_dedup, queries
from tillbook.llm.components import connected_components
from tillbook.llm.near_dedup import find_near_duplicates
from tillbook.llm.shingles import hash_shingles, shingle_set


def reference_shingles(text, width):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    tokens = re.findall("[^\x20\x09-\x0d]+", lowercased)
    return {
        tuple(tokens[i : i + width]) for i in range(max(len(tokens) - width + 1, 1))
    } - {()}


def brute_force_near_duplicates(rows, width):
    sets = [reference_shingles(text, width) for _, text in rows]
    clusters = [{index} for index in range(len(rows))]
    for i, j in combinations(range(len(rows)), 2):
        if sets[i] and 5 * len(sets[i] & sets[j]) >= 4 * len(sets[i] | sets[j]):
            merged = clusters[i] | clusters[j]
            for index in merged:
                clusters[index] = merged
    for (doc_id, _), shingles, cluster in zip(rows, sets, clusters):
        min_id = min({rows[index][0] for index in cluster} - {None}, default=None)
        yield doc_id, len(shingles), min_id, doc_id == min_id


def assert_equals_brute_force(spark, rows, width):
    result_df = find_near_duplicates(with_clashing_columns(table(spark, rows)), width)
    assert_same_rows(
        result_df.drop("text_sha256"), brute_force_near_duplicates(rows, width)
    )


def make_numbered_words(prefix, start, stop):
    return " ".join(f"{prefix}{i}" for i in range(start, stop))


def apply_random_edits(rng, original, num_edits):
    edited = list(original)
    for index in rng.sample(range(len(edited)), num_edits):
        edited[index] = f"edit{rng.random()}"
    return " ".join(edited)


def test_query_matches_reference_sql(spark, corpus):
    assert_query_matches_sql(spark, queries.near_duplicates, corpus)


def test_handles_edge_cases_threshold_ties_and_transitive_matches(spark):
    long_doc = words(random.Random(0), 60_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "one two",
        "one\ttwo ",
        "two one",
        "É",
        "é",
    ]
    texts += [make_numbered_words("a", 0, 12), make_numbered_words("a", 0, 14)]
    texts += [make_numbered_words("b", 0, 83), make_numbered_words("b", 0, 104)]
    texts += [
        make_numbered_words("c", start, start + 100) for start in range(0, 160, 8)
    ]
    texts += [
        " ".join(long_doc),
        " ".join(long_doc[500:]),
        " ".join(long_doc[:30_000] + long_doc[::-1][:30_000]),
    ]
    ids = random.Random(1).sample(range(-5, 1000), len(texts))
    rows = [
        *zip(ids, texts),
        (ids[4], texts[4]),
        (None, "one two"),
        (None, "alone"),
        (None, ""),
    ]
    assert_equals_brute_force(spark, rows, 5)


def test_handles_large_clusters_with_borderline_matches_and_boilerplate(
    spark, monkeypatch
):
    rng = random.Random(2)
    original = words(rng, 200)
    boilerplate = words(rng, 70)
    texts = [apply_random_edits(rng, original, rng.randint(1, 7)) for _ in range(200)]
    texts += [
        " ".join(boilerplate + words(rng, rng.randint(5, 30))) for _ in range(150)
    ]
    texts += ["the very same text again"] * 150
    monkeypatch.setattr(near_dedup, "TILE_BYTES", 30_000)
    with as_if_huge(spark), settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 100}
    ):
        assert_equals_brute_force(
            spark, list(enumerate(rng.sample(texts, len(texts)))), 4
        )


def test_finds_all_matches_when_texts_share_one_lsh_bucket(spark, monkeypatch):
    rng = random.Random(3)
    starts = [rng.randrange(900) for _ in range(90)]
    rows = list(
        enumerate(make_numbered_words("w", start, start + 100) for start in starts)
    )
    monkeypatch.setattr(near_dedup, "band_buckets", lambda signature: array(lit(0)))
    assert_equals_brute_force(spark, rows, 4)


def test_handles_empty_input(spark):
    assert find_near_duplicates(table(spark, [])).collect() == []


@pytest.mark.parametrize("width", [1, 4, 5])
def test_shingle_counts_match_reference(width):
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        "a b a b a b a b",
        "a a a a a a",
        "a b c d",
        "a",
    ]
    _, offsets = hash_shingles(pa.array(["skipped", *texts])[1:], width)
    expected = [len(reference_shingles(text, width)) for text in texts]
    assert np.diff(offsets).tolist() == expected
    assert [len(shingle_set(text, width)) for text in texts] == expected


@pytest.mark.parametrize("union", [5, 40, 2000])
def test_densified_signatures_estimate_jaccard_and_share_an_lsh_band(union):
    sizes = (union, union * 4 // 5)
    texts = [
        make_numbered_words(f"{pair}-", 0, size)
        for pair in range(300)
        for size in sizes
    ]
    signatures = minhash.compute_signatures(*hash_shingles(pa.array(texts), 1))
    bin_matches = signatures[::2] == signatures[1::2]
    assert bin_matches.mean() == pytest.approx(0.8, abs=0.01)
    assert bin_matches.sum(axis=1).min() >= minhash.min_matching_bins(0.8)
    assert (
        bin_matches.reshape(-1, minhash.BANDS, minhash.BAND_BINS)
        .all(axis=2)
        .any(axis=1)
        .all()
    )


def test_connected_components_of_path_and_star_graphs_across_partitions(spark):
    rng = random.Random(4)
    nodes = rng.sample(range(10_000), 700)
    paths = [nodes[:150], nodes[150:200]]
    star = nodes[200:]
    edges = [edge for path in paths for edge in zip(path, path[1:])]
    edges += [(star[0], leaf) for leaf in star]
    edges_df = table(spark, rng.sample(edges, len(edges)), "one long, other long")
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": False}
    with settings(spark, no_coalesce_conf | {"spark.sql.shuffle.partitions": 3}):
        roots_df = connected_components(edges_df)
    components = map(sorted, [*paths, star])
    assert_same_rows(
        roots_df,
        [(node, component[0]) for component in components for node in component[1:]],
    )
