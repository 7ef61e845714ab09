"""Test the skew-safe operators against brute-force results on data dominated by one hot key."""

import math
import random
from collections import Counter, defaultdict
from decimal import Decimal
from fractions import Fraction
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    isnotnull,
    lit,
    shiftrightunsigned,
    spark_partition_id,
    when,
    xxhash64,
)

from tests.support import as_if_huge, assert_same_rows, get_final_plan, stored
from tillbook.operators import (
    clipping,
    clustering,
    cooccurrence,
    ledger,
    quantiles,
    skew,
)
from tillbook.operators.joins import lookup_join
from tillbook.operators.ordered import with_nearest_value, with_running_totals
from tillbook.operators.sampling import stratified_sample
from tillbook.sources.scratch import is_small, materialize_for_sizing

KEYS = ["hot"] * 12 + [None] * 4 + ["a", "b", "c", "d"]


def cents(value):
    return Decimal(value).scaleb(-2)


@pytest.fixture(scope="module")
def events(spark):
    """Build skewed events where about half share one timestamp, with long runs of null values."""
    rng = random.Random(3)
    rows = []
    for event_id in range(2000):
        ts = rng.choice([500, rng.choice([None, *range(1000)])])
        value = (
            None
            if ts is None or ts < 200 or 600 < ts < 800
            else rng.choice([None, -5, 1, 9])
        )
        rows.append({"id": event_id, "key": rng.choice(KEYS), "at": ts, "value": value})
    return stored(spark, rows)


def largest_task_share(df):
    sizes = Counter(
        row.task for row in df.withColumn("task", spark_partition_id()).collect()
    )
    return max(sizes.values()) / sizes.total()


@pytest.fixture
def huge(spark):
    with as_if_huge(spark, slice_rows=40, keep_partitions=True):
        yield


def test_small_tables_have_no_skewed_groups(events):
    assert skew.find_skewed_groups(events, ["key"]) is None


def test_slices_are_ordered_and_bounded_in_size(events, huge):
    skewed_groups = skew.find_skewed_groups(events, ["key"], ["at", "id"])
    rows = (
        skewed_groups.with_slices(events)
        .filter("key = 'hot'")
        .orderBy("at", "id")
        .collect()
    )
    slice_ids = [row[skew.SLICE_COLUMN] for row in rows]
    assert slice_ids == sorted(slice_ids) and slice_ids[0] > 0
    assert max(Counter(slice_ids).values()) < 4 * skewed_groups.slice_rows


def test_slice_assignment_is_deterministic(events, huge):
    first, second = (skew.find_skewed_groups(events, ["key"], ["id"]) for _ in range(2))
    assert_same_rows(first.with_slices(events), second.with_slices(events))


def test_split_point_count_is_bounded(events, huge, monkeypatch):
    monkeypatch.setattr(skew, "MAX_SLICES", 10)
    assert skew.find_skewed_groups(events, [], ["id"]).cuts_per_group.total() < 15


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_totals_match_window_function(events, huge, keys):
    result_df = with_running_totals(events, keys, ["at"], {"total": col("value")})
    expected_df = events.withColumn(
        "total", F.sum("value").over(Window.partitionBy(*keys).orderBy("at"))
    )
    assert_same_rows(result_df, expected_df)
    assert result_df.dtypes == expected_df.dtypes
    assert largest_task_share(result_df) < 0.25


@pytest.mark.parametrize("following", [False, True])
def test_nearest_value_matches_sequential_scan(events, huge, following):
    rows = events.orderBy("at", "id").collect()
    expected, last_id_by_key = [], {}
    for row in reversed(rows) if following else rows:
        expected.append((*row, last_id_by_key.get(row.key)))
        if row.value is not None:
            last_id_by_key[row.key] = row.id
    candidate_id = when(isnotnull("value"), col("id"))
    result_df = with_nearest_value(
        events, ["key"], ["at", "id"], candidate_id, "nearest", following=following
    )
    assert_same_rows(result_df, expected)
    assert largest_task_share(result_df) < 0.25


@pytest.fixture(scope="module")
def names(spark):
    keys = ["hot", None, "a", "z"]
    return stored(spark, [{"key": key, "name": str(key).upper()} for key in keys])


def test_lookup_join_broadcasts_small_table(events, names):
    assert "BroadcastHashJoin" in get_final_plan(lookup_join(events, names, ["key"]))


@pytest.mark.parametrize("how", ["left", "inner"])
def test_large_lookup_join_spreads_hot_keys_across_partitions(events, names, huge, how):
    name_by_key = dict(names.collect())
    expected = [
        (*row, name_by_key.get(row.key))
        for row in events.collect()
        if how == "left" or row.key in name_by_key
    ]
    result_df = lookup_join(events, names, ["key"], how)
    assert_same_rows(result_df, expected)
    assert "SortMergeJoin" in get_final_plan(result_df)
    assert largest_task_share(result_df) < 0.25


def test_is_small_requires_known_size(spark, names):
    unsized_df = spark.createDataFrame(
        spark.sparkContext.parallelize([(1,)], 1), "id int"
    )
    assert (
        is_small(names)
        and not is_small(unsized_df)
        and is_small(materialize_for_sizing(unsized_df))
    )


def test_exact_quantiles_match_sorted_list(spark):
    rng = random.Random(5)
    rows = [{"key": "none", "amount": None}, {"key": "one", "amount": cents(-1)}]
    rows += [{"key": "four", "amount": cents(100 * value)} for value in (1, 2, 3, 4)]
    for _ in range(3000):
        value = rng.choice(
            [1_000_000, 999_999, rng.randint(-(10**7), 10**7), 10**12 - 1]
        )
        rows.append(
            {"key": rng.choice(KEYS), "amount": rng.choice([None, *[cents(value)] * 9])}
        )

    groups = defaultdict(list)
    for row in rows:
        groups[row["key"]].append(row["amount"])
    expected = []
    for key, amounts in groups.items():
        sorted_amounts = sorted(amount for amount in amounts if amount is not None)
        n = len(sorted_amounts)
        ranks = [math.ceil(n / 4), (n + 1) // 2, n // 2 + 1, math.ceil(3 * n / 4)]
        quantile_values = [sorted_amounts[rank - 1] if n else None for rank in ranks]
        expected.append((key, n, len(amounts) - n, *quantile_values))

    positions = {
        "first": quantiles.LOWER_QUARTILE,
        "second": quantiles.LOWER_MEDIAN,
        "third": quantiles.UPPER_MEDIAN,
        "fourth": quantiles.UPPER_QUARTILE,
    }
    assert_same_rows(
        quantiles.compute_exact_quantiles(stored(spark, rows), ["key"], positions),
        expected,
    )


@pytest.mark.parametrize(
    "drift, opening",
    [(-20, 500), (300, 0), (-100, 60_000), (0, -900)],
    ids=["at the floor", "growing", "draining", "opens below the floor"],
)
def test_balances_with_floor_match_sequential_replay(
    spark, monkeypatch, drift, opening
):
    rng = random.Random(drift)
    rows = [
        {
            "customer_id": rng.choice(
                ["hot"] * 8 + ["warm", "warm", "stranger", f"c{step % 30}"]
            ),
            "step": step,
            "change": rng.choice([0, drift + rng.randint(-999, 999)]),
        }
        for step in range(2000)
    ]
    balances = dict.fromkeys(
        {row["customer_id"] for row in rows} - {"stranger"}, opening
    )
    accounts = [
        {"customer_id": customer_id, "opening": opening, "floor": -100}
        for customer_id in balances
    ]
    expected = []
    for customer_id, step, change in (row.values() for row in rows):
        if customer_id in balances:
            is_rejected = balances[customer_id] + change < -100
            balances[customer_id] += 0 if is_rejected else change
            expected.append(
                (customer_id, step, change, is_rejected, balances[customer_id])
            )

    monkeypatch.setattr(ledger, "BLOCK_ROWS", 7)
    with as_if_huge(spark, slice_rows=60, keep_partitions=True):
        result_df = ledger.compute_balances_with_floor(
            stored(spark, rows), stored(spark, accounts), ["step"]
        )
        assert_same_rows(result_df, expected)
        assert largest_task_share(result_df) < 0.35


@pytest.mark.parametrize("size", [800, 4800], ids=["3 legs", "20 legs"])
def test_replay_is_linear_for_hot_account_and_skips_accounts_above_floor(spark, size):
    rng = random.Random(size)
    changes_by_customer = {
        "hot": [rng.randint(-120, 100) for _ in range(size)],
        "rich": [-3, 5] * 1000,
    }
    changes_by_customer |= {f"c{i}": [4, -4, -1] for i in range(100)}
    rows, expected = [], []
    for customer_id, changes in changes_by_customer.items():
        balance = 10
        for step, change in enumerate(changes):
            is_rejected = balance + change < 0
            balance += 0 if is_rejected else change
            rows.append({"customer_id": customer_id, "step": step, "change": change})
            expected.append((customer_id, step, change, is_rejected, balance))
    accounts_df = stored(
        spark,
        [
            {"customer_id": key, "opening": 10, "floor": 0}
            for key in changes_by_customer
        ],
    )

    replayed_count = spark.sparkContext.accumulator(0)
    with as_if_huge(spark, slice_rows=60):
        result_df = ledger.compute_balances_with_floor(
            stored(spark, rows), accounts_df, ["step"], replayed_count
        )
        assert_same_rows(result_df, expected)
    assert size <= replayed_count.value <= 2 * size


def brute_force_sigma_clip(amounts):
    inliers, iterations = [Fraction(amount) for amount in amounts], 0
    while True:
        mean = sum(inliers) / len(inliers)
        variance = sum((amount - mean) ** 2 for amount in inliers) / len(inliers)
        next_inliers = [
            amount for amount in inliers if (amount - mean) ** 2 <= 16 * variance
        ]
        if len(next_inliers) == len(inliers):
            outlier_count = len(amounts) - len(inliers)
            max_inlier = cents(int(max(inliers) * 100))
            return (
                iterations,
                len(inliers),
                outlier_count,
                float(mean),
                math.sqrt(variance),
                max_inlier,
            )
        inliers, iterations = next_inliers, iterations + 1


@pytest.mark.parametrize(
    "coarse", [False, True], ids=["real bands", "limits inside bands"]
)
def test_sigma_clipping_matches_brute_force(spark, monkeypatch, coarse):
    if coarse:
        monkeypatch.setattr(
            clipping, "amount_band", lambda amount: floor(amount / 300.0)
        )
        monkeypatch.setattr(clipping, "MARGIN", 0)
    rng = random.Random(11)
    groups = {
        "long tail": [int(rng.lognormvariate(11, 1.1)) for _ in range(900)]
        + [10**12 - 1],
        None: [
            int(rng.choice([-1, 1]) * rng.lognormvariate(8, 1.2)) for _ in range(600)
        ],
        "dense": [int(rng.lognormvariate(5, 0.9)) for _ in range(9000)],
        "exactly four deviations": [0] * 16 + [1700],
        "just beyond": [0] * 17 + [-1700],
        "all equal": [999] * 5,
        "alone": [-3],
    }
    groups = {key: [cents(value) for value in values] for key, values in groups.items()}
    rows = [
        {"key": key, "amount": amount}
        for key, values in groups.items()
        for amount in values
    ]
    rows += [{"key": "no amounts", "amount": None}, {"key": "alone", "amount": None}]
    expected = [
        (key, *brute_force_sigma_clip(amounts)) for key, amounts in groups.items()
    ]
    assert expected[0][1] > 3
    assert_same_rows(
        clipping.compute_sigma_clipped_stats(stored(spark, rows), "key", 4), expected
    )


@pytest.mark.parametrize("one_in", [1, 7, 100])
def test_stratified_sample_selects_lowest_hashes_per_stratum(events, one_in):
    row_hash = shiftrightunsigned(xxhash64(lit(5), "id"), 1)
    strata = defaultdict(list)
    for row in events.orderBy(row_hash).collect():
        strata[row.key].append(row)
    expected = []
    for stratum in strata.values():
        sample_size = math.ceil(len(stratum) / one_in)
        expected += [
            (*row, len(stratum) / sample_size) for row in stratum[:sample_size]
        ]
    shuffled_df = events.repartition(3, "at")
    assert_same_rows(
        stratified_sample(shuffled_df, ["key"], "id", one_in, seed=5), expected
    )


def test_cooccurrences_match_brute_force_pair_counts(spark, monkeypatch):
    rng = random.Random(13)
    rows = [
        {
            "basket": rng.choice([0, None, rng.randrange(99)]),
            "item": rng.choice(["", *"aabcdé"]),
        }
        for _ in range(900)
    ]
    rows.append({"basket": 100, "item": "always alone"})
    baskets = defaultdict(set)
    for row in rows:
        baskets[row["basket"]].add(row["item"])
    item_counts = Counter(item for items in baskets.values() for item in items)
    pair_counts = Counter(
        pair for items in baskets.values() for pair in permutations(items, 2)
    )
    expected = [
        (a, b, n, item_counts[a], item_counts[b], len(baskets))
        for (a, b), n in pair_counts.items()
    ]

    monkeypatch.setattr(cooccurrence, "BLOCK_BASKETS", 7)
    assert_same_rows(
        cooccurrence.count_cooccurrences(stored(spark, rows), ["basket"], "item"),
        expected,
    )


def run_clustering(spark, points, k):
    points_df = stored(spark, [{"point": list(point)} for point in points])
    assignments_df, centroids = clustering.assign_clusters(
        points_df, "point", k, "cluster"
    )
    assigned_points, labels = map(np.array, zip(*assignments_df.collect()))
    for label, centroid in enumerate(centroids):
        assert assigned_points[labels == label].mean(axis=0) == pytest.approx(centroid)
    return assigned_points, labels, centroids


def test_clustering_converges_on_all_rows_not_just_cells(spark, monkeypatch):
    monkeypatch.setattr(clustering, "CELLS", 30)
    rng = np.random.default_rng(1)
    blobs = rng.choice([[0, 0], [0, 1], [1, 0]], 900) + rng.normal(0, 0.25, (900, 2))
    points, labels, centroids = run_clustering(spark, blobs, 3)
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(900), labels]
    assert (
        assigned_distances <= distances.min(axis=1) + 2 * clustering.TOLERANCE
    ).all()
    assert sorted(centroids.round().tolist()) == [[0, 0], [0, 1], [1, 0]]


@pytest.mark.parametrize("k", [3, 6])
def test_no_empty_clusters_when_distinct_points_share_a_cell(spark, monkeypatch, k):
    monkeypatch.setattr(clustering, "CELLS", 30)
    points = [(0.1, 0.7)] * 3000 + [(0.1, 0.7 + 1e-12), (0.5, 0.5), (0.9, 0.0)]
    _, labels, _ = run_clustering(spark, points, k)
    assert set(labels) == set(range(min(k, 4)))
