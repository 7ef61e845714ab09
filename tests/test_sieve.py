"""Tests that deduplication by row and by key is exact and shuffles few of the unique rows."""

import random
from unittest.mock import patch

import pytest

from tests.support import as_if_huge, assert_same_rows, stored
from tillbook.operators import sieve
from tillbook.operators.dedup import deduplicate_with_counts
from tillbook.operators.keys import first_per_new_key


def get_shuffle_bytes(spark):
    """Return the total shuffle bytes written by the session so far."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()


def test_unique_rows_are_not_shuffled(spark):
    # The notes are synthetic random text so that they don't compress.
    rows = [
        {"key": f"K{n}", "note": random.Random(n).randbytes(500).hex()}
        for n in range(2000)
    ]
    input_df = stored(spark, rows + rows[:5])
    existing_df = stored(spark, [{"key": "K9"}])
    bytes_before = get_shuffle_bytes(spark)
    with as_if_huge(spark):
        assert len(deduplicate_with_counts(input_df).collect()) == 2000
        assert (
            len(first_per_new_key(input_df, existing_df, "key", ["note"]).collect())
            == 1999
        )
    assert (
        get_shuffle_bytes(spark) - bytes_before
        < sum(len(row["note"]) for row in rows) / 10
    )


@pytest.mark.parametrize(
    "words", [1, sieve.SIEVE_WORDS], ids=["crowded sieve", "sparse sieve"]
)
def test_hash_and_bit_collisions_do_not_merge_distinct_rows(spark, words):
    unique_rows = [(f"K{n}", "a") for n in range(300)]
    edge_case_rows = [
        ("x", None),
        ("x", ""),
        (None, "x"),
        (None, "y"),
        ("R", "b"),
        ("R", "a"),
    ]
    input_df = stored(
        spark,
        [{"key": key, "note": note} for key, note in unique_rows + edge_case_rows],
    )
    existing_df = stored(
        spark, [{"key": key} for key, _ in unique_rows[:30] + unique_rows[:1]]
    )
    expected_counts = [
        ("x", None, 2),
        *((*row, 1) for row in unique_rows + edge_case_rows[2:]),
    ]
    expected_new_rows = [*unique_rows[30:], ("x", None), (None, "x"), ("R", "a")]
    with as_if_huge(spark), patch.object(sieve, "SIEVE_WORDS", words):
        assert_same_rows(deduplicate_with_counts(input_df), expected_counts)
        assert_same_rows(
            first_per_new_key(input_df, existing_df, "key", ["note"]), expected_new_rows
        )
