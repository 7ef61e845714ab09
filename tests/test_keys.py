"""Test that key checks are correct whichever side is large and avoid unnecessary shuffles."""

import random

import pytest

from tests.support import assert_same_rows, get_final_plan, settings, stored
from tillbook.operators.joins import lookup_join, preaggregated_lookup_join
from tillbook.operators.keys import (
    with_is_stored,
    flag_key_conflicts,
    with_membership,
    exclude_existing_keys,
)
from tillbook.session import BROADCAST_BYTES, SLICE_ROWS
from tillbook.sources.scratch import is_small

EXISTING_KEYS = {f"K{i}" for i in range(20_000)}


def generate_rows(num_rows):
    rng = random.Random(num_rows)
    return [
        {
            "turn": seq_no,
            "key": rng.choice(["K1", "K1", "new", None, f"K{rng.randrange(20_100)}"]),
        }
        for seq_no in rng.sample(range(num_rows), num_rows)
    ]


@pytest.fixture(scope="module")
def table(spark):
    return stored(
        spark, [{"key": key, "name": key.lower()} for key in sorted(EXISTING_KEYS)]
    )


@pytest.fixture(scope="module", params=[40, 20_000], ids=["small batch", "large batch"])
def rows(spark, request):
    return stored(spark, generate_rows(request.param))


@pytest.fixture(autouse=True)
def table_is_large(spark, table):
    thresholds = {
        BROADCAST_BYTES.key: 30_000,
        SLICE_ROWS.key: 1000,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with settings(spark, thresholds):
        assert not is_small(table)
        yield


def test_membership_check_avoids_shuffle(rows, table):
    result_df = with_membership(rows, "key", table.select("key"), "known")
    assert_same_rows(
        result_df, [(*row, row.key in EXISTING_KEYS) for row in rows.collect()]
    )
    assert "Exchange hashpartitioning" not in get_final_plan(result_df)


def test_membership_when_unmatched_keys_exceed_broadcast_threshold(spark, rows, table):
    with settings(spark, {BROADCAST_BYTES.key: -1}):
        result_df = with_membership(rows, "key", table.select("key"), "known")
        assert_same_rows(
            result_df, [(*row, row.key in EXISTING_KEYS) for row in rows.collect()]
        )


def test_flags_and_excludes_existing_keys(rows, table):
    keys_df = rows.select("key").distinct()
    keys = {row.key for row in rows.collect()}
    assert_same_rows(
        with_is_stored(keys_df, table, "key"),
        [(key, key in EXISTING_KEYS) for key in keys],
    )
    assert_same_rows(
        exclude_existing_keys(keys_df, table, "key"),
        [(key,) for key in keys - EXISTING_KEYS],
    )


def test_flags_duplicate_keys_only_among_eligible_rows(rows, table):
    expected, seen_keys = [], set()
    for seq_no, key in sorted(rows.filter("turn >= 10").collect()):
        expected.append((seq_no, key, key in EXISTING_KEYS, key in seen_keys))
        seen_keys |= {key} - {None}
    result_df = flag_key_conflicts(rows, table, "key", ["turn"], among="turn >= 10")
    assert_same_rows(result_df.filter("turn >= 10"), expected)


def test_small_batch_lookup_join_avoids_shuffle(spark, table):
    batch = generate_rows(40)
    result_df = lookup_join(stored(spark, batch), table, ["key"])
    name_by_key = {key: key.lower() for key in EXISTING_KEYS}
    assert_same_rows(
        result_df, [(*row.values(), name_by_key.get(row["key"])) for row in batch]
    )
    assert "Exchange hashpartitioning" not in get_final_plan(result_df) and is_small(
        result_df
    )


def test_preaggregates_before_shuffle_join(rows, table):
    result_df = preaggregated_lookup_join(rows, table, "key", ["turn"]).select(
        "name", "turn"
    )
    assert_same_rows(result_df, rows.join(table, "key").groupBy("name").sum("turn"))
