import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import (
    coalesce,
    lit,
    pmod,
    sha2,
    shiftleft,
    spark_partition_id,
    xxhash64,
)

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_query_matches_sql,
    table,
    with_clashing_columns,
)
from tests.support import as_if_huge, assert_same_rows, get_final_plan
from tillbook.llm import queries
from tillbook.llm.__main__ import main
from tillbook.llm.exact_dedup import (
    ENTRY_BYTES,
    KEY_BITS,
    build_index,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tillbook.llm.joins import skew_aware_join

LONG_TEXT = "long " * 200_000
TEXTS = [
    *EDGE_CASE_TEXTS,
    *EDGE_CASE_TEXTS[:6],
    "One",
    "one ",
    "é",
    "e\u0301",
    LONG_TEXT,
    LONG_TEXT,
    LONG_TEXT + ".",
]
ROWS = [
    *enumerate(TEXTS + ["hot"] * 400),
    *[(-1, "repeated")] * 2,
    *[(None, "nameless")] * 2,
    (None, "one"),
    (3, "another text under a used id"),
]


def brute_force_duplicates(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    for text, ids in ids_by_text.items():
        keep_id = max(
            (member_id for member_id in ids if member_id is not None), default=None
        )
        digest = hashlib.sha256(text.encode()).hexdigest()
        yield from (
            (member_id, keep_id, len(ids), member_id == keep_id, digest)
            for member_id in ids
        )


def test_query_matches_reference_sql(spark, corpus):
    assert_query_matches_sql(spark, queries.exact_duplicates, corpus)


def test_cli_writes_query_result(spark, corpus, out):
    main(["exact_duplicates", "--data", corpus, "--output", out])
    output_df = spark.read.parquet(f"{out}/exact_duplicates").select("doc_id")
    assert_same_rows(
        output_df, spark.read.parquet(f"{corpus}/documents.parquet").select("doc_id")
    )


def test_handles_edge_cases_without_python_udfs(spark):
    result_df = find_exact_duplicates(with_clashing_columns(table(spark, ROWS)))
    assert_same_rows(result_df, brute_force_duplicates(ROWS))
    assert not re.search("Python|Arrow|Pandas", get_final_plan(result_df))


@pytest.mark.parametrize("bits", [0, 3])
def test_resolves_hash_collisions_by_comparing_bytes(spark, bits):
    def weak_hash(text):
        return shiftleft(pmod(xxhash64(text), lit(2**bits)), 64 - max(bits, 1))

    with as_if_huge(spark):
        result_df = find_exact_duplicates(table(spark, ROWS), text_hash=weak_hash)
        assert_same_rows(result_df, brute_force_duplicates(ROWS))


def test_hash_directory_doubles_until_no_bucket_overflows(spark):
    capacity = 64
    df = table(spark, [(i, str(i)) for i in range(2000)])
    index = build_index(df, bucket_bytes=capacity * ENTRY_BYTES)
    directory = {row.slot: row for row in index.directory.collect()}
    assert sorted(directory) == list(range(2**index.depth))
    assert len({row.local_depth for row in directory.values()}) > 1

    slot_counts = Counter(row.bucket for row in directory.values())
    assert all(
        slot_counts[r.bucket] == 2 ** (index.depth - r.local_depth)
        for r in directory.values()
    )
    entries = index.entries.collect()
    assert all(
        directory[row.key >> KEY_BITS - index.depth].bucket == row.bucket
        for row in entries
    )
    assert (
        len(entries) == 2000
        and max(Counter(row.bucket for row in entries).values()) <= capacity
    )


def test_removes_duplicates_and_preserves_columns(spark):
    docs = with_clashing_columns(table(spark, ROWS))
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    digest = sha2(coalesce("text", lit("")), 256)
    expected = {
        (keep_id, sha) for _, keep_id, _, _, sha in brute_force_duplicates(ROWS)
    }
    assert_same_rows(deduplicated_df.select("doc_id", digest), expected)


def test_handles_empty_input(spark):
    assert find_exact_duplicates(table(spark, [])).collect() == []


def test_skew_aware_join_spreads_hot_key_across_partitions(spark):
    rng = random.Random(0)
    rows = [
        (row_id, rng.choice([0, 0, rng.randrange(60), None]))
        for row_id in range(12_000)
    ]
    lookup_df = table(
        spark, [(key, f"name {key}") for key in range(50)], "key long, name string"
    )
    with as_if_huge(spark, keep_partitions=True):
        joined_df = skew_aware_join(
            table(spark, rows, "id long, key long"), lookup_df, "key", "id"
        )
        actual = joined_df.select(
            "id", "name", spark_partition_id().alias("task")
        ).collect()
    expected = [(row_id, f"name {key}") for row_id, key in rows if key in range(50)]
    assert_same_rows([row[:2] for row in actual], expected)
    assert max(Counter(row.task for row in actual).values()) < len(actual) / 3
