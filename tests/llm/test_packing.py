import random
import zlib
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    generate_prose,
    table,
    with_clashing_columns,
)
from tests.support import as_if_huge, assert_same_rows
from tillbook.llm import queries
from tillbook.llm.differencing import partition_by_differencing, pack_windows
from tillbook.llm.packing import (
    assemble_sequences,
    assign_sequences,
    tokenize_and_split,
)
from tillbook.llm.token_cache import pack_ids, read_tokenizer


@pytest.fixture(scope="module")
def tokenizer_json():
    return read_tokenizer(queries.WORD_TOKENIZER)


def expected_pieces(tokenizer_json, rows, capacity):
    tokenizer = Tokenizer.from_str(tokenizer_json)
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for start in range(0, len(ids), capacity):
            chunk = ids[start : start + capacity]
            yield doc_id, start, len(chunk), len(ids), pack_ids(chunk)


def validate_and_group_sequences(assigned_chunks, capacity):
    """Group chunks by sequence in offset order, asserting they are contiguous and fit capacity."""
    sequences = defaultdict(list)
    for chunk in sorted(assigned_chunks, key=lambda chunk: chunk.offset):
        preceding = sequences[chunk.sequence_id]
        assert (
            chunk.offset
            == sum(prev.length for prev in preceding)
            <= capacity - chunk.length
        )
        preceding.append(chunk)
    return sequences


def test_query_packs_each_token_once_with_low_padding(spark, corpus, tokenizer_json):
    rows = pq.read_table(
        f"{corpus}/documents.parquet", columns=["doc_id", "text"]
    ).to_pylist()
    chunks = expected_pieces(tokenizer_json, [row.values() for row in rows], 2048)
    assigned_chunks = queries.packed_sequences(spark, corpus).collect()
    expected = [(*span, zlib.crc32(ids), total) for *span, total, ids in chunks]
    assert_same_rows([chunk[:5] for chunk in assigned_chunks], expected)
    total_capacity = 2048 * len(validate_and_group_sequences(assigned_chunks, 2048))
    assert sum(chunk.length for chunk in assigned_chunks) > 0.98 * total_capacity


def test_packs_edge_case_rows_into_padded_sequences(spark, tokenizer_json):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (4, "one"),
        (None, "no id"),
        (99, generate_prose(random.Random(0), 2000)),
    ]
    chunks_df = tokenize_and_split(
        with_clashing_columns(table(spark, rows)), tokenizer_json, 1, capacity=100
    )
    assigned_df = assign_sequences(chunks_df, capacity=100, lot_pieces=16)
    assert_same_rows(
        assigned_df.select(*chunks_df.columns),
        expected_pieces(tokenizer_json, rows, 100),
    )

    expected = []
    for sequence_id, chunks in validate_and_group_sequences(
        assigned_df.collect(), 100
    ).items():
        length = sum(chunk.length for chunk in chunks)
        padding = pack_ids([7] * (0 if length.bit_count() == 1 else 100 - length))
        expected.append(
            (sequence_id, length, b"".join(chunk.ids for chunk in chunks) + padding)
        )
    assert_same_rows(assemble_sequences(assigned_df, pad_id=7, capacity=100), expected)


def test_sequence_assignment_is_independent_of_partitioning(spark):
    rng = random.Random(1)
    chunks_df = table(
        spark, [(n, rng.randint(1, 64)) for n in range(600)], "id long, length long"
    )
    assert_same_rows(
        *(assign_sequences(chunks_df.repartition(n), 64, 100) for n in (1, 5))
    )


def test_group_skewed_by_identical_chunks_is_packed_in_batches(spark):
    with as_if_huge(spark):
        assigned_chunks = assign_sequences(
            table(spark, [(3,)] * 200, "length long"), 12, 5
        ).collect()
    assert (
        len(assigned_chunks) == 200
        and len(validate_and_group_sequences(assigned_chunks, 12)) == 50
    )


def test_empty_input_returns_empty_plan(spark):
    assert queries.build_packing_plan(table(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("count", "loads"), [(2, [14, 16]), (3, [8, 11, 11]), (6, [0, 4, 5, 6, 7, 8])]
)
def test_differencing_matches_hand_computed_loads(count, loads):
    assert (
        sorted(
            load
            for load, _ in partition_by_differencing([8, 7, 6, 5, 4], range(5), count)
        )
        == loads
    )


def test_adds_windows_when_lower_bound_is_infeasible():
    assert sorted(map(len, pack_windows([4] * 5, 10))) == [1, 2, 2]
    with pytest.raises(ValueError, match="between 1 and 10"):
        pack_windows([11], 10)


@settings(deadline=None)
@given(st.lists(st.integers(1, 20), max_size=80))
def test_assigns_each_item_to_one_window_within_capacity(lengths):
    windows = pack_windows(lengths, 20)
    assert sorted(item for window in windows for item in window) == list(
        range(len(lengths))
    )
    assert all(0 < sum(lengths[item] for item in window) <= 20 for window in windows)
