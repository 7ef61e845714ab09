import hashlib
import itertools
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Tokenizer, models

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    generate_prose,
    table,
    with_clashing_columns,
)
from tests.support import assert_same_rows
from tillbook.llm import bpe, queries
from tillbook.llm.token_cache import pack_ids, read_tokenizer

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r'stlA1.,!é字\u00a0\u2003\u0085\u2028\x1c",
    "<|endoftext|>",
    "the",
    "  ",
]


@pytest.fixture(scope="module")
def settings_json():
    return read_tokenizer(queries.BYTE_TOKENIZER)


@pytest.fixture(scope="module")
def library(settings_json):
    return Tokenizer.from_str(settings_json)


@pytest.fixture(scope="module")
def encoder(settings_json):
    return bpe.text_encoder(settings_json)


def encode_with_reference(tokenizer, text):
    return pack_ids(tokenizer.encode(text or "", add_special_tokens=False).ids)


def test_query_matches_reference_tokenizer(spark, corpus, library):
    expected = []
    for row in pq.read_table(f"{corpus}/documents.parquet").to_pylist():
        ids = encode_with_reference(library, row["text"])
        digests = (
            hashlib.sha256(data).hexdigest() for data in (ids, row["text"].encode())
        )
        expected.append((row["doc_id"], len(ids) // 4, *digests))
    assert_same_rows(queries.bpe_round_trip(spark, corpus), expected)


def test_round_trips_edge_case_and_long_texts(spark, settings_json, library):
    texts = [
        *EDGE_CASE_TEXTS,
        "one",
        "ab" * 40_000,
        " " * 9000,
        generate_prose(random.Random(0), 9000),
    ]
    df = with_clashing_columns(table(spark, [(None, text) for text in texts]))
    encoded_df = df.select(bpe.encode(col("text"), settings_json).alias("ids"))
    result_df = encoded_df.withColumn("text", bpe.decode(col("ids"), settings_json))
    assert_same_rows(
        result_df,
        [(encode_with_reference(library, text), text or "") for text in texts],
    )
    assert (
        table(spark, []).select(bpe.round_trip(col("text"), settings_json)).collect()
        == []
    )


def test_decoding_arbitrary_ids_matches_reference(spark, settings_json, library):
    rng = random.Random(1)
    id_lists = [
        [rng.randrange(rng.choice([256, 50_300])) for _ in range(9)] for _ in range(300)
    ]
    df = table(spark, [(None,), *((pack_ids(ids),) for ids in id_lists)], "ids binary")
    expected = [
        (library.decode(ids, skip_special_tokens=False),) for ids in [[], *id_lists]
    ]
    assert_same_rows(df.select(bpe.decode(col("ids"), settings_json)), expected)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)).map(
            "".join
        )
    )
)
def test_encoding_arbitrary_texts_matches_reference(encoder, library, texts):
    encoded = encoder(pa.array(texts, pa.string())).to_pylist()
    assert encoded == [encode_with_reference(library, text) for text in texts]


def test_cache_eviction_does_not_affect_encoding(settings_json, library, monkeypatch):
    monkeypatch.setattr(bpe, "CACHE_BYTES", 2000)
    encoder = bpe.text_encoder(settings_json)
    for text in (generate_prose(random.Random(seed % 3), 20) for seed in range(6)):
        assert encoder(pa.array([text])).to_pylist() == [
            encode_with_reference(library, text)
        ]


@pytest.mark.parametrize("seed", range(10))
def test_trie_matches_reference_for_random_merges(seed):
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 14:
        pair = rng.choice(tokens), rng.choice(tokens)
        if "".join(pair) not in tokens and len("".join(pair)) < 7:
            merges.append(pair)
            tokens.append("".join(pair))
    vocabulary = dict(zip(tokens, rng.sample(range(len(tokens)), len(tokens))))
    words = [
        "".join(word)
        for size in range(10)
        for word in itertools.product("ab", repeat=size)
    ]
    model = models.BPE(vocabulary, merges)
    expected = {word: [token.id for token in model.tokenize(word)] for word in words}
    assert bpe.PrefixTrieBpe(vocabulary, merges).encode(words) == expected


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode(col("text"), read_tokenizer(queries.WORD_TOKENIZER))
