"""Packing documents into training sequences of a fixed capacity, with little padding.

`cut_pieces` tokenizes, `assign_sequences` decides where each piece goes, and `assemble_sequences`
joins the ids. A document that fits into one sequence is never cut.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    explode,
    least,
    lit,
    pmod,
    rpad,
    sequence,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.types import LongType, StructType
from tokenizers import Tokenizer

from tillbook.llm.corpus import select_id_and_text
from tillbook.llm.differencing import pack_windows
from tillbook.llm.ragged import lengths_to_offsets
from tillbook.llm.tasks import ArrayFunction, coalesce_batches, map_texts
from tillbook.llm.token_cache import ID_TYPE, CachedEncoder, pack_ids
from tillbook.sources.scratch import materialize

CAPACITY = 2048
# How many pieces are balanced against each other. More leave less padding, but take longer.
PIECES_PER_BATCH = 2048
# The tokenizer's results are bulky, so it is given this many words at a time.
WORDS_PER_CALL = 512
# How much memory a worker gives to the ids of words that it has met.
CACHE_BYTES = 32 * 1024 * 1024


def tokenize_and_split(
    documents: DataFrame, tokenizer_json: str, end_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize rows of (`doc_id`, `text`), add `end_id`, and cut after every `capacity` ids.

    Returns per piece `doc_id`, `start` (the document's ids before it), `length`, `doc_tokens` and
    its packed `ids`. The tokenizer must split words from the white space or marks that follow.

    A null or empty text is the end id alone. A row with a null id, and each repeat of a row, is a
    document like any other. An empty table gives no pieces.
    """
    width = ID_TYPE.itemsize
    encoded = map_texts(col("text"), partial(_make_encoder, tokenizer_json), "binary")
    tokenized = select_id_and_text(documents).select(
        "doc_id", concat(encoded, lit(pack_ids([end_id]))).alias("ids")
    )
    starts = sequence(lit(0), col("doc_tokens") - 1, lit(capacity))
    return (
        tokenized.withColumn("doc_tokens", (F.length("ids") / width).cast("long"))
        .withColumn("start", explode(starts))
        .select(
            "doc_id",
            "start",
            least(col("doc_tokens") - col("start"), lit(capacity)).alias("length"),
            "doc_tokens",
            substring("ids", col("start") * width + 1, capacity * width).alias("ids"),
        )
    )


def assign_sequences(
    pieces: DataFrame, capacity: int = CAPACITY, lot_pieces: int = PIECES_PER_BATCH
) -> DataFrame:
    """Give each piece a `sequence_id` and its `offset` there, which is gapless from 0.

    Only `length` is looked at; all other columns travel along, except earlier ones of the two new
    names. Pieces are dealt into lots by a hash and each lot is packed by differencing, so the
    result doesn't depend on the rows' order or partitioning. Sequence ids aren't consecutive.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    lots = max(1, -(-pieces.count() // lot_pieces))
    hashed = pieces.select(
        struct("*").alias("piece"), "length", xxhash64("*").alias("scatter")
    ).withColumn("lot", pmod("scatter", lit(lots)))
    schema = StructType([hashed.schema["piece"]])
    schema = schema.add("sequence_id", LongType()).add("offset", LongType())

    def pack_lot(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used = 0
        # Only masses of identical pieces can swell a lot to more than one part.
        for part in coalesce_batches(batches, 4 * lot_pieces):
            part = part.sort_by("scatter")
            lengths = part["length"].to_numpy()
            numbers, offsets = np.empty((2, len(part)), np.int64)
            for window in pack_windows(lengths.tolist(), capacity):
                numbers[window], offsets[window] = (
                    used,
                    lengths_to_offsets(lengths[window])[:-1],
                )
                used += 1
            sequence_ids = numbers * lots + part["lot"].to_numpy()
            yield from pa.table(
                [part["piece"], sequence_ids, offsets], schema.names
            ).to_batches()

    placed = hashed.groupBy("lot").applyInArrow(pack_lot, schema)
    return placed.select("piece.*", "sequence_id", "offset")


def assemble_sequences(
    placed: DataFrame, pad_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Join placed pieces into rows of `sequence_id`, `n_tokens` and packed `ids`.

    A sequence is padded to the capacity unless its length is a power of two.
    """
    in_order = sort_array(collect_list(struct("offset", "ids")))["ids"]
    joined = placed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        aggregate(in_order, lit(b""), lambda head, ids: concat(head, ids)).alias("ids"),
    )
    length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(capacity)
    padded_bytes = (length * ID_TYPE.itemsize).cast("int")
    return joined.withColumn("ids", rpad("ids", padded_bytes, lit(pack_ids([pad_id]))))


def _make_encoder(tokenizer_json: str) -> ArrayFunction:
    # A task has one core, but the library would start a thread for each of the machine's.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_words(words: list[bytes]) -> list[bytes]:
        packed = []
        for first in range(0, len(words), WORDS_PER_CALL):
            texts = [word.decode() for word in words[first : first + WORDS_PER_CALL]]
            encodings = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
            packed += [pack_ids(encoding.ids) for encoding in encodings]
        return packed

    return CachedEncoder(encode_words, CACHE_BYTES)
