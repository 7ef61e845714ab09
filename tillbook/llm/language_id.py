"""Compression-based language identification.

Each language gets a zstandard raw-content dictionary of its most frequent words. A text is assigned
the language whose dictionary gives the smallest compressed size. The prediction is rejected if the
margin over the runner-up is too small.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    create_map,
    desc,
    explode,
    length,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tillbook.llm.tasks import map_texts, to_struct_array

UNDETERMINED = "und"
SAMPLE_ROWS = 2000
DICTIONARY_BYTES = 128 * 1024
MAX_LANGUAGES = 1000
MIN_MARGIN = 0.005
# Every text is compressed at QUICK_LEVEL first. Unless one language leads by CONFIDENT_BYTES and
# CONFIDENT_MARGIN, it is recompressed at THOROUGH_LEVEL, which finds more dictionary matches.
QUICK_LEVEL, THOROUGH_LEVEL = 3, 9
CONFIDENT_BYTES = 24
CONFIDENT_MARGIN = 0.03
# Compress in chunks, since a long text would act as its own dictionary and reduce the margin.
CHUNK_BYTES = 1024

PREDICTION_SCHEMA = "lang_pred string, score double, margin double, rejected boolean"

# zstandard stores very short inputs uncompressed, giving the same size for every language.
# Zero-padding both sides ensures they are always compressed.
_FILLER = bytes(48)
_ASCII_NON_LETTERS = bytes(code for code in range(128) if not chr(code).isalpha())
_BLANK_NON_LETTERS = bytes.maketrans(_ASCII_NON_LETTERS, b" " * len(_ASCII_NON_LETTERS))


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted language identifier with one compression dictionary per language."""

    dictionaries: dict[str, bytes]

    def identify(self, text: Column, min_margin: float = MIN_MARGIN) -> Column:
        """Return a struct column with the language prediction for each full text.

        `lang_pred` is the language with the smallest compressed size, with ties broken by name.
        `score` is its normalised weight (0 to 1), where each extra byte halves a language's weight.
        `margin` is the fraction of bytes saved relative to the runner-up. `rejected` is true if the
        margin is below `min_margin` or there is a tie.

        Null texts and texts without letters are labelled "und", scored 0 and rejected. With a
        single fitted language the margin is 1. With none, every text is "und", but texts with
        letters are not rejected, since there is no evidence against them.
        """
        return map_texts(
            text,
            partial(_CompressionScorer, self.dictionaries, min_margin),
            PREDICTION_SCHEMA,
        )


def fit_language_identifier(
    labelled_df: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    dictionary_bytes: int = DICTIONARY_BYTES,
) -> LanguageIdentifier:
    """Build per-language compression dictionaries from rows of (`doc_id`, `text`, `lang`).

    About `sample_rows` rows per language are sampled by hash, so the result is independent of row
    order and partitioning. Rows with a null `text` or `lang` are ignored. Empty input produces an
    identifier with no languages.
    """
    training_df = labelled_df.select("doc_id", "text", col("lang").cast("string"))
    training_df = training_df.dropna(subset=["text", "lang"])
    lang_counts = training_df.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has over {MAX_LANGUAGES} values, so it is no language label"
        )
    if not lang_counts:
        return LanguageIdentifier({})

    lang_row_count = create_map(*(lit(value) for row in lang_counts for value in row))[
        col("lang")
    ]
    sample_df = training_df.filter(
        pmod(xxhash64("doc_id", "text"), lang_row_count) < sample_rows
    )
    words = explode(map_texts(col("text"), lambda: _distinct_words, "array<binary>"))
    frequency_window = Window.partitionBy("lang").orderBy(desc("count"), "word")
    top_words_df = (
        sample_df.select("lang", words.alias("word"))
        .groupBy("lang", "word")
        .count()
        .withColumn("filled", F.sum(length("word") + 1).over(frequency_window))
        .filter(col("filled") <= dictionary_bytes)
    )
    # Put the most frequent words last, where back-references to them are cheapest.
    sorted_words = sort_array(collect_list(struct("filled", "word")), asc=False)["word"]
    vocabularies = top_words_df.groupBy("lang").agg(sorted_words).collect()
    return LanguageIdentifier(
        {lang: b" ".join([b"", *vocab, b""]) for lang, vocab in vocabularies}
    )


def _extract_words(text: str) -> list[bytes]:
    """Return lowercase UTF-8 words, dropping the ASCII digits and symbols all languages share."""
    return text.lower().encode().translate(_BLANK_NON_LETTERS).split()


def _split_into_chunks(content: bytes) -> list[bytes]:
    return [
        content[start : start + CHUNK_BYTES]
        for start in range(0, len(content), CHUNK_BYTES)
    ]


def _distinct_words(texts: pa.Array) -> pa.Array:
    """Return each text's distinct words, chunking the very long ones from scripts without spaces."""
    word_sets = (
        {
            chunk
            for word in set(_extract_words(text))
            for chunk in _split_into_chunks(word)
        }
        for text in texts.to_pylist()
    )
    return pa.array(map(list, word_sets), pa.list_(pa.binary()))


class _CompressionScorer:
    """Scores texts by comparing their compressed sizes under each language's dictionary."""

    def __init__(self, dictionaries: dict[str, bytes], min_margin: float):
        self.languages = sorted(dictionaries)
        self.min_margin = min_margin
        self.levels = [
            [self._compressor(dictionaries[lang], level) for lang in self.languages]
            for level in (QUICK_LEVEL, THOROUGH_LEVEL)
        ]

    @staticmethod
    def _compressor(content: bytes, level: int) -> zstandard.ZstdCompressor:
        dictionary = zstandard.ZstdCompressionDict(
            content, zstandard.DICT_TYPE_RAWCONTENT
        )
        params = zstandard.ZstdCompressionParameters.from_level(
            level, source_size=CHUNK_BYTES, dict_size=len(content), min_match=4
        )
        dictionary.precompute_compress(compression_params=params)
        return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)

    def __call__(self, texts: pa.Array) -> pa.Array:
        languages, scores, margins = zip(*map(self._decide, texts.to_pylist()))
        margins = np.array(margins)
        return to_struct_array(
            lang_pred=pa.array(languages, pa.string()),
            score=np.array(scores),
            margin=margins,
            rejected=(margins < self.min_margin) | (margins == 0),
        )

    def _decide(self, text: str) -> tuple[str, float, float]:
        if not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, 0.0
        if not self.languages:
            return UNDETERMINED, 0.0, 1.0
        content = b" ".join([b"", *_extract_words(text), b""])
        chunks = [_FILLER + chunk + _FILLER for chunk in _split_into_chunks(content)]
        for compressors in self.levels:
            sizes = [
                sum(map(len, map(compressor.compress, chunks)))
                for compressor in compressors
            ]
            best, runner_up, *_ = sorted([*sizes, float("inf")])
            margin = 1 - best / runner_up
            if runner_up - best >= CONFIDENT_BYTES and margin >= max(
                CONFIDENT_MARGIN, self.min_margin
            ):
                break
        score = 1 / sum(0.5 ** (size - best) for size in sizes)
        return self.languages[sizes.index(best)], score, margin
