"""Text scoring with a log-bilinear language model trained on the whole corpus.

Each text is tokenized into its words (ASCII-lowercased) plus an end token. The neural model
predicts the most frequent words and a single rare-word class, whose probability is distributed by
corpus count. The model is therefore normalised over the whole vocabulary plus one unseen word.

Word counts stay in a DataFrame. Tasks hold only the most frequent words in memory, and the rest
are looked up with a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from tillbook.llm import log_bilinear
from tillbook.llm.joins import skew_aware_join
from tillbook.llm.log_bilinear import (
    BOUNDARY_ID,
    FIRST_WORD_ID,
    RARE_WORD_ID,
    Predictor,
    Weights,
)
from tillbook.llm.ragged import (
    to_binary_array,
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
    row_sums,
    split_words,
)
from tillbook.llm.tasks import (
    WorkerSingleton,
    coalesce_batches,
    map_texts,
    sanitize_text,
    iter_slices,
    to_struct_array,
)
from tillbook.sources.scratch import materialize, scratch_scope

# Additive smoothing applied to every count, including that of the unseen word.
SMOOTHING = 0.1
# Number of most frequent words the neural model predicts, and number whose counts tasks hold.
PREDICTED_WORDS = 8190
LISTED_WORDS = 200_000
# Each round trains one model replica per shard of SHARD_TOKENS tokens, then averages the replicas.
# Every text is assigned to exactly one shard in one round.
TRAINING_ROUNDS = 4
SHARD_TOKENS = 1_000_000
# Fan-in of the tree aggregation: the maximum number of replicas a task reads for one sum.
MODELS_PER_SUM = 64
# Maximum bytes of tokens a task buffers. Only a heavily duplicated row makes a shard this large.
MAX_BUFFER_BYTES = 8 * 1024 * 1024
# Number of partial word counts a task buffers before aggregating and emitting them.
MAX_PENDING_COUNTS = 1_000_000

_TOKEN_TYPE = np.uint16
_PARTIAL_SCORE_SCHEMA = "n_tokens long, n_known long, base_score double, score double, unlisted array<string>"


@dataclass(frozen=True)
class Lexicon:
    """The top training words and their counts, in descending frequency, plus corpus totals.

    `tokens` and `distinct_tokens` include the end token, which occurs once per text (`texts` times).
    """

    words: pa.Array
    counts: np.ndarray
    predicted: int
    texts: int
    tokens: int
    distinct_tokens: int

    @property
    def total_mass(self) -> float:
        return self.tokens + SMOOTHING * (self.distinct_tokens + 1)

    def class_masses(self) -> np.ndarray:
        """Return the smoothed count of each token in the neural model's vocabulary."""
        masses = (
            np.concatenate([[self.texts, 0], self.counts[: self.predicted]]) + SMOOTHING
        )
        masses[RARE_WORD_ID] += max(self.total_mass - masses.sum(), 0)
        return masses

    def ranks(self, words: pa.Array) -> np.ndarray:
        """Return each word's index in the lexicon, or the lexicon size if the word is missing."""
        return pc.index_in(words, self.words).fill_null(len(self.words)).to_numpy()

    def model_tokens(
        self, ranks: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the model token ids, with an end token appended to each text, and their offsets."""
        tokens = np.where(
            ranks < self.predicted, ranks + FIRST_WORD_ID, RARE_WORD_ID
        ).astype(_TOKEN_TYPE)
        return np.insert(tokens, offsets[1:], BOUNDARY_ID), offsets + np.arange(
            len(offsets)
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained language model. `word_counts` has the `word` and `count` of every training word."""

    word_counts: DataFrame
    lexicon: Lexicon
    weights: Weights

    def score(self, documents_df: DataFrame) -> DataFrame:
        """Score each row of (`doc_id`, `text`) without truncating the text.

        Returns `doc_id`, `n_tokens`, `n_known` (tokens seen in training), `score` (the model's log10
        probability of the text) and `base_score` (the smoothed unigram log10 probability).

        A null or empty text is scored as just the end token. Rows with null ids and duplicate rows
        each get their own result. Empty input returns no rows.
        """
        scorer = partial(_compute_partial_scores, self.lexicon, Predictor(self.weights))
        scores_col = map_texts(col("text"), lambda: scorer, _PARTIAL_SCORE_SCHEMA)
        partial_scores_df = materialize(
            documents_df.select("doc_id", scores_col.alias("scored")).select(
                monotonically_increasing_id().alias("row"), "doc_id", "scored.*"
            )
        )
        # Words outside the lexicon were scored as unseen. Correct for those found in `word_counts`.
        unlisted_df = partial_scores_df.select("row", explode("unlisted").alias("word"))
        correction = F.sum(log10(col("count") / SMOOTHING + 1))
        matches_by_row = skew_aware_join(
            unlisted_df, self.word_counts, "word", "row"
        ).groupBy("row")
        corrections_df = matches_by_row.agg(
            count("*").alias("found"), correction.alias("gain")
        )
        return (
            partial_scores_df.join(corrections_df, "row", "left")
            .fillna({"found": 0, "gain": 0.0})
            .select(
                "doc_id",
                "n_tokens",
                (col("n_known") + col("found")).alias("n_known"),
                (col("base_score") + col("gain")).alias("base_score"),
                (col("score") + col("gain")).alias("score"),
            )
        )


def fit_language_model(
    documents_df: DataFrame,
    predicted_words: int = PREDICTED_WORDS,
    listed_words: int = LISTED_WORDS,
    shard_tokens: int = SHARD_TOKENS,
) -> LanguageModel:
    """Count words and train the model on every token in rows of (`doc_id`, `text`).

    Null texts are treated as empty, and duplicate rows are counted each time. Frequency ties are
    broken by byte order and shards are assigned by hash, so the result is independent of row order
    and partitioning. Empty input produces a model with no known tokens.
    """
    if not predicted_words <= min(
        listed_words, np.iinfo(_TOKEN_TYPE).max - FIRST_WORD_ID
    ):
        raise ValueError(
            "predicted_words must be at most listed_words, and fit in 16 bits"
        )
    texts_df = documents_df.select(sanitize_text(col("text")).alias("text"))
    partial_counts_df = texts_df.mapInArrow(_count_words, "word string, count long")
    word_counts_df = materialize(
        partial_counts_df.groupBy("word").agg(F.sum("count").alias("count"))
    )

    n_texts = documents_df.count()
    n_words, n_distinct_words = word_counts_df.agg(F.sum("count"), count("*")).first()
    top_words = _get_most_frequent_words(word_counts_df, listed_words)
    lexicon = Lexicon(
        words=top_words["word"].combine_chunks(),
        counts=top_words["count"].to_numpy(),
        predicted=min(predicted_words, len(top_words)),
        texts=n_texts,
        tokens=(n_words or 0) + n_texts,
        distinct_tokens=n_distinct_words + (n_texts > 0),
    )
    with scratch_scope():
        return LanguageModel(
            word_counts_df, lexicon, _train(documents_df, lexicon, shard_tokens)
        )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def merge_counts(partial_counts: list[pa.Array]) -> list[pa.RecordBatch]:
        table = pa.Table.from_struct_array(pa.chunked_array(partial_counts))
        sums = table.group_by("values", use_threads=False).aggregate(
            [("counts", "sum")]
        )
        return pa.table(
            {"word": sums["values"], "count": sums["counts_sum"]}
        ).to_batches()

    pending_counts: list[pa.Array] = []
    for texts in (chunk for batch in batches for chunk in iter_slices(batch["text"])):
        pending_counts.append(split_words(texts)[0].value_counts())
        if sum(map(len, pending_counts)) >= MAX_PENDING_COUNTS:
            yield from merge_counts(pending_counts)
            pending_counts = []
    if pending_counts:
        yield from merge_counts(pending_counts)


def _get_most_frequent_words(word_counts_df: DataFrame, size: int) -> pa.Table:
    """Return the top `size` words, prefiltering by count so tasks don't each emit `size` rows."""
    histogram_df = word_counts_df.groupBy("count").agg(count("*").alias("words"))
    counts, words_per_count = (
        histogram_df.orderBy(desc("count")).limit(size).toArrow().columns
    )
    top_counts = counts.to_numpy()[
        lengths_to_offsets(words_per_count.to_numpy())[:-1] < size
    ]
    frequent_df = word_counts_df.filter(
        col("count") >= int(top_counts[-1] if len(top_counts) else 0)
    )
    return frequent_df.orderBy(desc("count"), "word").limit(size).toArrow()


def _train(documents_df: DataFrame, lexicon: Lexicon, shard_tokens: int) -> Weights:
    def tokenize(texts: pa.Array) -> pa.Array:
        words, offsets = split_words(texts)
        return to_binary_array(*lexicon.model_tokens(lexicon.ranks(words), offsets))

    n_shards = TRAINING_ROUNDS * max(
        1, math.ceil(lexicon.tokens / (TRAINING_ROUNDS * shard_tokens))
    )
    tokenized_df = materialize(
        documents_df.select(
            xxhash64("doc_id", "text").alias("scatter"),
            map_texts(col("text"), lambda: tokenize, "binary").alias("tokens"),
        ).withColumn("shard", pmod("scatter", lit(n_shards)))
    )
    masses = lexicon.class_masses()
    frequencies = masses / masses.sum()
    weights = log_bilinear.initial_weights(frequencies)
    for round_index in range(TRAINING_ROUNDS):
        round_df = tokenized_df.filter(col("shard") % TRAINING_ROUNDS == round_index)
        weights = _train_and_average_shards(
            round_df, n_shards // TRAINING_ROUNDS, weights, frequencies
        )
    return weights


def _train_and_average_shards(
    round_df: DataFrame, n_shards: int, start: Weights, frequencies: np.ndarray
) -> Weights:
    """Train one replica per shard from the `start` weights and return the averaged weights."""
    shared_state = WorkerSingleton(lambda: (start, frequencies))

    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, noise_distribution = shared_state.get()
        for texts in coalesce_batches(
            batches, MAX_BUFFER_BYTES, lambda batch: batch.nbytes
        ):
            token_bytes, _ = flatten_bytes(
                texts.sort_by("scatter")["tokens"].combine_chunks()
            )
            shard_id = texts["shard"][0].as_py()
            weights = log_bilinear.train(
                weights, token_bytes.view(_TOKEN_TYPE), noise_distribution, shard_id
            )
        weight_columns = {
            "part": Weights._fields,
            "values": [param.ravel() for param in weights],
        }
        yield pa.record_batch(
            weight_columns | {"group": [shard_id // TRAINING_ROUNDS] * len(weights)}
        )

    schema = "part string, values array<float>, group long"
    sums_df = round_df.groupBy("shard").applyInArrow(train_shard, schema)
    sums_df = sums_df.withColumns(
        {"values": array_to_vector("values"), "models": lit(1)}
    )
    while n_shards > 1:
        n_shards = math.ceil(n_shards / MODELS_PER_SUM)
        groups = sums_df.groupBy(
            "part", floor(col("group") / MODELS_PER_SUM).alias("group")
        )
        sum_col = Summarizer.sum(col("values")).alias("values")
        sums_df = groups.agg(sum_col, F.sum("models").alias("models"))
    averaged_params = {
        name: (values.toArray() / n_models)
        .astype(np.float32)
        .reshape(getattr(start, name).shape)
        for name, values, n_models in sums_df.select(
            "part", "values", "models"
        ).collect()
    }
    return start._replace(**averaged_params)


def _compute_partial_scores(
    lexicon: Lexicon, predictor: Predictor, texts: pa.Array
) -> pa.Array:
    """Score texts, treating words outside the lexicon as unseen, and return those words as well."""
    words, offsets = split_words(texts)
    ranks = lexicon.ranks(words)
    tokens, token_offsets = lexicon.model_tokens(ranks, offsets)
    lengths = np.diff(token_offsets)

    log_masses = np.log10(np.append(lexicon.counts, 0) + SMOOTHING)[ranks]
    log_mass_sums = math.log10(lexicon.texts + SMOOTHING) + row_sums(
        log_masses, offsets
    )
    class_log_probs = predictor.log_probabilities(
        log_bilinear.build_contexts(tokens), tokens
    )
    in_class_log_probs = log_masses - math.log10(lexicon.class_masses()[RARE_WORD_ID])
    in_class_log_probs[ranks < lexicon.predicted] = 0

    is_unlisted = ranks == len(lexicon.words)
    unlisted_offsets = lengths_to_offsets(is_unlisted)[offsets]
    return to_struct_array(
        n_tokens=lengths,
        n_known=lengths - np.diff(unlisted_offsets) - (lexicon.texts == 0),
        base_score=log_mass_sums - lengths * math.log10(lexicon.total_mass),
        score=row_sums(class_log_probs, token_offsets) / math.log(10)
        + row_sums(in_class_log_probs, offsets),
        unlisted=to_list_array(words.filter(is_unlisted), unlisted_offsets),
    )
