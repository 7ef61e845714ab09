import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_equals_table,
    create_corpus_database,
    generate_prose,
    table,
    with_clashing_columns,
)
from tests.support import as_if_huge, assert_same_rows
from tillbook.catalog import load_sql_statement
from tillbook.llm import lm_scoring, log_bilinear, queries
from tillbook.llm.lm_scoring import fit_language_model
from tillbook.llm.log_bilinear import BLOCK_TOKENS, NOISE_WORDS, Predictor, Weights


def tokenize_text(text):
    return [*(text or "").encode().lower().split(), "end"]


def random_weights(vocab_size):
    rng = np.random.default_rng(0)
    template = log_bilinear.initial_weights(np.ones(vocab_size))
    return Weights(*(rng.normal(0, 0.3, param.shape) for param in template))


def test_query_matches_unigram_sql_and_beats_baseline_on_held_out_texts(spark, corpus):
    result_df = queries.language_model_scores(spark, corpus)
    conn = create_corpus_database(corpus)
    ids = [doc_id for (doc_id,) in conn.sql("SELECT doc_id FROM documents").fetchall()]
    held_out = [zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id in ids]
    conn.register("folds", pa.table({"doc_id": ids, "held_out": held_out}))
    expected = conn.sql(load_sql_statement("llm", "unigram_scores")).to_arrow_table()
    assert_equals_table(result_df.drop("score"), expected)
    score, base_score = (
        result_df.filter("held_out").groupBy().sum("score", "base_score").first()
    )
    assert base_score < score < 0


def test_scores_edge_cases_with_mostly_out_of_vocabulary_words(spark):
    rng = random.Random(0)
    train_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (4, "one"),
        (None, generate_prose(rng, 60)),
        (50, generate_prose(rng, 4000)),
    ]
    eval_rows = [*train_rows, (60, generate_prose(rng, 40)), (61, "unseen " * 300)]
    counts = Counter(token for _, text in train_rows for token in tokenize_text(text))
    total = counts.total() + 0.1 * (len(counts) + 1)

    def build_expected_row(doc_id, text):
        tokens = tokenize_text(text)
        base_score = math.fsum(
            math.log10((counts[token] + 0.1) / total) for token in tokens
        )
        return doc_id, len(tokens), sum(token in counts for token in tokens), base_score

    with as_if_huge(spark):
        model = fit_language_model(
            with_clashing_columns(table(spark, train_rows)), 20, 50
        )
        actual = model.score(with_clashing_columns(table(spark, eval_rows))).collect()
    assert_same_rows(
        [row[:4] for row in actual], [build_expected_row(*row) for row in eval_rows]
    )
    assert all(-math.inf < row.score < 0 for row in actual)


def test_learns_word_order_independent_of_partitioning(spark, monkeypatch):
    monkeypatch.setattr(lm_scoring, "MODELS_PER_SUM", 2)
    rng = random.Random(1)

    def generate_cyclic_words():
        start = rng.randrange(30)
        return [f"w{i % 30}" for i in range(start, start + 200)]

    train_df = table(
        spark, [(doc_id, " ".join(generate_cyclic_words())) for doc_id in range(1200)]
    )
    words = generate_cyclic_words()
    eval_df = table(
        spark, [(0, " ".join(words)), (1, " ".join(rng.sample(words, 200)))]
    )
    models = (
        fit_language_model(train_df.repartition(n), shard_tokens=25_000) for n in (1, 3)
    )
    (ordered, shuffled), repartitioned = (
        sorted(model.score(eval_df).collect()) for model in models
    )
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert (
        ordered.score > ordered.base_score / 2 and shuffled.score < shuffled.base_score
    )
    assert [row.score for row in repartitioned] == pytest.approx(
        [ordered.score, shuffled.score], rel=1e-4
    )


def test_rare_word_class_probability_is_split_by_smoothed_counts(spark):
    model = fit_language_model(table(spark, [(0, "a a a a b b b c c d")]), 1, 2)
    rows = sorted(
        model.score(table(spark, enumerate(["b", "c", "d", "unseen"]))).collect()
    )
    tokens = np.array([log_bilinear.RARE_WORD_ID, log_bilinear.BOUNDARY_ID])
    log_probs = Predictor(model.weights).log_probabilities(
        log_bilinear.build_contexts(tokens), tokens
    )
    in_class_probs = [10**row.score / math.exp(log_probs.sum()) for row in rows]
    assert in_class_probs == pytest.approx(
        [count / 6.4 for count in (3.1, 2.1, 1.1, 0.1)], rel=1e-5
    )


def test_handles_empty_input(spark):
    model = fit_language_model(table(spark, []))
    assert model.score(table(spark, [])).collect() == []
    (row,) = model.score(table(spark, [(1, "two words")])).collect()
    assert row[:3] == (1, 3, 0) and row.base_score == pytest.approx(0) and row.score < 0


def test_probabilities_sum_to_one_in_every_context():
    vocab_size = 5000
    predictor = Predictor(random_weights(vocab_size))
    all_ids = np.arange(vocab_size)
    for context in log_bilinear.build_contexts(np.array([7, 300, 4500, 9, 0])).T:
        log_probs = predictor.log_probabilities(
            context[:, None].repeat(vocab_size, axis=1), all_ids
        )
        assert np.exp(log_probs).sum() == pytest.approx(1)


def test_each_predicted_word_has_its_own_context_embedding():
    vocab_size = lm_scoring.PREDICTED_WORDS + log_bilinear.FIRST_WORD_ID
    weights = random_weights(vocab_size)
    word_ids = np.random.default_rng(3).integers(
        log_bilinear.FIRST_WORD_ID, vocab_size, 300
    )
    tokens = np.array(
        [*word_ids, *word_ids, 7, 9, vocab_size - 1, 511, 512, 512, 511, 0]
    )
    contexts = log_bilinear.build_contexts(tokens)
    assert (contexts[:, 2:] != [tokens[1:-1], tokens[:-2]]).sum() == 0

    predicted = sum(
        weights.context[contexts[pos]] @ weights.positions[pos] for pos in (0, 1)
    )
    exp_logits = np.exp(predicted @ weights.target.T + weights.bias)
    expected = np.log(
        exp_logits[np.arange(len(tokens)), tokens] / exp_logits.sum(axis=1)
    )
    assert Predictor(weights).log_probabilities(contexts, tokens) == pytest.approx(
        expected
    )


def test_contexts_do_not_cross_document_boundaries():
    contexts = log_bilinear.build_contexts(np.array([5, 6, 0, 7, 0]))
    assert contexts.tolist() == [[0, 5, 6, 0, 7], [0, 0, 5, 0, 0]]


@pytest.mark.parametrize("part", Weights._fields)
def test_gradients_match_finite_differences(part):
    rng = np.random.default_rng(2)
    weights = random_weights(12)
    tokens = rng.integers(12, size=2 * BLOCK_TOKENS)
    noise = rng.integers(12, size=(2, NOISE_WORDS))
    contexts = log_bilinear.build_contexts(tokens)
    log_noise = rng.normal(size=12)
    direction = rng.normal(size=getattr(weights, part).shape)

    def log_likelihood(step):
        perturbed = weights._replace(
            **{part: getattr(weights, part) + step * direction}
        )
        predicted = sum(
            perturbed.context[contexts[pos]] @ perturbed.positions[pos]
            for pos in (0, 1)
        )
        odds = np.exp(predicted @ perturbed.target.T + perturbed.bias - log_noise)
        target_odds = np.take_along_axis(odds, tokens[:, None], axis=1)
        noise_odds = np.take_along_axis(
            odds, noise.repeat(BLOCK_TOKENS, axis=0), axis=1
        )
        return (
            np.log(target_odds / (1 + target_odds)).sum() - np.log(1 + noise_odds).sum()
        )

    gradient = getattr(
        log_bilinear.compute_gradients(weights, contexts, tokens, noise, log_noise),
        part,
    )
    finite_difference = (log_likelihood(1e-6) - log_likelihood(-1e-6)) / 2e-6
    assert (gradient * direction).sum() == pytest.approx(finite_difference)
