import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    generate_low_quality_text,
    generate_prose,
    table,
    with_clashing_columns,
)
from tillbook.llm import queries
from tillbook.llm.quality import (
    MIN_SCORE,
    FeatureCells,
    estimate_prior,
    fit_quality_model,
    minimise_risk,
)
from tillbook.llm.text_features import (
    EXTRA_BYTES,
    EXTRA_WORDS,
    FEATURES,
    extract_features,
)


@pytest.fixture(scope="module")
def training(spark):
    """Build training data with 70% high-quality texts, a third of which are labelled positive."""
    rng = random.Random(0)
    rows = [
        (
            n,
            (
                generate_prose(rng, rng.randint(2, 20))
                if n < 700
                else generate_low_quality_text(rng)
            ),
        )
        for n in range(1000)
    ]
    rows += [rows[0], (None, rows[1][1]), (1000, None)]
    positives_df = table(
        spark, [(n,) for n in [*range(0, 700, 3), 0, None, 5000]], "doc_id long"
    )
    return with_clashing_columns(table(spark, rows)), with_clashing_columns(
        positives_df
    )


@pytest.fixture(scope="module")
def model(training):
    return fit_quality_model(*training)


def scores(spark, model, texts):
    scored_df = table(spark, enumerate(texts)).select(
        "doc_id", model.score(col("text"))
    )
    return [score for _, score in sorted(scored_df.collect())]


def test_held_out_accuracy(spark, corpus):
    labels_df = spark.read.parquet(f"{corpus}/labels.parquet")
    rows = queries.quality_scores(spark, corpus).join(labels_df, "doc_id").collect()
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    # Negative labels are never used in training, so all negatives count as held out.
    for quality, min_recall in ((1, 0.98), (0, 0.9)):
        eval_rows = [
            row
            for row in rows
            if row.quality == quality and (row.held_out or not quality)
        ]
        assert (
            sum(row.predicted == quality for row in eval_rows)
            >= min_recall * len(eval_rows)
            > 0
        )


def test_detects_low_quality_text_without_negative_labels(spark, model):
    rng = random.Random(1)
    assert model.prior == pytest.approx(0.7, abs=0.05)
    clean_texts = [generate_prose(rng, rng.randint(1, 30)) for _ in range(200)]
    assert min(scores(spark, model, clean_texts)) > MIN_SCORE
    assert (
        max(scores(spark, model, [generate_low_quality_text(rng) for _ in range(200)]))
        < MIN_SCORE
    )


def test_model_is_independent_of_partitioning(training, model):
    refit_model = fit_quality_model(training[0].repartition(5), training[1])
    assert (
        refit_model.weights == pytest.approx(model.weights, rel=1e-4)
        and refit_model.prior == model.prior
    )


def test_scores_edge_case_texts_and_long_texts_without_truncation(spark, model):
    clean_text = generate_prose(random.Random(2), 3000)
    *edge_case_scores, clean_score, spam_score = scores(
        spark, model, [*EDGE_CASE_TEXTS, clean_text, clean_text + " BUY!!" * 200_000]
    )
    assert edge_case_scores[:4] == [0.0] * 4 and all(
        0 <= score <= 1 for score in edge_case_scores
    )
    assert spam_score < MIN_SCORE < clean_score


def test_accepts_non_empty_texts_without_positive_labels(spark, training):
    for documents_df in (training[0], table(spark, [])):
        model = fit_quality_model(documents_df, table(spark, [], "doc_id long"))
        assert scores(spark, model, ["any text", None]) == [0.5, 0.0]
    assert scores(spark, model, []) == []


def test_retains_all_texts_in_clean_corpus(spark, training):
    documents_df = training[0].filter("doc_id < 700")
    model = fit_quality_model(documents_df, training[1])
    assert (
        model.prior > 0.9
        and documents_df.filter(model.score(col("text")) < MIN_SCORE).isEmpty()
    )


def test_risk_stays_non_negative_with_overestimated_prior():
    cells = FeatureCells(
        np.array([[1.0, 1.0], [-1.0, 1.0]]), np.array([9000, 0]), np.array([6000, 4000])
    )
    assert estimate_prior(cells) == pytest.approx(0.6)
    positive_logit, negative_logit = cells.features @ minimise_risk(cells, prior=0.9)
    assert negative_logit < positive_logit < 15


def test_features_match_hand_computed_values():
    text = "GO go go go go! | 12\n" + "x" * 20 + "."
    features = extract_features(pa.array(["go", text, "", "go"]))
    ratios = dict(zip(FEATURES, features[1] ** 2))
    char_counts = dict(
        capitals=2, digits=2, stops=1, exclamations=1, symbols=1, line_breaks=1
    )
    word_counts = dict(
        short_words=6, long_words=1, bare_signs=1, doubled_words=3, repeated_phrases=1
    )
    expected = {
        name: count / (len(text) + EXTRA_BYTES) for name, count in char_counts.items()
    }
    expected |= {name: count / (8 + EXTRA_WORDS) for name, count in word_counts.items()}
    assert ratios == pytest.approx(expected)
    assert not features[2].any() and (features[0] == features[3]).all()
