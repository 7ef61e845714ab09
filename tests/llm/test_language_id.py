import random

import pytest
from pyspark.sql.functions import col

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    generate_prose,
    table,
    with_clashing_columns,
)
from tillbook.llm import language_id, queries
from tillbook.llm.language_id import LanguageIdentifier, fit_language_identifier

LABELLED_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(0)
    rows = [
        (i, generate_prose(rng, 8, lang), lang)
        for i, lang in enumerate(list(SYLLABLES) * 40)
    ]
    rows += [
        rows[0],
        (None, rows[1][1], "south"),
        (900, None, "lost"),
        (901, "unlabelled", None),
    ]
    return with_clashing_columns(
        table(spark, [*rows, (902, "1 2 3", "digits")], LABELLED_SCHEMA)
    )


@pytest.fixture(scope="module")
def identifier(labelled):
    return fit_language_identifier(labelled, sample_rows=25, dictionary_bytes=8000)


def predict_languages(spark, identifier, texts, **options):
    prediction_col = identifier.identify(col("text"), **options)
    predictions_df = table(spark, enumerate(texts)).select("doc_id", prediction_col)
    return [row[1] for row in sorted(predictions_df.collect())]


def test_held_out_accuracy(spark, corpus):
    ground_truth_df = spark.read.parquet(f"{corpus}/documents.parquet")
    rows = (
        queries.document_languages(spark, corpus)
        .join(ground_truth_df, "doc_id")
        .collect()
    )
    held_out = [row for row in rows if row.held_out]
    assert (
        len(rows) == ground_truth_df.count() and 0.2 < len(held_out) / len(rows) < 0.3
    )
    assert sum(row.lang == row.lang_pred for row in held_out) >= 0.98 * len(held_out)
    assert sum(row.rejected for row in rows) <= 0.005 * len(rows)


def test_dictionaries_are_bounded_and_independent_of_partitioning(labelled, identifier):
    assert identifier.dictionaries.keys() == SYLLABLES.keys()
    assert all(len(content) <= 8001 for content in identifier.dictionaries.values())
    assert fit_language_identifier(labelled.repartition(5), 25, 8000) == identifier


def test_identifies_short_uppercase_and_long_texts(spark, identifier):
    rng = random.Random(1)
    cases = [(generate_prose(rng, 1, lang).upper(), lang) for lang in SYLLABLES]
    cases.append(
        (
            generate_prose(rng, 500, "north") + generate_prose(rng, 9000, "south"),
            "south",
        )
    )
    predictions = predict_languages(spark, identifier, [text for text, _ in cases])
    assert [(p.lang_pred, p.rejected) for p in predictions] == [
        (lang, False) for _, lang in cases
    ]


def test_only_texts_without_letters_are_undetermined(spark, identifier):
    texts = [*EDGE_CASE_TEXTS, "12 + 34 = ½ 🙂"]
    for text, prediction in zip(
        texts, predict_languages(spark, identifier, texts), strict=True
    ):
        if any(character.isalpha() for character in text or ""):
            assert prediction.lang_pred in SYLLABLES and 0 < prediction.score <= 1
        else:
            assert prediction == ("und", 0.0, 0.0, True)


def test_rejects_low_margin_predictions(spark, identifier):
    rng = random.Random(2)
    mixed_text = generate_prose(rng, 230, "north") + generate_prose(rng, 200, "south")
    texts = [mixed_text, generate_prose(rng, 20, "south")]
    low_margin, high_margin = (
        p.margin for p in predict_languages(spark, identifier, texts, min_margin=1)
    )
    predictions = predict_languages(
        spark, identifier, texts, min_margin=(low_margin + high_margin) / 2
    )
    assert low_margin < high_margin / 2 and [p.rejected for p in predictions] == [
        True,
        False,
    ]

    tied_model = LanguageIdentifier(
        dict.fromkeys("ba", identifier.dictionaries["north"])
    )
    assert predict_languages(spark, tied_model, [mixed_text]) == [("a", 0.5, 0.0, True)]


def test_handles_single_language_and_empty_input(spark, identifier):
    monolingual_model = LanguageIdentifier({"north": identifier.dictionaries["north"]})
    assert predict_languages(spark, monolingual_model, ["any"]) == [
        ("north", 1.0, 1.0, False)
    ]
    empty_model = fit_language_identifier(table(spark, [], LABELLED_SCHEMA))
    assert predict_languages(spark, empty_model, ["a", "1"]) == [
        ("und", 0.0, 1.0, False),
        ("und", 0.0, 0.0, True),
    ]
    assert predict_languages(spark, identifier, []) == []


def test_rejects_high_cardinality_label_column(labelled, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="no language label"):
        fit_language_identifier(labelled)
