import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    generate_low_quality_text,
    generate_prose,
    table,
    with_clashing_columns,
)

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_corpus(spark, data_dir, rows, positive_ids):
    documents = [
        (doc_id, text, lang, None, len(text or "")) for doc_id, text, lang in rows
    ]
    table(spark, documents, DOCUMENT_SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    labels_df = table(
        spark, [(doc_id, 1) for doc_id in positive_ids], "doc_id long, quality int"
    )
    labels_df.write.parquet(f"{data_dir}/labels.parquet")
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def test_each_stage_removes_only_its_target_rows(spark, out):
    rng = random.Random(0)
    rows = [
        (n, generate_prose(rng, 25, lang), lang)
        for n, lang in enumerate(list(SYLLABLES) * 80)
    ]
    rows += [(300, None, "north"), (301, "12 34", None)]
    # A single repeated word has no clear language, so the first stage might filter it out.
    low_quality_texts = (
        text
        for text in iter(lambda: generate_low_quality_text(rng), None)
        if len(set(text.split())) > 1
    )
    rows += [(n, next(low_quality_texts), "north") for n in range(400, 480)]
    rows += [(500, *rows[0][1:]), rows[1], (600, rows[2][1] + " Дува.", "east")]
    rows.append((None, generate_prose(rng, 25), None))
    removed_ids_by_stage = [[300, 301], range(400, 480), [0, 1], [600], []]

    documents_df = with_clashing_columns(
        write_corpus(spark, out, rows, range(0, 240, 2))
    )
    expected_dtypes = documents_df.dtypes
    expected_ids = [doc_id for doc_id, *_ in rows]
    for (name, stage), removed_ids in zip(
        corpus_pipeline.PIPELINE_STAGES, removed_ids_by_stage, strict=True
    ):
        assert documents_df.dtypes == expected_dtypes
        stage(spark, documents_df, out).write.parquet(f"{out}/{name}")
        documents_df = spark.read.parquet(f"{out}/{name}")
        for doc_id in removed_ids:
            expected_ids.remove(doc_id)
        per_document_df = (
            documents_df.filter("start = 0") if name == "packing" else documents_df
        )
        assert Counter(row.doc_id for row in per_document_df.collect()) == Counter(
            expected_ids
        )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.PIPELINE_STAGES)
def test_each_stage_handles_edge_case_rows(spark, out, name, stage):
    rows = [(n % 13 or None, text, None) for n, text in enumerate(EDGE_CASE_TEXTS)] * 2
    documents_df = write_corpus(spark, out, rows, [None, 77])
    result = stage(spark, documents_df, out).collect()
    assert result and (name == "packing" or set(result) <= set(documents_df.collect()))


def test_empty_corpus_returns_no_rows(spark, out):
    write_corpus(spark, out, [], [])
    assert corpus_pipeline.run(spark, out).collect() == []


def test_retains_high_quality_texts_in_sample_corpus(spark, corpus):
    packed_df = corpus_pipeline.run(spark, corpus).filter("start = 0")
    documents_df = spark.read.parquet(f"{corpus}/documents.parquet")
    labels_df = spark.read.parquet(f"{corpus}/labels.parquet")
    texts = [row.text for row in documents_df.join(packed_df, "doc_id").collect()]
    positive_texts = {
        row.text
        for row in documents_df.join(
            labels_df.filter("quality = 1"), "doc_id"
        ).collect()
    }
    assert len(texts) == len(set(texts)) and len(
        positive_texts & set(texts)
    ) > 0.97 * len(positive_texts)
