"""Pipeline that turns raw documents into packed training sequences.

Each stage is a function of (spark, docs, sf_dir), where `docs` is the previous stage's output
and `sf_dir` is the directory of the input tables. Every stage except the last filters rows and
preserves the input columns, regardless of their names. All stages accept an empty DataFrame,
process texts of any length without truncation, and treat null texts as empty strings.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillbook.llm.corpus import read_corpus_table
from tillbook.llm.exact_dedup import drop_exact_duplicates
from tillbook.llm.language_id import fit_language_identifier
from tillbook.llm.near_dedup import drop_near_duplicates
from tillbook.llm.quality import MIN_SCORE, fit_quality_model
from tillbook.llm.queries import build_packing_plan, read_trusted_document_ids
from tillbook.sources.scratch import materialize_result

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_clear_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or score about equally for two languages.

    The identifier is trained on rows with a `lang` label. If there are none, only documents
    without letters are dropped. Duplicate rows are either all kept or all dropped.
    """
    return docs.filter(~fit_language_identifier(docs).identify(col("text"))["rejected"])


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop blank documents and those scored low by a model trained on trusted documents.

    If none are labelled as trusted, only blank documents are dropped. Duplicate rows are either
    all kept or all dropped.
    """
    model = fit_quality_model(docs, read_trusted_document_ids(spark, sf_dir))
    return docs.filter(model.score(col("text")) >= MIN_SCORE)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping exactly one row with the largest ID per text."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate at 80% five-word shingle similarity, keeping one row with the smallest ID."""
    return drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens of every row into sequences, returning one row per document segment."""
    return build_packing_plan(docs)


PIPELINE_STAGES = [
    ("language_id", keep_clear_languages),
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", keep_one_copy),
    ("near_dedup", keep_one_near_copy),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the documents in `sf_dir`.

    Each stage's output is materialized as Parquet in the shared directory and read by the next
    stage. It is deleted once the next stage's output has been written.
    """

    def run_stages(stages: list[tuple[str, Stage]]) -> DataFrame:
        if not stages:
            return read_corpus_table(spark, sf_dir, "documents")
        *upstream_stages, (_, last_stage) = stages
        return materialize_result(
            lambda: last_stage(spark, run_stages(upstream_stages), sf_dir)
        )

    return run_stages(PIPELINE_STAGES)
