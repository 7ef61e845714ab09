"""Run each corpus operator on its full input table in a data directory, with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, lit, sha2

from tillbook.llm import bpe
from tillbook.llm.corpus import in_fold, read_corpus_table
from tillbook.llm.exact_dedup import find_exact_duplicates
from tillbook.llm.language_id import fit_language_identifier
from tillbook.llm.lm_scoring import fit_language_model
from tillbook.llm.near_dedup import find_near_duplicates
from tillbook.llm.neighbours import nearest_neighbours
from tillbook.llm.packing import assign_sequences, tokenize_and_split
from tillbook.llm.quality import MIN_SCORE, fit_quality_model
from tillbook.llm.style_tree import extract_main_text
from tillbook.llm.token_cache import ID_TYPE, read_tokenizer
from tillbook.llm.warc import read_archives, write_archives
from tillbook.sources.scratch import scratch_folder

__all__ = [
    "bpe_round_trip",
    "document_languages",
    "exact_duplicates",
    "language_model_scores",
    "near_duplicates",
    "nearest_embeddings",
    "packed_sequences",
    "page_main_texts",
    "quality_scores",
    "warc_round_trip",
]

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
DOCUMENT_END_ID = 1


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing site boilerplate."""
    texts_df = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return texts_df.withColumn("n_chars", length("text").cast("long"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a language model trained on the 90% that are not `held_out`."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(0, 10)
    model = fit_language_model(documents.filter(~held_out))
    return model.score(documents).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.lexicon.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset of each document piece; see `build_packing_plan`."""
    return build_packing_plan(read_corpus_table(spark, data_dir, "documents"))


def build_packing_plan(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign document pieces to 2048-token sequences, with a CRC-32 of each piece's token ids."""
    pieces = tokenize_and_split(
        documents, read_tokenizer(WORD_TOKENIZER, tokenizer_dir), DOCUMENT_END_ID
    )
    checksum = crc32("ids").alias("ids_crc32")
    return assign_sequences(
        pieces.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the 75% that are not `held_out`."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    prediction = fit_language_identifier(documents.filter(~held_out)).identify(
        col("text")
    )
    predictions_df = documents.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("decision")
    )
    return predictions_df.select("doc_id", "held_out", "decision.*")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among those with identical text."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents that share 80% of their four-word shingles."""
    return find_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=4
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is divisible by 50."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter(col("vec_id") % 50 == 0), k=5)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    round_trip_col = bpe.round_trip(
        col("text"), read_tokenizer(BYTE_TOKENIZER, tokenizer_dir)
    )
    documents = read_corpus_table(spark, data_dir, "documents")
    return documents.select("doc_id", round_trip_col.alias("coded")).select(
        "doc_id",
        (length("coded.ids") / ID_TYPE.itemsize).cast("long").alias("n_tokens"),
        sha2("coded.ids", 256).alias("ids_sha256"),
        sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality with a model trained without the labels of the `held_out` 20%."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(0, 5)
    model = fit_quality_model(
        documents, read_trusted_document_ids(spark, data_dir).filter(~held_out)
    )
    score = model.score(col("text"))
    scored_df = documents.select(
        "doc_id", held_out.alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (col("score") >= MIN_SCORE).cast("int"))


def read_trusted_document_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ids of documents marked as high quality in the `labels` table."""
    return (
        read_corpus_table(spark, data_dir, "labels")
        .filter("quality = 1")
        .select("doc_id")
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives, read them back, and return the record metadata.

    If `output_dir` is not set, the archives are written to a shared scratch directory.
    """
    archive_dir = output_dir or scratch_folder(spark, "archives")
    write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    return read_archives(spark, archive_dir).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "fault",
    )
