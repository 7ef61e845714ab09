"""Clean the raw export and load it into the fact table. See `tillbook.cleaning` for the rules."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, expr, isnotnull, lit, when, xxhash64

from tillbook.cleaning.admission import get_valid_rows, validate_parsed_rows, rejected
from tillbook.cleaning.rules import (
    cleaning_counts,
    compute_required_medians,
    parse_raw_rows,
    read_spelling_rules,
    repair_parsed_rows,
)
from tillbook.functions.dates import has_valid_time
from tillbook.functions.text import trimmed
from tillbook.operators.dedup import deduplicate_with_counts, replace_empty_with_null
from tillbook.operators.keys import (
    first_per_new_key,
    with_is_stored,
    exclude_existing_keys,
)
from tillbook.operators.sieve import split_by_bloom_filter
from tillbook.operators.summaries import count_table_rows
from tillbook.quality.profiles import defect_rates
from tillbook.reports.views import monthly_view
from tillbook.schemas import BRANCHES, CUSTOMERS, SPELLING_RULES, STAGING, TRANSACTIONS
from tillbook.session import create_literal_df, run_concurrently, side_by_side
from tillbook.sources.csv_files import with_csv_headers
from tillbook.sources.facts import live_facts, prepare_new_facts
from tillbook.sources.outputs import OutputFolder
from tillbook.sources.scratch import is_small, materialize
from tillbook.sources.tables import (
    DataDir,
    prepend_layer,
    read_table,
    fingerprint_tables,
)

# Isolating duplicate candidates writes them twice more, so it only pays off at a low ratio.
MAX_DUPLICATE_RATIO = 0.1


class _IdConflicts(NamedTuple):
    ids: DataFrame
    few_rows_repeat: bool


def _find_id_conflicts(
    spark: SparkSession, data_dir: DataDir, read_existing: Callable[[], DataFrame]
) -> _IdConflicts | None:
    """Find trimmed staging ids that are duplicated or already stored, with `count` and `is_stored`.

    Returns None for a small export, where a full shuffle is cheaper. Also returns None if many ids
    are duplicated, as in a file delivered twice: those are better counted after deduplication.
    """
    staging_df = read_table(spark, data_dir, STAGING)
    if is_small(staging_df):
        return None
    id_counts_df = staging_df.groupBy(
        trimmed("transaction_id").alias("transaction_id")
    ).count()
    metrics = Observation()
    observed_df = with_is_stored(
        id_counts_df, read_existing(), "transaction_id"
    ).observe(
        metrics,
        expr("coalesce(sum(count), 0)").alias("rows"),
        expr("coalesce(sum(if(count > 1, count, 0)), 0)").alias("repeated_rows"),
        expr("count_if(count > 1)").alias("repeated_ids"),
    )
    conflicts_df = materialize(observed_df.filter("is_stored OR count > 1"))
    max_duplicates = MAX_DUPLICATE_RATIO * metrics.get["rows"]
    if metrics.get["repeated_ids"] > max_duplicates:
        return None
    return _IdConflicts(
        conflicts_df, few_rows_repeat=metrics.get["repeated_rows"] <= max_duplicates
    )


def _deduplicate_rows(
    staging_df: DataFrame, conflicts: _IdConflicts | None
) -> DataFrame:
    """Return distinct rows with a `copies` count and, if duplicates are rare, a `may_repeat` flag.

    Duplicates share an id, so rows with a unique id can skip deduplication.
    """
    if conflicts is None or not conflicts.few_rows_repeat:
        return deduplicate_with_counts(staging_df)
    hashed_df = staging_df.withColumn("id_hash", xxhash64(trimmed("transaction_id")))
    duplicate_hashes_df = conflicts.ids.filter("count > 1").select(
        xxhash64("transaction_id")
    )
    candidates_df, unique_df = (
        df.drop("id_hash")
        for df in split_by_bloom_filter(hashed_df, col("id_hash"), duplicate_hashes_df)
    )
    deduped_df = deduplicate_with_counts(materialize(candidates_df)).withColumn(
        "may_repeat", lit(True)
    )
    passthrough_df = replace_empty_with_null(unique_df).withColumns(
        {"copies": lit(1), "may_repeat": lit(False)}
    )
    return deduped_df.unionByName(passthrough_df)


def _read_parsed_rows(
    spark: SparkSession, data_dir: DataDir, conflicts: _IdConflicts | None = None
) -> DataFrame:
    """Return deduplicated, parsed staging rows with `copies`, for the caller to materialize."""
    distinct_df = _deduplicate_rows(read_table(spark, data_dir, STAGING), conflicts)
    return parse_raw_rows(distinct_df, read_spelling_rules(spark, data_dir))


def _read_validated_rows(
    spark: SparkSession, data_dir: DataDir, conflicts: _IdConflicts | None = None
) -> DataFrame:
    parsed_df = _read_parsed_rows(spark, data_dir, conflicts)
    return validate_parsed_rows(parsed_df, read_table(spark, data_dir, CUSTOMERS))


def clean_transactions(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Clean the raw export into typed transactions, one per distinct raw row.

    Standardises text, parses dates and amounts, imputes missing amounts with the category median,
    corrects the sign of card balances and flags outliers. Writes `cleaned_transactions` as Parquet
    and CSV, `undated_rows` for rows without a parseable date, and `cleaning_counts`. The Parquet
    table also includes the `copies`, `median_source` and `balance_fixed` columns.
    """
    outputs = OutputFolder(spark, output_dir, "clean_transactions")
    has_date = isnotnull("transaction_date")
    parsed_df = materialize(
        _read_parsed_rows(spark, data_dir).withColumn(
            "raw", when(~has_date, col("raw"))
        )
    )
    repaired_df = repair_parsed_rows(
        parsed_df, materialize(compute_required_medians(parsed_df, "copies"))
    )
    cleaned_df = repaired_df.filter(has_date).drop("raw")
    csv_df = with_csv_headers(cleaned_df.select(*TRANSACTIONS.columns))
    undated_df = parsed_df.filter(~has_date).select("raw.*", "copies")
    stored_df, *_ = run_concurrently(
        spark,
        partial(outputs.table("cleaned_transactions").replace, cleaned_df),
        partial(outputs.csv("cleaned_transactions").replace, csv_df),
        partial(outputs.table("undated_rows").replace, undated_df),
        partial(outputs.table("cleaning_counts").replace, cleaning_counts(repaired_df)),
    )
    return stored_df.select(*TRANSACTIONS.columns)


def quarantine_staging_rows(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Return the distinct raw rows that fail validation, each with all its rejection reasons.

    Writes them to `quarantined_rows` and all other distinct rows to `accepted_rows`.
    """
    validated_df = materialize(
        _read_validated_rows(spark, data_dir).select("raw", "copies", "reasons")
    )
    accepted_df = get_valid_rows(validated_df).select("raw.*", "copies")
    outputs = OutputFolder(spark, output_dir, "quarantine_staging_rows")
    quarantined_df, _ = run_concurrently(
        spark,
        partial(
            outputs.table("quarantined_rows").replace, _select_raw_rejects(validated_df)
        ),
        partial(outputs.table("accepted_rows").replace, accepted_df),
    )
    return quarantined_df


def _select_raw_rejects(validated_df: DataFrame) -> DataFrame:
    return rejected(validated_df).select("raw.*", "copies", "reasons")


def _first_row_per_new_id(
    validated_df: DataFrame, existing_df: DataFrame, conflicts: _IdConflicts | None
) -> DataFrame:
    """Return one valid row per new id, breaking ties on raw content for a deterministic result."""
    valid_df = get_valid_rows(validated_df)
    if "may_repeat" not in valid_df.columns:
        return first_per_new_key(
            valid_df,
            existing_df,
            "transaction_id",
            ["raw"],
            conflicts and conflicts.ids,
        )
    if conflicts is not None:
        existing_df = conflicts.ids.filter("is_stored")
    # Duplicate candidates and unique rows are in separate files, so each filter skips the other's.
    candidates_df = materialize(valid_df.filter("may_repeat"))
    unique_df = valid_df.filter("NOT may_repeat")
    deduped_df = first_per_new_key(
        candidates_df, existing_df, "transaction_id", ["raw"]
    )
    return deduped_df.unionByName(_exclude_posted(unique_df, existing_df))


def _exclude_posted(unique_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Drop existing ids from `unique_df` (one row per id), shuffling at most the possible matches."""
    if is_small(existing_df):
        return exclude_existing_keys(unique_df, existing_df, "transaction_id")
    id_hash = xxhash64("transaction_id")
    candidates_df, new_df = split_by_bloom_filter(
        unique_df, id_hash, existing_df.select(id_hash)
    )
    return exclude_existing_keys(
        candidates_df, existing_df, "transaction_id"
    ).unionByName(new_df)


def _to_fact_rows(parsed_df: DataFrame, medians_df: DataFrame) -> DataFrame:
    """Repair parsed rows and conform them to the fact schema, setting invalid times to null."""
    valid_time = when(has_valid_time(), col("transaction_time"))
    return prepare_new_facts(
        repair_parsed_rows(parsed_df, medians_df).withColumn(
            "transaction_time", valid_time
        ),
        "cleaned",
    )


def clean_and_insert_transactions(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Clean the raw export and append it to the fact table; return the main columns of new rows.

    Existing ids are skipped, so the insert is idempotent. Rows that violate a constraint go to
    `quarantined_rows`, and `insert_counts` records the table's row count after the insert. Times
    that aren't valid HH:mm:ss are stored as null.
    """
    outputs = OutputFolder(spark, output_dir, "clean_and_insert_transactions")
    with side_by_side(spark) as submit:
        fact_table_future = submit(partial(live_facts, outputs, data_dir))
        conflicts = _find_id_conflicts(
            spark, data_dir, lambda: fact_table_future.result().read()
        )
        validated_df = materialize(_read_validated_rows(spark, data_dir, conflicts))
        fact_table = fact_table_future.result()
    medians_df, quarantined_df = run_concurrently(
        spark,
        lambda: materialize(compute_required_medians(validated_df, "copies")),
        partial(
            outputs.table("quarantined_rows").replace, _select_raw_rejects(validated_df)
        ),
    )
    new_df = _first_row_per_new_id(validated_df, fact_table.read(), conflicts)
    inserted_df = fact_table.append(_to_fact_rows(new_df, medians_df))
    outputs.table("insert_counts").replace(
        count_table_rows(
            rows_added=inserted_df,
            rows_quarantined=quarantined_df,
            rows_total=fact_table.read(),
        )
    )
    datetime_columns = ["transaction_date", "transaction_time"]
    return inserted_df.select(
        "transaction_id",
        "customer_id",
        *datetime_columns,
        "category",
        "amount",
        "is_outlier",
    )


def raw_to_monthly_summary(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Run the full pipeline: profile the raw export, clean it into a new fact table, aggregate it.

    The summary is spend by month, branch region and category. Each stage writes one table,
    including `quality_report`, `quarantined_rows`, `bank_transactions`, `cleaning_counts` and
    `monthly_summary`. A restart on unchanged inputs skips completed stages.
    """
    outputs = OutputFolder(spark, output_dir, "raw_to_monthly_summary")
    version = fingerprint_tables(
        spark, data_dir, STAGING, SPELLING_RULES, CUSTOMERS, BRANCHES
    )
    empty_df = create_literal_df(spark, [], TRANSACTIONS.schema)
    conflicts: _IdConflicts | None = None

    def make_stage(
        name: str, build: Callable[[], DataFrame]
    ) -> Callable[[], DataFrame]:
        return partial(outputs.once, name, version, build)

    def build_parsed_rows() -> DataFrame:
        nonlocal conflicts
        conflicts = _find_id_conflicts(spark, data_dir, lambda: empty_df)
        return _read_validated_rows(spark, data_dir, conflicts)

    def build_facts() -> DataFrame:
        return _to_fact_rows(
            _first_row_per_new_id(validated_df, empty_df, conflicts), medians_df
        )

    validated_df = outputs.once("parsed_rows", version, build_parsed_rows)
    distinct_df = validated_df.select("raw.*", "copies")
    spelling_rules = read_spelling_rules(spark, data_dir)
    medians_df, *_ = run_concurrently(
        spark,
        make_stage(
            "imputation_medians",
            lambda: compute_required_medians(validated_df, "copies"),
        ),
        make_stage("quarantined_rows", lambda: _select_raw_rejects(validated_df)),
        make_stage("quality_report", lambda: defect_rates(distinct_df, spelling_rules)),
    )
    run_concurrently(
        spark,
        make_stage(
            "cleaning_counts",
            lambda: cleaning_counts(repair_parsed_rows(validated_df, medians_df)),
        ),
        make_stage(TRANSACTIONS.name, build_facts),
    )
    layered_data_dir = prepend_layer(outputs.path, data_dir)
    return outputs.once(
        "monthly_summary", version, partial(monthly_view, spark, layered_data_dir)
    )
