"""Appends and upserts to the live fact table, which is partitioned by month."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, lit, substring_index

from tillbook.functions.dates import month_start
from tillbook.operators.joins import broadcast_matches
from tillbook.operators.keys import keep_existing_keys, exclude_existing_keys
from tillbook.schemas import STORED_FACTS, TRANSACTIONS
from tillbook.sources.outputs import MonthlyTable, OutputFolder
from tillbook.sources.scratch import (
    is_small,
    materialize_for_sizing,
    repartition_if_small,
)
from tillbook.sources.tables import DataDir, working_copy


def live_facts(outputs: OutputFolder, data_dir: DataDir) -> MonthlyTable:
    """Return the working copy of the fact table, with the STORED_FACTS columns and `month`."""
    working_copy(outputs, data_dir, TRANSACTIONS)
    return outputs.table(TRANSACTIONS.name, STORED_FACTS)


def prepare_new_facts(df: DataFrame, origin: str, *extra_cols: str) -> DataFrame:
    """Add `origin` and `month` to new facts, and repartition by month to avoid small files."""
    metadata_cols = lit(origin).alias("origin"), month_start().alias("month")
    new_df = df.select(*TRANSACTIONS.columns, *extra_cols, *metadata_cols)
    return (
        repartition_if_small(new_df, "month")
        if is_small(new_df)
        else new_df.hint("rebalance", "month")
    )


def with_stored_month(updates_df: DataFrame, facts: MonthlyTable) -> DataFrame:
    """Add `stored_month`, each id's current partition or null if new. Expects one row per id."""
    stored_df = facts.read().select(
        "transaction_id", col("month").alias("stored_month")
    )
    matches_df = broadcast_matches(updates_df, stored_df, ["transaction_id"])
    return updates_df.join(
        matches_df or stored_df.hint("merge"), "transaction_id", "left"
    )


def upsert_versions(
    facts: MonthlyTable,
    updates_df: DataFrame,
    tag: str,
    *extra_cols: str,
    replaced_later: DataFrame | None = None,
) -> DataFrame:
    """Atomically upsert materialized rows from `with_stored_month` into the fact table.

    Only files containing a replaced row are rewritten. Their rows are not shuffled unless there
    are too many replaced ids to broadcast. Rows with an id in `replaced_later` go to separate
    files, so that later merges need not rewrite the others. Returns the rows written.
    """
    matched_df = updates_df.filter("stored_month IS NOT NULL")
    matched_ids_df = materialize_for_sizing(
        matched_df.select("transaction_id", "stored_month")
    )
    affected_files = _find_files_with_ids(facts, matched_ids_df)
    unchanged_df = exclude_existing_keys(
        facts.read_files(affected_files), matched_ids_df, "transaction_id"
    )
    merged_df = unchanged_df.unionByName(
        prepare_new_facts(updates_df, "arrived", *extra_cols), allowMissingColumns=True
    )
    if replaced_later is not None:
        stable_df = exclude_existing_keys(merged_df, replaced_later, "transaction_id")
        transient_df = keep_existing_keys(merged_df, replaced_later, "transaction_id")
        merged_df = stable_df.unionByName(transient_df.hint("rebalance", "month"))
    return facts.replace_files(merged_df, affected_files, tag)


def _find_files_with_ids(facts: MonthlyTable, ids_df: DataFrame) -> list[str]:
    """Return table-relative paths of files with any of the ids, scanning only their partitions."""
    months = ids_df.agg(collect_set("stored_month")).first()[0]
    if not months:
        return []
    stored_df = facts.read().filter(col("month").isin(months))
    locations_df = stored_df.select("transaction_id", "_metadata.file_path")
    matched_df = keep_existing_keys(locations_df, ids_df, "transaction_id")
    paths_df = matched_df.select(substring_index("file_path", "/", -3)).distinct()
    return sorted(unquote(path) for (path,) in paths_df.collect())
