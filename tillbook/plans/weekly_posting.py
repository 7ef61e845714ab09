"""Upsert the arrival log in weekly batches, with a journal of changes per week and month."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    collect_set,
    count_if,
    isnull,
    lag,
    lit,
    struct,
    trunc,
    xxhash64,
)

from tillbook.cleaning.admission import get_valid_arrivals
from tillbook.functions.dates import format_month, month_start
from tillbook.functions.money import total
from tillbook.operators.dedup import last_per_key
from tillbook.plans.posting import read_validated_arrivals, prepare_posting
from tillbook.schemas import ARRIVAL_ORDER, ARRIVALS
from tillbook.sources.facts import upsert_versions, with_stored_month
from tillbook.sources.outputs import MonthlyTable, OutputFolder
from tillbook.sources.scratch import materialize, scratch_scope
from tillbook.sources.tables import InputChangedError, DataDir

_CHANGE_TYPES = ["rows_added", "rows_replaced", "rows_moved_in", "rows_moved_out"]
_JOURNAL_SCHEMA = (
    "delivery date, month string, rows_added long, rows_replaced long, rows_moved_in long,"
    " rows_moved_out long, row_count long, total_amount decimal(22,2)"
)
_WEEK_TAG = "week_"


def maintain_live_fact_table(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    before: str | None = None,
) -> DataFrame:
    """Upsert each week's arrivals into the fact table in order, and return `delivery_journal`.

    A delivery is one week's batch of valid arrivals, identified by its Monday. For each affected
    month, the journal records the number of ids added, replaced and moved in or out, along with the
    resulting row count and total amount. Restarts are idempotent. A week is immutable once applied,
    so exclude an incomplete week by passing its Monday (yyyy-MM-dd) as `before`.
    """
    validated_df = read_validated_arrivals(spark, data_dir)
    if before is not None:
        validated_df = validated_df.filter(
            col("received_at").cast("date") < date.fromisoformat(before)
        )
    outputs = OutputFolder(spark, output_dir, "maintain_live_fact_table")
    journal = outputs.table("delivery_journal", _JOURNAL_SCHEMA)
    fact_table, _ = prepare_posting(outputs, data_dir, validated_df)

    week_start = trunc(col("received_at").cast("date"), "week")
    weekly_df = get_valid_arrivals(validated_df).withColumn("delivery", week_start)
    keyed_df = weekly_df.withColumn("key", struct("delivery", "transaction_id"))
    latest_df = materialize(
        last_per_key(keyed_df, "key", ARRIVAL_ORDER).drop("key"), ["delivery"]
    )
    tags = _week_tags(latest_df, fact_table)
    pending_weeks = [week for week, tag in tags.items() if not fact_table.has(tag)]
    upserts_df = _with_stored_month_as_of_week(
        latest_df.filter(col("delivery").isin(pending_weeks)), fact_table
    )
    updates_df = upserts_df.filter("stored_month IS NOT NULL").select(
        "transaction_id", "delivery"
    )
    materialized_updates_df = materialize(updates_df)
    for week, tag in tags.items():
        if not journal.has(tag):
            with scratch_scope():
                # Checkpoint the batch so a restart after the merge can still write the journal.
                build_batch = partial(upserts_df.where, col("delivery") == week)
                batch_df = outputs.once("last_delivery", tag, build_batch)
                later_updates_df = materialized_updates_df.filter(
                    col("delivery") > week
                )
                upsert_versions(
                    fact_table, batch_df, tag, replaced_later=later_updates_df
                )
                journal.append(_build_journal_rows(week, batch_df, fact_table), tag)
    return journal.read()


def _week_tags(latest_df: DataFrame, fact_table: MonthlyTable) -> dict[date, str]:
    """Return a tag for each week, oldest first, that includes a checksum of its arrivals."""
    checksum = F.hex(bit_xor(xxhash64(*ARRIVALS.columns)))
    week_checksums = sorted(latest_df.groupBy("delivery").agg(checksum).collect())
    tags = {week: f"{_WEEK_TAG}{week}_{digest}" for week, digest in week_checksums}

    applied_tags = {
        write.tag for write in fact_table.history() if write.tag.startswith(_WEEK_TAG)
    }
    for week, tag in tags.items():
        if tag not in applied_tags and f"{_WEEK_TAG}{week}" < max(
            applied_tags, default=""
        ):
            raise InputChangedError(
                f"the week of {week} has other arrivals than when it was due in {fact_table.path}."
                " Merge them with upsert_transactions, or use a new output folder."
            )
    return tags


def _with_stored_month_as_of_week(
    pending_df: DataFrame, fact_table: MonthlyTable
) -> DataFrame:
    """Add `stored_month` as of each row's delivery week, scanning the fact table's ids only once."""
    stored_months_df = with_stored_month(
        pending_df.select("transaction_id").distinct(), fact_table
    )
    previous_month = lag(month_start()).over(
        Window.partitionBy("transaction_id").orderBy("delivery")
    )
    as_of_month = coalesce(previous_month, "stored_month")
    upserts_df = pending_df.join(stored_months_df, "transaction_id").withColumn(
        "stored_month", as_of_month
    )
    return materialize(upserts_df, partition_by=["delivery"])


def _build_journal_rows(
    week: date, batch_df: DataFrame, fact_table: MonthlyTable
) -> DataFrame:
    changes_df = (
        batch_df.select(month_start().alias("new"), col("stored_month").alias("old"))
        .selectExpr("""stack(2,
                new, CASE WHEN old = new THEN 'rows_replaced' WHEN old <> new THEN 'rows_moved_in'
                          ELSE 'rows_added' END,
                nullif(old, new), 'rows_moved_out') AS (month, move)""")
        .filter("month IS NOT NULL")
    )
    affected_months = changes_df.agg(collect_set("month")).first()[0]
    stored_df = (
        fact_table.read()
        .filter(col("month").isin(affected_months))
        .select("month", "amount")
    )
    return (
        changes_df.unionByName(stored_df, allowMissingColumns=True)
        .groupBy(lit(week).alias("delivery"), "month")
        .agg(
            *(
                count_if(col("move") == change_type).alias(change_type)
                for change_type in _CHANGE_TYPES
            ),
            count_if(isnull("move")).alias("row_count"),
            total("amount").alias("total_amount"),
        )
        .withColumn("month", format_month())
    )
