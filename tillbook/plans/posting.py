"""Apply the arrival log to the fact table and its materialized summary.

Arrivals that are missing a required value or reference an unknown customer are quarantined first,
so they never block or overwrite a valid version. The input tables are not modified.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, struct, when

from tillbook.cleaning.admission import get_valid_arrivals, validate_arrivals, rejected
from tillbook.functions.banking import is_spend
from tillbook.functions.dates import format_month, month_start
from tillbook.operators.dedup import first_per_key, last_per_key
from tillbook.operators.incremental import (
    SPEND_MEASURES,
    SPEND_MEASURES_SCHEMA,
    compute_spend_deltas,
    apply_spend_deltas,
)
from tillbook.operators.joins import null_safe_join
from tillbook.operators.keys import with_is_stored, exclude_existing_keys
from tillbook.operators.summaries import count_table_rows
from tillbook.reports.views import SUMMARY_KEY, with_region
from tillbook.schemas import (
    ARRIVAL_ORDER,
    ARRIVALS,
    CUSTOMERS,
    STAR_TABLES,
    TRANSACTIONS,
)
from tillbook.session import create_literal_df, run_concurrently
from tillbook.sources.facts import (
    live_facts,
    upsert_versions,
    prepare_new_facts,
    with_stored_month,
)
from tillbook.sources.outputs import MonthlyTable, OutputFolder
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import DataDir, read_spend, read_table, fingerprint_tables

_SUMMARY_SCHEMA = f"month date, region string, category string, {SPEND_MEASURES_SCHEMA}"


def read_validated_arrivals(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    customers_df = read_table(spark, data_dir, CUSTOMERS)
    return validate_arrivals(read_table(spark, data_dir, ARRIVALS), customers_df)


def prepare_posting(
    outputs: OutputFolder, data_dir: DataDir, validated_df: DataFrame
) -> tuple[MonthlyTable, DataFrame]:
    """Write `quarantined_arrivals`, and return the target fact table and the quarantined rows."""
    fact_table, quarantined_df = run_concurrently(
        outputs.spark,
        partial(live_facts, outputs, data_dir),
        partial(outputs.table("quarantined_arrivals").replace, rejected(validated_df)),
    )
    return fact_table, quarantined_df


def insert_ignore_transactions(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Append the earliest arrival for each new id to the fact table, and return the full table.

    Existing ids are skipped, so the insert is idempotent. Writes `quarantined_arrivals`, and
    records the added, skipped and rejected row counts in `insert_counts`.
    """
    validated_df = read_validated_arrivals(spark, data_dir)
    outputs = OutputFolder(spark, output_dir, "insert_ignore_transactions")
    fact_table, quarantined_df = prepare_posting(outputs, data_dir, validated_df)
    earliest_df = first_per_key(
        get_valid_arrivals(validated_df), "transaction_id", ARRIVAL_ORDER
    )
    new_df = exclude_existing_keys(earliest_df, fact_table.read(), "transaction_id")
    inserted_df = fact_table.append(prepare_new_facts(new_df, "arrived"))
    arrivals_df = read_table(spark, data_dir, ARRIVALS)
    counts_df = count_table_rows(
        rows_arrived=arrivals_df, rows_added=inserted_df, rows_rejected=quarantined_df
    )
    outputs.table("insert_counts").replace(
        counts_df.withColumn(
            "rows_skipped", expr("rows_arrived - rows_added - rows_rejected")
        )
    )
    return fact_table.read().select(*TRANSACTIONS.columns)


def upsert_transactions(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest arrival for each id into the fact table, and return the full table.

    `row_source` indicates whether a row was kept, replaced or added. The merge is committed only
    once it is fully written; until then, readers see the previous version. Files with no replaced
    rows are not rewritten.
    """
    validated_df = read_validated_arrivals(spark, data_dir)
    outputs = OutputFolder(spark, output_dir, "upsert_transactions")
    fact_table, _ = prepare_posting(outputs, data_dir, validated_df)
    latest_df = last_per_key(
        get_valid_arrivals(validated_df), "transaction_id", ARRIVAL_ORDER
    )
    row_source = when(isnull("stored_month"), "added").otherwise("replaced")
    updates_df = materialize(
        with_stored_month(latest_df, fact_table).withColumn("row_source", row_source)
    )

    tag = f"merge_after_{fact_table.writes()[-1].number}"
    merged_df = upsert_versions(fact_table, updates_df, tag, "row_source")
    result_df = fact_table.read(without=tag).unionByName(
        merged_df, allowMissingColumns=True
    )
    return result_df.select(*TRANSACTIONS.columns, "row_source").fillna(
        {"row_source": "kept"}
    )


def refresh_monthly_summary(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the spend summary by month, region and category from the arrival log.

    The baseline summary of posted transactions is stored once and rebuilt only if its source
    changes. Each run applies the log's deltas to the baseline and overwrites only the months that
    differ from the stored summary. `change_kind` compares each group with the baseline.
    """
    outputs = OutputFolder(spark, output_dir, "refresh_monthly_summary")
    summary_table = outputs.monthly("monthly_summary", _SUMMARY_SCHEMA)
    baseline_df, deltas_df = run_concurrently(
        spark,
        partial(_build_posted_summary, outputs, summary_table, data_dir),
        lambda: materialize(_compute_arrival_deltas(spark, data_dir)),
    )
    updated_df = apply_spend_deltas(baseline_df, deltas_df)
    diff_df = (
        updated_df.unionByName(summary_table.read())
        .groupBy(*updated_df.columns)
        .count()
        .filter("count = 1")
    )
    changed_months = [row.month for row in diff_df.select("month").distinct().collect()]
    if changed_months:
        changed_df = updated_df.filter(col("month").isin(changed_months))
        summary_table.replace_months(changed_df.repartition("month"), changed_months)

    measures = struct("transaction_count", "total_spend")
    before_df = baseline_df.select(*SUMMARY_KEY, measures.alias("before"))
    change_kind = (
        when(isnull("before"), "new")
        .when(col("before") == measures, "same")
        .otherwise("changed")
    )
    return (
        null_safe_join(summary_table.read(), before_df, SUMMARY_KEY, "left")
        .select(
            *SUMMARY_KEY,
            "transaction_count",
            "total_spend",
            change_kind.alias("change_kind"),
        )
        .withColumn("month", format_month())
    )


def _regional_spend_deltas(signed_spend_df: DataFrame, data_dir: DataDir) -> DataFrame:
    deltas_df = compute_spend_deltas(
        signed_spend_df, "customer_id", "month", "category"
    )
    return with_region(deltas_df, data_dir, *SPEND_MEASURES)


def _build_posted_summary(
    outputs: OutputFolder, stored: MonthlyTable, data_dir: DataDir
) -> DataFrame:
    """Return the baseline summary, resetting `stored` to it whenever the source tables change."""
    spark = outputs.spark
    version = fingerprint_tables(spark, data_dir, *STAR_TABLES.values())

    def compute_summary() -> DataFrame:
        deltas_df = _regional_spend_deltas(
            read_spend(spark, data_dir).withColumn("sign", lit(1)), data_dir
        )
        return apply_spend_deltas(
            create_literal_df(spark, [], _SUMMARY_SCHEMA), deltas_df
        )

    baseline_df = outputs.once("posted_summary", version, compute_summary)
    stored.replace(baseline_df.repartition("month"), version)
    return baseline_df


def _compute_arrival_deltas(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the net spend deltas per group: latest arrivals minus the posted rows they replace."""
    required_cols = ["transaction_id", "customer_id", "month", "category", "amount"]
    arrivals_df = get_valid_arrivals(
        read_validated_arrivals(spark, data_dir)
    ).withColumns({"month": month_start(), "is_spend": is_spend()})
    projected_df = arrivals_df.select(*ARRIVAL_ORDER, *required_cols, "is_spend")
    latest_spend_df = last_per_key(
        projected_df, "transaction_id", ARRIVAL_ORDER
    ).filter("is_spend")
    arrival_ids_df = arrivals_df.select("transaction_id").distinct()
    posted_df = with_is_stored(
        read_spend(spark, data_dir), arrival_ids_df, "transaction_id"
    )
    signed_spend_df = latest_spend_df.selectExpr(*required_cols, "1 AS sign").union(
        posted_df.filter("is_stored").selectExpr(*required_cols, "-1 AS sign")
    )
    sum_exprs = (F.sum(name).alias(name) for name in SPEND_MEASURES)
    return (
        _regional_spend_deltas(signed_spend_df, data_dir)
        .groupBy(*SUMMARY_KEY)
        .agg(*sum_exprs)
    )
