"""Publish data for downstream consumers: CSV exports, monthly partitions and a flat BI table."""

from __future__ import annotations

import operator
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, xxhash64

from tillbook.functions.csv import format_record
from tillbook.functions.dates import parse_month_start, format_month
from tillbook.functions.money import total
from tillbook.operators.joins import lookup_join
from tillbook.operators.summaries import count_table_rows
from tillbook.reports.dashboards import apply_slicers
from tillbook.schemas import BRANCHES, CUSTOMERS, STAR_TABLES, TRANSACTIONS, Table
from tillbook.session import run_concurrently
from tillbook.sources.csv_files import read_lines, parse_typed_records, with_csv_headers
from tillbook.sources.outputs import OutputFolder
from tillbook.sources.tables import (
    DataDir,
    new_copy_tag,
    read_stored_facts,
    read_table,
    read_transactions,
)

# Fact and customer dimension columns included in the denormalised BI table.
BI_FACT_COLUMNS = [
    "transaction_id",
    "transaction_date",
    "month",
    "transaction_type",
    "category",
    "amount",
    "payment_mode",
    "status",
    "is_outlier",
    "transaction_city",
    "customer_id",
]
BI_CUSTOMER_COLUMNS = [
    "customer_id",
    "customer_name",
    "age",
    "gender",
    "account_type",
    "customer_city",
    "branch_code",
]


class DuplicateKeyError(ValueError):
    """Raised when a dimension has duplicate keys, which would fan out fact rows in a join."""


def _export_star_tables(
    outputs: OutputFolder, data_dir: DataDir
) -> dict[str, DataFrame]:
    """Write each star schema table as CSV and return the DataFrames keyed by file kind."""
    spark = outputs.spark
    tables = {
        kind: read_table(spark, data_dir, table) for kind, table in STAR_TABLES.items()
    }
    writes = (
        partial(outputs.csv(kind).replace, with_csv_headers(tables[kind]))
        for kind in tables
    )
    run_concurrently(spark, *writes)
    return tables


def export_star_csv(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Export branches, customers and transactions as CSV, and return each row's CSV record.

    Each table is written to its own directory, with headers. Row counts go to `export_counts`.
    """
    outputs = OutputFolder(spark, output_dir, "export_star_csv")
    exported_tables = _export_star_tables(outputs, data_dir)
    outputs.table("export_counts").replace(count_table_rows(**exported_tables))
    record_dfs = (
        df.select(
            lit(kind).alias("file_kind"),
            col(STAR_TABLES[kind].key).alias("record_key"),
            format_record(df.columns).alias("line_text"),
        )
        for kind, df in exported_tables.items()
    )
    return reduce(DataFrame.union, record_dfs)


def verify_csv_export(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Round-trip the star schema tables through CSV and count the mismatched rows.

    Use this to validate an export before delivery. It catches rows that a load would reject, such
    as those with an empty string in a required column. Rows are compared by 64-bit checksum, so
    only the checksums are shuffled. Empty strings are treated as null.
    """
    outputs = OutputFolder(spark, output_dir, "verify_csv_export")
    exported_tables = _export_star_tables(outputs, data_dir)
    lines = read_lines(
        spark, {kind: outputs.csv(kind).folders() for kind in exported_tables}
    )

    def reconcile_table(kind: str) -> DataFrame:
        checksum = xxhash64(format_record(STAR_TABLES[kind].columns)).alias("checksum")
        exported_df = exported_tables[kind]
        reloaded_df = parse_typed_records(lines, kind).filter("reason IS NULL")
        return (
            exported_df.select(checksum, lit(1).alias("sent"), lit(0).alias("back"))
            .union(reloaded_df.select(checksum, lit(0), lit(1)))
            .groupBy("checksum")
            .agg(F.sum("sent").alias("sent"), F.sum("back").alias("back"))
            .selectExpr(
                f"'{kind}' AS file_kind",
                "coalesce(sum(sent), 0) AS rows_exported",
                "coalesce(sum(back), 0) AS rows_reloaded",
                "coalesce(sum(greatest(sent - back, 0)), 0) AS rows_lost",
                "coalesce(sum(greatest(back - sent, 0)), 0) AS rows_unexpected",
            )
        )

    return reduce(DataFrame.union, map(reconcile_table, exported_tables))


def store_transactions_by_month(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    month: str | None = None,
) -> DataFrame:
    """Write the fact table optimised for date, category and customer filters; return its manifest.

    The table is partitioned by month and sorted by category and customer so that Parquet statistics
    enable data skipping. Range partitioning spreads a skewed month or customer evenly across tasks.
    The output is the live table used by later loads and merges, so running this in their directory
    also compacts their small files. If `month` (yyyy-MM) is given and the table already exists,
    only that partition is overwritten.
    """
    outputs = OutputFolder(spark, output_dir, "store_transactions_by_month")
    fact_table = outputs.table(TRANSACTIONS.name, TRANSACTIONS.schema)
    month = month if fact_table.exists() else None
    sort_columns = ["month", "category", "customer_id", "transaction_id"]
    facts_df = apply_slicers(read_stored_facts(spark, data_dir), month)
    sorted_df = facts_df.repartitionByRange(*sort_columns).sortWithinPartitions(
        *sort_columns
    )
    if month is None:
        fact_table.replace(sorted_df, new_copy_tag(fact_table, data_dir, TRANSACTIONS))
    else:
        fact_table.replace_months(sorted_df, [parse_month_start(month)])
    return (
        fact_table.read()
        .groupBy("month")
        .agg(
            count("*").alias("row_count"),
            count_distinct("customer_id").alias("customer_count"),
            F.min("transaction_date").alias("first_date"),
            F.max("transaction_date").alias("last_date"),
            total("amount").alias("total_amount"),
        )
        .withColumn("month", format_month())
    )


def find_transactions(
    spark: SparkSession,
    data_dir: DataDir,
    month: str | None = None,
    customer_id: str | None = None,
    category: str | None = None,
    transaction_id: str | None = None,
    first_date: str | None = None,
    last_date: str | None = None,
) -> DataFrame:
    """Look up transactions by month, date range (yyyy-MM-dd), customer, category or id.

    For tables written by a job, partition pruning limits the scan to the matching months.
    """
    df = apply_slicers(read_transactions(spark, data_dir), month)
    for bound, compare in ((first_date, operator.ge), (last_date, operator.le)):
        if bound is not None:
            bound_date = date.fromisoformat(bound)
            df = df.filter(compare(col("transaction_date"), bound_date))
            df = df.filter(compare(col("month"), bound_date.replace(day=1)))
    filters = {
        "customer_id": customer_id,
        "category": category,
        "transaction_id": transaction_id,
    }
    for column, value in filters.items():
        if value is not None:
            df = df.filter(col(column) == value)
    return df.select(*TRANSACTIONS.columns)


def _read_dimension(spark: SparkSession, data_dir: DataDir, table: Table) -> DataFrame:
    df = read_table(spark, data_dir, table)
    duplicate = df.groupBy(table.key).count().filter("count > 1").first()
    if duplicate:
        raise DuplicateKeyError(
            f"{table.name} has {duplicate[1]} rows with {table.key} {duplicate[0]!r}"
        )
    return df


def bi_star_model(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Write `bi_transactions`: transactions denormalised with customer and branch attributes.

    Both dimensions are first checked for unique keys, so the joins can't duplicate transactions.
    """
    customers_df, branches_df = run_concurrently(
        spark,
        partial(_read_dimension, spark, data_dir, CUSTOMERS),
        partial(_read_dimension, spark, data_dir, BRANCHES),
    )
    accounts_df = lookup_join(
        customers_df.withColumnRenamed("city", "customer_city").select(
            *BI_CUSTOMER_COLUMNS
        ),
        branches_df.withColumnRenamed("city", "branch_city"),
        ["branch_code"],
    )
    facts_df = (
        read_transactions(spark, data_dir)
        .withColumn("month", format_month())
        .withColumnRenamed("city", "transaction_city")
        .select(*BI_FACT_COLUMNS)
    )
    outputs = OutputFolder(spark, output_dir, "bi_star_model")
    return outputs.table("bi_transactions").replace(
        lookup_join(facts_df, accounts_df, ["customer_id"])
    )
