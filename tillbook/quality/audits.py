"""Data quality audits: key constraints, allowed values and cross-table consistency."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    inline_outer,
    isnull,
    length,
    lit,
    split,
    struct,
    when,
    zeroifnull,
)

from tillbook.cleaning.rules import (
    SPELLING_FIELD_DEFAULTS,
    read_spelling_rules,
    standardise,
)
from tillbook.functions.banking import TRANSACTION_TYPES, UNKNOWN
from tillbook.functions.dates import has_valid_time
from tillbook.functions.money import parse_money
from tillbook.functions.text import is_blank, concat_true_condition_names, strip
from tillbook.operators.joins import lookup_join
from tillbook.operators.keys import flag_key_conflicts, with_membership
from tillbook.operators.summaries import build_dimension, count_table_rows
from tillbook.schemas import (
    ARRIVAL_ORDER,
    ARRIVALS,
    CATEGORY_RULES,
    CUSTOMERS,
    FILE_KINDS,
    SPELLING_RULES,
    STAGING,
    STAR_TABLES,
    TEXT_WIDTHS,
    TRANSACTIONS,
    Table,
)
from tillbook.sources.outputs import OutputFolder
from tillbook.sources.tables import DataDir, read_table

# Customer attributes that are copied into each transaction when it is posted.
DENORMALIZED_COLUMNS = ["customer_name", "account_type"]


def _null_checks(table: Table) -> dict[str, Column]:
    return {f"null_{name}": isnull(name) for name in table.required}


def constraint_audit(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Count the incoming rows that would violate each fact table constraint.

    Writes `offending_rows`, with one row per incoming row and failed check. When rows share a
    transaction ID, all but the earliest count as duplicates.
    """
    arrivals = read_table(spark, data_dir, ARRIVALS)
    posted = read_table(spark, data_dir, TRANSACTIONS)
    customer_ids = read_table(spark, data_dir, CUSTOMERS).select("customer_id")
    key_checks = {
        "repeated_key": col("is_repeat"),
        "key_already_posted": col("is_stored"),
    }
    row_checks = {
        **_null_checks(TRANSACTIONS),
        "unknown_customer": expr("customer_id IS NOT NULL AND NOT known"),
    }

    def find_violations(df: DataFrame, checks: dict[str, Column]) -> DataFrame:
        failed_check = explode(split(concat_true_condition_names(checks), ","))
        return df.filter(reduce(or_, checks.values())).select(
            *ARRIVALS.columns, failed_check.alias("check_name")
        )

    key_flags_df = flag_key_conflicts(arrivals, posted, "transaction_id", ARRIVAL_ORDER)
    row_flags_df = with_membership(arrivals, "customer_id", customer_ids, "known")
    outputs = OutputFolder(spark, output_dir, "constraint_audit")
    violations = outputs.table("offending_rows").replace(
        find_violations(key_flags_df, key_checks).union(
            find_violations(row_flags_df, row_checks)
        )
    )

    counts = violations.groupBy("check_name").agg(count("*").alias("bad_rows"))
    return (
        build_dimension(spark, "check_name", [*row_checks, *key_checks])
        .join(counts, "check_name", "left")
        .fillna(0)
        .withColumn("passed", col("bad_rows") == 0)
    )


def table_row_counts(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count rows in the three star schema tables and the staging table for post-load validation."""
    tables = {
        table.name: read_table(spark, data_dir, table) for table in FILE_KINDS.values()
    }
    return count_table_rows(**tables).unpivot([], None, "table_name", "row_count")


def star_schema_audit(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Check the star schema tables against their not-null, primary and foreign key constraints.

    Unlike a database, Parquet doesn't enforce constraints, so data from other writers needs this.
    """

    def audit_table(table: Table) -> DataFrame:
        df = read_table(spark, data_dir, table)
        null_checks = _null_checks(table)
        results = [
            df.agg(
                *(
                    count_if(is_null).alias(name)
                    for name, is_null in null_checks.items()
                )
            ),
            df.agg(
                (count(table.key) - count_distinct(table.key)).alias("repeated_key")
            ),
        ]
        if table.parent:
            fk = table.parent.key
            fk_counts = df.dropna(subset=fk).groupBy(fk).count()
            orphans = fk_counts.join(
                read_table(spark, data_dir, table.parent), fk, "left_anti"
            )
            results.append(
                orphans.agg(zeroifnull(F.sum("count")).alias(f"unknown_{fk}"))
            )
        counts = (
            result.unpivot([], None, "check_name", "bad_rows") for result in results
        )
        return reduce(DataFrame.union, counts).select(
            lit(table.name).alias("table_name"), "*"
        )

    report = reduce(DataFrame.union, map(audit_table, STAR_TABLES.values()))
    return report.withColumn("passed", col("bad_rows") == 0)


def allowed_value_violations(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count each incoming value that has no exact match among its column's allowed values."""
    rules = read_table(spark, data_dir, SPELLING_RULES)
    extra_values = {
        name: [default] for name, default in SPELLING_FIELD_DEFAULTS.items() if default
    }
    extra_values["transaction_type"] = TRANSACTION_TYPES
    allowed = rules.selectExpr("field_name", "canonical AS bad_value")
    for name, values in extra_values.items():
        allowed = allowed.union(
            build_dimension(spark, "value", values).select(lit(name), "value")
        )
    return (
        read_table(spark, data_dir, ARRIVALS)
        .unpivot(
            [],
            [*SPELLING_FIELD_DEFAULTS, "transaction_type"],
            "field_name",
            "bad_value",
        )
        .filter("bad_value IS NOT NULL")
        .groupBy("field_name", "bad_value")
        .agg(count("*").alias("row_count"))
        .join(allowed, ["field_name", "bad_value"], "left_anti")
    )


def unfit_value_audit(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List raw values that are still too long or invalid for the fact table after cleaning.

    Cleaning keeps pasted notes and malformed times, and Parquet stores them. A database that
    imports the table would truncate them or reject the row.
    """
    too_long = {name: length(name) > width for name, width in TEXT_WIDTHS.items()}
    error_codes = {
        name: when(condition, "too_long") for name, condition in too_long.items()
    }
    error_codes["transaction_time"] = when(~has_valid_time(), "not_a_time")

    def check_field(name: str) -> Column:
        field = lit(name).alias("field_name")
        value = col(name).alias("cleaned_value")
        return struct(field, value, error_codes[name].alias("fault"))

    violations = F.filter(
        array(*map(check_field, error_codes)), lambda x: x.fault.isNotNull()
    )
    return (
        standardise(
            read_table(spark, data_dir, STAGING), read_spelling_rules(spark, data_dir)
        )
        .select("transaction_id", inline_outer(violations))
        .filter("fault IS NOT NULL")
        .groupBy("transaction_id", "field_name", "cleaned_value", "fault")
        .agg(count("*").alias("row_count"))
    )


def category_rule_violations(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List the posted transactions whose type or payment mode violates their category's rules.

    A null type or an unknown mode is not evidence of a violation, so neither is reported.
    """
    rules = read_table(spark, data_dir, CATEGORY_RULES)
    transactions = read_table(spark, data_dir, TRANSACTIONS).select(
        "transaction_id", "category", "transaction_type", "payment_mode"
    )
    wrong_mode = f"payment_mode <> '{UNKNOWN}' AND NOT array_contains(payment_modes, payment_mode)"
    expectations = rules.withColumnRenamed("transaction_type", "expected_type")
    return (
        lookup_join(transactions, expectations, ["category"], "inner")
        .selectExpr(
            *transactions.columns,
            "expected_type",
            "coalesce(transaction_type <> expected_type, false) AS wrong_type",
            f"coalesce({wrong_mode}, false) AS wrong_mode",
        )
        .filter("wrong_type OR wrong_mode")
    )


def master_data_drift(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find the names and account types in transactions that differ from the customer master."""
    master = read_table(spark, data_dir, CUSTOMERS).select(
        "customer_id", struct(*DENORMALIZED_COLUMNS).alias("master")
    )
    stack_args = ", ".join(
        f"'{name}', {name}, master.{name}" for name in DENORMALIZED_COLUMNS
    )
    diff_cols = ["field_name", "recorded_value", "master_value"]
    return (
        read_table(spark, data_dir, TRANSACTIONS)
        .groupBy("customer_id", *DENORMALIZED_COLUMNS)
        .agg(
            count("*").alias("row_count"),
            F.min("transaction_date").alias("first_date"),
            F.max("transaction_date").alias("last_date"),
        )
        .join(master, "customer_id")
        .select(
            "*",
            expr(f"stack({len(DENORMALIZED_COLUMNS)}, {stack_args})").alias(*diff_cols),
        )
        .filter("recorded_value <> master_value")
        .groupBy("customer_id", *diff_cols)
        .agg(
            F.sum("row_count").alias("row_count"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
    )


def staging_fact_reconciliation(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Report whether each staged transaction ID is new or posted, and whether the amounts match."""
    posted = read_table(spark, data_dir, TRANSACTIONS).selectExpr(
        "transaction_id", "amount AS posted_amount", "true AS posted"
    )
    outcome_sql = """
        CASE WHEN posted IS NULL THEN 'new'
             WHEN posted_amount IS NULL OR least_amount IS NULL THEN 'no_amount'
             WHEN least_amount = posted_amount AND greatest_amount = posted_amount
                 THEN 'same_amount'
             ELSE 'amount_differs' END
    """
    return (
        read_table(spark, data_dir, STAGING)
        .filter(~is_blank("transaction_id"))
        .withColumns(
            {"transaction_id": strip("transaction_id"), "amount": parse_money("amount")}
        )
        .groupBy("transaction_id")
        .agg(
            count("*").alias("staging_rows"),
            F.min("amount").alias("least_amount"),
            F.max("amount").alias("greatest_amount"),
        )
        .join(posted, "transaction_id", "left")
        .withColumn("outcome", expr(outcome_sql))
        .drop("posted")
    )
