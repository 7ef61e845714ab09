"""Customer and branch activity reports.

Facts are aggregated per customer before any join, so high-volume accounts don't skew the shuffle.
Every top-N report breaks ties by ID and is therefore deterministic.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bool_and,
    col,
    count,
    dense_rank,
    desc,
    expr,
    isnotnull,
    isnull,
    row_number,
    when,
    zeroifnull,
)

from tillbook.functions.banking import (
    OUTFLOW_TYPES,
    has_amount,
    is_inflow,
    is_spend,
    is_not_outlier,
    affects_balance,
    signed_amount,
)
from tillbook.functions.money import safe_divide, total
from tillbook.functions.text import concat_true_condition_names
from tillbook.operators.joins import lookup_join
from tillbook.operators.ordered import with_running_totals
from tillbook.operators.summaries import rank_top_n
from tillbook.reports.tallies import read_transaction_aggregates
from tillbook.schemas import BRANCHES, CUSTOMERS, TOTAL, TRANSACTIONS
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import DataDir, read_spend, read_table

CUSTOMER_ATTRIBUTES = ["gender", "city", "account_type", "region", "top_category"]


def read_customers_with_region(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Read the customer master with the branch's `region` (null for customers without a branch)."""
    regions = read_table(spark, data_dir, BRANCHES).select("branch_code", "region")
    return lookup_join(read_table(spark, data_dir, CUSTOMERS), regions, ["branch_code"])


def _spend_by(spend_df: DataFrame, *keys: str) -> DataFrame:
    return spend_df.groupBy(*keys).agg(total("amount").alias("total_spend"))


def spend_desc_order() -> list[Column]:
    return [desc("total_spend"), asc("customer_id")]


def top_customers_by_net_change(
    spark: SparkSession, data_dir: DataDir, top: int = 15
) -> DataFrame:
    """Report inflow, outflow and net change for the customers with the highest net change.

    Transfers reduce the net change but don't count as outflow, as their direction isn't recorded.
    Rows are grouped by customer ID and the name recorded on the transaction.
    """
    amount = col("amount")
    is_outflow = col("transaction_type").isin(OUTFLOW_TYPES)
    return (
        read_transaction_aggregates(spark, data_dir)
        .filter(affects_balance())
        .groupBy("customer_id", "customer_name")
        .agg(
            F.sum("transactions").alias("successful_transactions"),
            total(when(is_inflow(), amount).otherwise(0)).alias("total_inflow"),
            total(when(is_outflow, amount).otherwise(0)).alias("total_outflow"),
            total(signed_amount()).alias("net_change"),
        )
        .orderBy(desc("net_change"), "customer_id", "customer_name")
        .limit(top)
    )


def top_spender_ranks(
    spark: SparkSession, data_dir: DataDir, top: int = 10
) -> DataFrame:
    """Dense-rank the top spenders, grouped by customer ID and the name recorded on the transaction.

    A rank depends only on the preceding rows, so ranking after the limit gives the global ranks.
    """
    return (
        _spend_by(
            read_transaction_aggregates(spark, data_dir).filter(is_spend()),
            "customer_id",
            "customer_name",
        )
        .orderBy(*spend_desc_order(), "customer_name")
        .limit(top)
        .withColumn(
            "spend_rank", dense_rank().over(Window.orderBy(desc("total_spend")))
        )
    )


def top_customers_by_spend(
    spark: SparkSession, data_dir: DataDir, top: int = 10
) -> DataFrame:
    """Return the top spenders that have a branch, with their age, gender, city and region."""
    return (
        _spend_by(
            read_transaction_aggregates(spark, data_dir).filter(is_spend()),
            "customer_id",
        )
        .join(
            read_customers_with_region(spark, data_dir).dropna(subset="region"),
            "customer_id",
        )
        .select(
            "customer_id",
            "customer_name",
            "age",
            "gender",
            "city",
            "region",
            "total_spend",
        )
        .orderBy(*spend_desc_order())
        .limit(top)
    )


def busiest_customers(
    spark: SparkSession, data_dir: DataDir, top: int = 10
) -> DataFrame:
    """Return the top customers by transaction count, using 0 for those without transactions."""
    aggregates = read_transaction_aggregates(spark, data_dir)
    counts = aggregates.groupBy("customer_id").agg(F.sum("transactions").alias("count"))
    return (
        read_table(spark, data_dir, CUSTOMERS)
        .join(counts, "customer_id", "left")
        .select(
            "customer_id",
            "customer_name",
            zeroifnull("count").alias("transaction_count"),
        )
        .orderBy(desc("transaction_count"), "customer_id")
        .limit(top)
    )


def customers_without_transactions(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List the customers who have no transaction of any kind."""
    active_ids = (
        read_table(spark, data_dir, TRANSACTIONS).select("customer_id").distinct()
    )
    return (
        read_customers_with_region(spark, data_dir)
        .join(active_ids, "customer_id", "left_anti")
        .select(
            "customer_id",
            "customer_name",
            "account_type",
            "opening_balance",
            "branch_code",
            "region",
        )
    )


def branch_volume(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Report the count and total amount of non-outlier transactions by the customer's branch."""
    return (
        read_transaction_aggregates(spark, data_dir)
        .filter(is_not_outlier())
        .groupBy("customer_id")
        .agg(
            F.sum("transactions").alias("transactions"), total("amount").alias("amount")
        )
        .join(read_table(spark, data_dir, CUSTOMERS), "customer_id")
        .groupBy("branch_code")
        .agg(
            F.sum("transactions").alias("transaction_count"),
            total("amount").alias("total_amount"),
        )
        .join(read_table(spark, data_dir, BRANCHES), "branch_code")
        .select("branch_code", "city", "region", "transaction_count", "total_amount")
    )


def top_customers_per_branch(
    spark: SparkSession, data_dir: DataDir, top: int = 3
) -> DataFrame:
    """Return each branch's top spenders and their share of the branch's spend.

    Spark applies the row number filter in every task before the shuffle, so a large branch is
    never shuffled in full to a single partition.
    """
    spenders = _spend_by(
        read_spend(spark, data_dir).filter(has_amount()), "customer_id"
    ).join(
        read_table(spark, data_dir, CUSTOMERS).dropna(subset="branch_code"),
        "customer_id",
    )
    branch_totals = spenders.groupBy("branch_code").agg(
        F.sum("total_spend").alias("branch_spend")
    )
    branch_window = Window.partitionBy("branch_code").orderBy(*spend_desc_order())
    return (
        spenders.withColumn("spend_position", row_number().over(branch_window))
        .filter(col("spend_position") <= top)
        .join(branch_totals, "branch_code")
        .select(
            "branch_code",
            "spend_position",
            "customer_id",
            "customer_name",
            "total_spend",
            safe_divide(col("total_spend"), col("branch_spend")).alias("branch_share"),
        )
    )


def customer_spend_ranking(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Rank all spending customers, with their cumulative share to show spend concentration.

    Each distinct total gets one marker row, so a running count of markers is the dense rank. The
    running totals are computed in buckets, so no single task processes all customers.
    """
    spenders = _spend_by(
        read_spend(spark, data_dir).filter(has_amount()), "customer_id"
    )
    markers = spenders.select("total_spend").distinct()
    combined = materialize(spenders.unionByName(markers, allowMissingColumns=True))

    is_marker = isnull("customer_id")
    spend = when(~is_marker, col("total_spend"))
    exprs = {"spend_rank": is_marker.cast("long"), "so_far": spend}
    return (
        with_running_totals(
            combined.withColumn("rung", -col("total_spend")), [], ["rung"], exprs
        )
        .filter(~is_marker)
        .select(
            "customer_id",
            "total_spend",
            "spend_rank",
            col("so_far").cast(TOTAL).alias("cumulative_spend"),
            safe_divide(col("so_far"), combined.agg(F.sum(spend)).scalar()).alias(
                "cumulative_share"
            ),
        )
    )


def top_customer_traits(
    spark: SparkSession, data_dir: DataDir, top: int = 5
) -> DataFrame:
    """Profile the top spenders and list the attributes they all have in common."""
    top_cat_sql = (
        "min_by(category, struct(total_spend IS NULL, -total_spend, category))"
        " FILTER (WHERE category IS NOT NULL)"
    )
    spenders = (
        _spend_by(read_spend(spark, data_dir), "customer_id", "category")
        .groupBy("customer_id")
        .agg(
            total("total_spend").alias("total_spend"),
            expr(top_cat_sql).alias("top_category"),
        )
        .join(read_customers_with_region(spark, data_dir), "customer_id")
    )
    global_window = Window.partitionBy()
    shared_attr_checks = {
        attr: (F.min(attr).over(global_window) == F.max(attr).over(global_window))
        & bool_and(isnotnull(attr)).over(global_window)
        for attr in CUSTOMER_ATTRIBUTES
    }
    return rank_top_n(spenders, spend_desc_order(), top, "spend_position").select(
        "spend_position",
        "customer_id",
        "customer_name",
        "age",
        "gender",
        "city",
        "account_type",
        "region",
        "total_spend",
        "top_category",
        concat_true_condition_names(shared_attr_checks).alias("shared_traits"),
    )


def age_decade() -> Column:
    return expr("age - pmod(age, 10)")


def spend_by_demographic(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Report spend by category for each customer segment (account type, gender and age decade)."""
    segment_cols = ["account_type", "gender", "age_decade"]
    segment_spend = F.sum("total_spend").over(Window.partitionBy(*segment_cols))
    return (
        read_spend(spark, data_dir)
        .groupBy("customer_id", "category")
        .agg(count("*").alias("transactions"), total("amount").alias("spend"))
        .join(read_table(spark, data_dir, CUSTOMERS), "customer_id")
        .withColumn("age_decade", age_decade())
        .groupBy(*segment_cols, "category")
        .agg(
            count("*").alias("spender_count"),
            F.sum("transactions").alias("transaction_count"),
            total("spend").alias("total_spend"),
        )
        .withColumn("category_share", safe_divide(col("total_spend"), segment_spend))
    )
