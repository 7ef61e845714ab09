"""Account balances recomputed from transactions, ignoring the balances recorded on them."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    expr,
    lead,
    lit,
    when,
    zeroifnull,
)

from tillbook.functions.banking import (
    POSTING_ORDER,
    TIME_ORDER,
    has_status,
    is_inflow,
    is_not_outlier,
    affects_balance,
    signed_amount,
)
from tillbook.functions.dates import format_month
from tillbook.functions.money import from_cents, null_to_zero, to_cents
from tillbook.operators.ledger import compute_balances_with_floor
from tillbook.operators.ordered import with_running_totals
from tillbook.reports.tallies import count_from_aggregates
from tillbook.schemas import CUSTOMERS, TOTAL, TRANSACTIONS
from tillbook.sources.tables import DataDir, read_table, read_transactions

# Minimum allowed balance per account type; other types default to 0.
BALANCE_FLOORS = {"Savings": 500, "Current": -10_000}


def running_balance(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute each customer's running total of inflow minus outflow per successful transaction.

    The total starts at 0. Transactions in the same second all get the total after the last of them.
    """
    return timed_running_balance(spark, data_dir).drop("transaction_time")


def timed_running_balance(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the `running_balance` report with its `transaction_time` ordering column."""
    df = read_table(spark, data_dir, TRANSACTIONS).filter(affects_balance())
    return with_running_totals(
        df.select(
            "transaction_id", "customer_id", *TIME_ORDER, "transaction_type", "amount"
        ),
        ["customer_id"],
        TIME_ORDER,
        {"running_balance": signed_amount()},
        row_count=count_from_aggregates(data_dir, affects_balance()),
    )


def overdraft_ledger(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Replay each account's transactions from its opening balance, enforcing its balance floor.

    Only successful transactions are applied. One that would leave the balance below the floor is
    declined: it is marked 'Failed' and the balance is unchanged.
    """
    balance_floor = coalesce(
        *(
            when(col("account_type") == name, floor)
            for name, floor in BALANCE_FLOORS.items()
        ),
        lit(0),
    )
    accounts = read_table(spark, data_dir, CUSTOMERS).select(
        "customer_id",
        to_cents(col("opening_balance")).alias("opening"),
        to_cents(balance_floor).alias("floor"),
    )
    change_cents = zeroifnull(when(has_status("Success"), to_cents(signed_amount())))
    transactions = (
        read_table(spark, data_dir, TRANSACTIONS)
        .filter(is_not_outlier())
        .select("customer_id", *POSTING_ORDER, "status", change_cents.alias("change"))
    )
    is_declined = expr("refused AND status <=> 'Success'")
    return compute_balances_with_floor(transactions, accounts, POSTING_ORDER).select(
        "transaction_id",
        "customer_id",
        when(is_declined, "Failed").otherwise(col("status")).alias("ledger_status"),
        is_declined.alias("declined"),
        from_cents(col("balance")).alias("ledger_balance"),
    )


def monthly_statements(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Build a statement per customer for every month from their first to their last active month.

    The windows run over monthly aggregates, so partition size is bounded by the number of months.
    """
    accounts = read_table(spark, data_dir, CUSTOMERS).select(
        "customer_id", "opening_balance"
    )
    window = Window.partitionBy("customer_id").orderBy("month")
    fill_end_month = coalesce(add_months(lead("month").over(window), -1), col("month"))
    active_months = (
        read_transactions(spark, data_dir)
        .filter(affects_balance())
        .groupBy("customer_id", "month")
        .agg(
            count("*").alias("transactions"),
            null_to_zero(F.sum(when(is_inflow(), col("amount")))).alias("inflow"),
            null_to_zero(F.sum(signed_amount())).alias("net"),
        )
        .join(accounts, "customer_id")
        .withColumn("closing", col("opening_balance") + F.sum("net").over(window))
        .withColumn("quiet_until", fill_end_month)
    )
    # Forward-fill each active month's closing balance into the inactive months that follow it.
    all_months = active_months.selectExpr(
        "*", "explode(sequence(month, quiet_until, interval 1 month)) AS shown"
    ).selectExpr(
        "customer_id",
        "shown",
        "closing",
        *(
            f"if(shown = month, {name}, 0) AS {name}"
            for name in ("transactions", "inflow", "net")
        ),
    )
    return all_months.select(
        "customer_id",
        format_month("shown").alias("month"),
        col("transactions").alias("transaction_count"),
        expr("closing - net").cast(TOTAL).alias("month_opening"),
        col("inflow").cast(TOTAL).alias("money_in"),
        expr("inflow - net").cast(TOTAL).alias("money_out"),
        col("closing").cast(TOTAL).alias("month_closing"),
    )
