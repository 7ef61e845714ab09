"""Streaming aggregates that handle duplicates, settlements and corrections arriving in any order.

Each job runs two flows. The first appends the required columns to a log, deduplicating hot keys to
one row per batch where possible. The second streams from the log and tracks each transaction in
keyed state, so a batch processes only its own ids without scanning the history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    struct,
    when,
    zeroifnull,
)

from tillbook.cleaning.admission import get_valid_arrivals, validate_arrivals
from tillbook.functions.banking import (
    has_status,
    is_spend,
    is_not_outlier,
    affects_balance,
    signed_amount,
)
from tillbook.functions.dates import format_month
from tillbook.functions.money import null_to_zero
from tillbook.operators.dedup import last_per_key
from tillbook.operators.incremental import (
    SPEND_MEASURES_SCHEMA,
    compute_spend_deltas,
    apply_spend_deltas,
)
from tillbook.operators.joins import lookup_join
from tillbook.schemas import ARRIVAL_ORDER, ARRIVALS, CUSTOMERS, TRANSACTIONS
from tillbook.sources.outputs import OutputFolder, OutputTable
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import DataDir, read_table, fingerprint_tables
from tillbook.streaming.changes import MergeOnReadTable
from tillbook.streaming.runner import (
    Flow,
    read_table_stream,
    read_stream,
    run_flows,
    compute_version_changes,
)

_VERSION_KEY = ["transaction_id", *ARRIVAL_ORDER]

_BALANCE_MEASURES = ["balance", "pending_count", "pending_amount"]
_BALANCES_SCHEMA = """
    customer_id string, balance decimal(22,2), pending_count long, pending_amount decimal(22,2)
"""
_BALANCE_VERSIONS_SCHEMA = """
    transaction_id string, received_at timestamp_ntz, arrival_id long, customer_id string,
    balance decimal(12,2), pending_count int, pending_amount decimal(12,2)
"""
_PENDING_PAYMENTS_SCHEMA = """
    transaction_id string, payment_mode string, pending_at timestamp_ntz, outcome string,
    settled_at timestamp_ntz, wait_seconds long, arrivals long
"""


def stream_monthly_spend(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain `monthly_spend` by category, using the latest version of each transaction.

    A correction retracts the previous version's contribution, even from another month or category.
    """
    stream = (
        read_stream(spark, data_dir, ARRIVALS, files_per_batch)
        .filter("transaction_id IS NOT NULL AND transaction_date IS NOT NULL")
        .fillna(dict(TRANSACTIONS.defaults))
        .withColumn("is_spend", is_spend())
        .select(*_VERSION_KEY, "transaction_date", "category", "amount", "is_spend")
    )
    outputs = OutputFolder(spark, output_dir, "stream_monthly_spend")
    history = outputs.log("spend_versions", stream.schema)
    totals = outputs.table(
        "monthly_spend", f"month string, category string, {SPEND_MEASURES_SCHEMA}"
    )

    def append_versions(arrivals: DataFrame, tag: str) -> None:
        history.append(last_per_key(arrivals, "transaction_id", ARRIVAL_ORDER), tag)

    def update_totals(changes: DataFrame, tag: str) -> None:
        spend = changes.filter("is_spend").withColumn(
            "month", format_month("transaction_date")
        )
        totals.advance(
            apply_spend_deltas(
                totals.read(), compute_spend_deltas(spend, "month", "category")
            ),
            tag,
        )

    run_flows(
        outputs,
        interval,
        Flow("versions", stream, append_versions),
        Flow(
            "spend",
            compute_version_changes(read_table_stream(history)),
            update_totals,
            stateful=True,
            logs=[history],
        ),
    )
    return totals.read().drop("amount_count")


def _compute_balance_deltas(versions: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Compute each transaction version's contribution to its customer's balances."""
    is_pending = has_status("Pending") & is_not_outlier()
    return versions.select(
        *passthrough_cols,
        "customer_id",
        when(affects_balance(), signed_amount()).alias("balance"),
        when(is_pending, 1).alias("pending_count"),
        when(is_pending, col("amount")).alias("pending_amount"),
    )


def _sum_by_customer(effects: DataFrame) -> DataFrame:
    return effects.groupBy("customer_id").agg(
        null_to_zero(F.sum("balance")).alias("balance"),
        zeroifnull(F.sum("pending_count")).alias("pending_count"),
        null_to_zero(F.sum("pending_amount")).alias("pending_amount"),
    )


def stream_customer_balances(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain `customer_balances`, including each customer's pending count and amount.

    Balances are initialized from the opening balances and posted transactions. Each valid arrival
    then supersedes the posted or previous version of its transaction. Small batches append deltas,
    so consumers reading the table's files directly must sum by `customer_id`. If the customers or
    posted transactions have changed since the last run, the state is rebuilt from them and the log.
    """
    customers = read_table(spark, data_dir, CUSTOMERS)
    fingerprint = fingerprint_tables(spark, data_dir, CUSTOMERS, TRANSACTIONS)
    outputs = OutputFolder(spark, output_dir, "stream_customer_balances")
    history = outputs.log("balance_versions", _BALANCE_VERSIONS_SCHEMA)
    balances = MergeOnReadTable(
        outputs.table("customer_balances", _BALANCES_SCHEMA), _sum_by_customer
    )

    posted_log = outputs.log("posted_effects", _BALANCE_VERSIONS_SCHEMA)
    posted_deltas = _compute_balance_deltas(
        read_table(spark, data_dir, TRANSACTIONS), "transaction_id"
    )
    posted_log.replace(
        posted_deltas.dropna(how="all", subset=_BALANCE_MEASURES), fingerprint
    )
    flow_name = f"{fingerprint}_balances"

    def append_versions(arrivals: DataFrame, tag: str) -> None:
        versions = _compute_balance_deltas(
            get_valid_arrivals(validate_arrivals(arrivals, customers)), *_VERSION_KEY
        )
        history.append(last_per_key(versions, "transaction_id", ARRIVAL_ORDER), tag)

    def update_balances(changes: DataFrame, tag: str) -> None:
        deltas = changes.selectExpr(
            "customer_id", *(f"sign * {n} AS {n}" for n in _BALANCE_MEASURES)
        )
        if tag == f"{flow_name}_0":
            opening_balances = customers.selectExpr(
                "customer_id", "opening_balance AS balance"
            )
            initial_entries = deltas.unionByName(
                opening_balances, allowMissingColumns=True
            )
            balances.stored.replace(_sum_by_customer(initial_entries), tag)
        else:
            balances.add(_sum_by_customer(deltas), tag)

    unused_cols = [
        "transaction_time",
        "category",
        "balance_after_transaction",
        "city",
        "payment_mode",
    ]
    stream = read_stream(spark, data_dir, ARRIVALS, files_per_batch).drop(*unused_cols)
    changes = compute_version_changes(
        read_table_stream(posted_log).union(read_table_stream(history))
    )
    run_flows(
        outputs,
        interval,
        Flow("versions", stream, append_versions),
        Flow(
            flow_name,
            changes,
            update_balances,
            stateful=True,
            logs=[posted_log, history],
        ),
    )
    return balances.read()


def _summarize_pending_payments(statuses: DataFrame) -> DataFrame:
    """Aggregate the arrivals of each transaction that was ever pending.

    `start` is the earliest pending arrival; `first` and `last` are the earliest and latest
    non-pending arrivals.
    """
    is_pending = has_status("Pending")
    settlement = when(~is_pending, struct(*ARRIVAL_ORDER, "status"))
    return (
        statuses.groupBy("transaction_id")
        .agg(
            F.min(when(is_pending, struct(*ARRIVAL_ORDER, "payment_mode"))).alias(
                "start"
            ),
            F.min(settlement).alias("first"),
            F.max(settlement).alias("last"),
            count(settlement).alias("settlings"),
            count("*").alias("arrivals"),
        )
        .filter("start IS NOT NULL")
    )


def _find_settlements(payments: DataFrame, history: OutputTable) -> DataFrame:
    """Match each payment to its first non-pending arrival after `start`.

    The match is `first` or `last`, unless `start` falls between them and there are three or more
    non-pending arrivals. The history is searched only for these rare ids, which keeps the state
    size per id constant regardless of the number of arrivals.
    """
    start = col("start").dropFields("payment_mode")

    def keep_if_after_start(arrival: Column) -> Column:
        return when(arrival.dropFields("status") > start, arrival)

    first = keep_if_after_start(col("first"))
    last = keep_if_after_start(col("last"))
    is_ambiguous = first.isNull() & last.isNotNull() & (col("settlings") > 2)
    payment_cols = ["transaction_id", "start", "arrivals"]
    resolved = payments.filter(~is_ambiguous).select(
        *payment_cols, coalesce(first, last).alias("settlement")
    )
    if not (ambiguous := payments.filter(is_ambiguous).select(*payment_cols)).isEmpty():
        settlements = history.read().filter(~has_status("Pending"))
        candidates = lookup_join(
            settlements, materialize(ambiguous), ["transaction_id"], "inner"
        ).groupBy(*payment_cols)
        resolved = resolved.union(
            candidates.agg(F.min(keep_if_after_start(struct(*ARRIVAL_ORDER, "status"))))
        )
    return resolved.selectExpr(
        "transaction_id",
        "start.payment_mode",
        "start.received_at AS pending_at",
        "coalesce(settlement.status, 'Open') AS outcome",
        "settlement.received_at AS settled_at",
        "CAST(settlement.received_at - start.received_at AS long) AS wait_seconds",
        "arrivals",
    )


def stream_pending_settlement(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain `pending_payments`: when each payment became pending, and how and when it settled.

    A settlement is matched even if it is read before its pending event. Small batches append the
    updated payments, so consumers reading the table's files directly must take the row with the
    highest `arrivals` for each id.
    """
    stream = (
        read_stream(spark, data_dir, ARRIVALS, files_per_batch)
        .filter(
            isnotnull("transaction_id") & has_status("Pending", "Success", "Failed")
        )
        .select(*_VERSION_KEY, "status", "payment_mode")
    )
    outputs = OutputFolder(spark, output_dir, "stream_pending_settlement")
    history = outputs.log("status_history", stream.schema)
    payments = MergeOnReadTable(
        outputs.table("pending_payments", _PENDING_PAYMENTS_SCHEMA),
        lambda df: last_per_key(df, "transaction_id", ["arrivals"]),
    )

    def upsert_payments(payment_updates: DataFrame, tag: str) -> None:
        payments.add(_find_settlements(payment_updates, history), tag)

    payment_updates = _summarize_pending_payments(read_table_stream(history))
    run_flows(
        outputs,
        interval,
        Flow("statuses", stream, history.append),
        Flow(
            "payments", payment_updates, upsert_payments, stateful=True, logs=[history]
        ),
    )
    return payments.read().drop("arrivals")
