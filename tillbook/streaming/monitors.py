"""Monitor the arrival feed for data quality, failure rates and outlier amounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
)

from tillbook.functions.banking import has_status, exceeds_outlier_limit
from tillbook.functions.dates import (
    has_valid_time,
    transaction_epoch_seconds,
    epoch_seconds_to_timestamp,
)
from tillbook.operators.dedup import first_per_key
from tillbook.operators.joins import lookup_join
from tillbook.operators.keys import with_membership
from tillbook.reports.customers import read_customers_with_region
from tillbook.schemas import ARRIVAL_ORDER, ARRIVALS, CUSTOMERS, TRANSACTIONS
from tillbook.sources.outputs import OutputFolder
from tillbook.sources.tables import DataDir, read_table
from tillbook.streaming.runner import (
    Flow,
    track_earliest_arrivals,
    deduplicate_stream,
    read_stream,
    run_flows,
)

_DAILY_QUALITY_SCHEMA = (
    "received_day date, arrival_count long, missing_required long, unknown_customer long,"
    " missing_amount long, late_count long, max_days_late int"
)
_HOURLY_RATES_SCHEMA = (
    "hour_start timestamp_ntz, payment_mode string, event_count long, failed_count long,"
    " pending_count long, failed_rate double"
)
_ALERTS_SCHEMA = (
    "transaction_id string, arrival_id long, received_at timestamp_ntz, customer_id string,"
    " amount decimal(12,2), branch_code string, region string"
)


def _aggregate_daily_quality(arrivals: DataFrame, customer_ids: DataFrame) -> DataFrame:
    required_cols = [
        name for name in TRANSACTIONS.required if name not in TRANSACTIONS.defaults
    ]
    is_incomplete = expr(" OR ".join(f"{name} IS NULL" for name in required_cols))
    received_day = col("received_at").cast("date")
    days_late = datediff(received_day, "transaction_date")
    return (
        with_membership(arrivals, "customer_id", customer_ids, "known")
        .groupBy(received_day.alias("received_day"))
        .agg(
            count("*").alias("arrival_count"),
            count_if(is_incomplete).alias("missing_required"),
            count_if(isnotnull("customer_id") & ~col("known")).alias(
                "unknown_customer"
            ),
            count_if(isnull("amount")).alias("missing_amount"),
            count_if(days_late > 1).alias("late_count"),
            F.max(days_late).alias("max_days_late"),
        )
    )


def stream_quality_monitor(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain `daily_quality`: incomplete rows, unknown customers, missing amounts and late rows.

    Every arrival is counted on the day it was received. It is late if its transaction date is more
    than one day earlier.
    """
    outputs = OutputFolder(spark, output_dir, "stream_quality_monitor")
    daily_quality = outputs.table("daily_quality", _DAILY_QUALITY_SCHEMA)

    def update_metrics(arrivals: DataFrame, tag: str) -> None:
        customer_ids = read_table(spark, data_dir, CUSTOMERS).select("customer_id")
        metrics = daily_quality.read().unionByName(
            _aggregate_daily_quality(arrivals, customer_ids)
        )
        count_cols = metrics.drop("received_day", "max_days_late").columns
        merged = metrics.groupBy("received_day").agg(
            *(F.sum(name).alias(name) for name in count_cols),
            F.max("max_days_late").alias("max_days_late"),
        )
        daily_quality.advance(merged, tag)

    input_cols = ["received_at", "amount", *TRANSACTIONS.required]
    stream = read_stream(spark, data_dir, ARRIVALS, files_per_batch).select(*input_cols)
    run_flows(outputs, interval, Flow("quality", stream, update_metrics))
    return daily_quality.read()


def stream_hourly_failure_rate(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
    late_after_hours: int = 24,
) -> DataFrame:
    """Maintain `hourly_failure_rates`: failed and pending events per hour and payment mode.

    Duplicate arrivals count as one event. Lateness is based on each row's own delay rather than a
    watermark, so the result is independent of batching. Late rows are written to `late_arrivals`.
    """
    outputs = OutputFolder(spark, output_dir, "stream_hourly_failure_rate")
    hourly_rates = outputs.table("hourly_failure_rates", _HOURLY_RATES_SCHEMA)

    def update_rates(events: DataFrame, tag: str) -> None:
        increments = events.select(
            epoch_seconds_to_timestamp(expr("moment - pmod(moment, 3600)")).alias(
                "hour_start"
            ),
            "payment_mode",
            lit(1).alias("event_count"),
            when(has_status("Failed"), 1).otherwise(0).alias("failed_count"),
            when(has_status("Pending"), 1).otherwise(0).alias("pending_count"),
        )
        rates = (
            increments.union(hourly_rates.read().select(*increments.columns))
            .groupBy("hour_start", "payment_mode")
            .agg(*(F.sum(name).alias(name) for name in increments.columns[2:]))
            .withColumn("failed_rate", expr("failed_count / event_count"))
        )
        hourly_rates.advance(rates, tag)

    arrivals = (
        read_stream(spark, data_dir, ARRIVALS, files_per_batch)
        .filter("transaction_id IS NOT NULL AND transaction_date IS NOT NULL")
        .filter(has_valid_time())
        .withColumn("moment", transaction_epoch_seconds())
    )
    is_late = col("received_at") > epoch_seconds_to_timestamp(
        col("moment") + late_after_hours * 3600
    )
    events = arrivals.filter(~is_late).select(
        "transaction_id", "moment", "payment_mode", "status"
    )
    run_flows(
        outputs,
        interval,
        Flow("events", deduplicate_stream(events), update_rates, stateful=True),
        Flow(
            "late",
            arrivals.filter(is_late).drop("moment"),
            outputs.table("late_arrivals").append,
        ),
    )
    return hourly_rates.read()


def stream_outlier_alerts(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Append one alert to `outlier_alerts` per transaction whose amount exceeds the outlier limit.

    Alerts include the customer's branch and region when known. Duplicates do not raise a second
    alert, and corrections do not retract one. If an earlier arrival lands after the one that raised
    the alert, the alert is updated with its details and recorded in `amended_alerts`.
    """
    outputs = OutputFolder(spark, output_dir, "stream_outlier_alerts")
    alerts = outputs.table("outlier_alerts", _ALERTS_SCHEMA)

    def write_alerts(outliers: DataFrame, tag: str) -> None:
        customers = read_customers_with_region(spark, data_dir)
        branch_lookup = customers.select("customer_id", "branch_code", "region")
        enriched = lookup_join(outliers, branch_lookup, ["customer_id"])
        batch_alerts = enriched.select(*alerts.schema.names)
        if outliers.filter("is_correction").isEmpty():
            alerts.append(batch_alerts, tag)
        else:
            amended = enriched.filter("is_correction").select(*alerts.schema.names)
            outputs.table("amended_alerts").append(amended, tag)
            all_alerts = alerts.read().union(batch_alerts)
            alerts.advance(
                first_per_key(all_alerts, "transaction_id", ARRIVAL_ORDER), tag
            )

    stream = (
        read_stream(spark, data_dir, ARRIVALS, files_per_batch)
        .filter(isnotnull("transaction_id") & exceeds_outlier_limit(col("amount")))
        .select("transaction_id", *ARRIVAL_ORDER, "customer_id", "amount")
    )
    run_flows(
        outputs,
        interval,
        Flow("alerts", track_earliest_arrivals(stream), write_alerts, stateful=True),
    )
    return alerts.read()
