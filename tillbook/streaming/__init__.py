"""Structured Streaming jobs that process files landing in a table's directory.

By default, a job processes all available files, stops and returns its table. Rerun it with the same
`output_dir` to process new files. With a trigger `interval`, such as "1 minute", it keeps running.
`files_per_batch` splits a backlog into smaller micro-batches.
"""

from tillbook.streaming.books import (
    stream_customer_balances,
    stream_monthly_spend,
    stream_pending_settlement,
)
from tillbook.streaming.ingest import (
    stream_clean_staging,
    stream_csv_ingest,
    stream_insert_ignore,
)
from tillbook.streaming.monitors import (
    stream_hourly_failure_rate,
    stream_outlier_alerts,
    stream_quality_monitor,
)

__all__ = [
    "stream_clean_staging",
    "stream_csv_ingest",
    "stream_customer_balances",
    "stream_hourly_failure_rate",
    "stream_insert_ignore",
    "stream_monthly_spend",
    "stream_outlier_alerts",
    "stream_pending_settlement",
    "stream_quality_monitor",
]
