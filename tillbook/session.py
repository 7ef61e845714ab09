"""Spark session defaults, library tuning settings and session utilities."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import copy_context
from dataclasses import dataclass
from threading import RLock
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class IntSetting:
    """An integer tuning setting that can be overridden in the session configuration."""

    key: str
    default: int

    def value(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum on-disk size, in bytes, for broadcasting a lookup table.
BROADCAST_BYTES = IntSetting("spark.tillbook.broadcastBytes", 16 * 1024 * 1024)
# Minimum rows per slice when splitting a skewed group.
SLICE_ROWS = IntSetting("spark.tillbook.sliceRows", 25_000)
# Number of an account's balance changes (8 bytes each) that a task replays per segment.
SEGMENT_ROWS = IntSetting("spark.tillbook.legRows", 2_000_000)
# On-disk bytes of a stream's log that each task loads into keyed state.
STATE_TASK_BYTES = IntSetting("spark.tillbook.stateTaskBytes", 4 * 1024 * 1024)
# Maximum number of concurrent steps per job.
MAX_STEPS = 32

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM doesn't JIT-compile larger methods, so Spark should split them up instead.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Jobs with many steps reuse more plans than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_settings_lock = RLock()


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings. Jobs also run in any other session."""
    options = {**SESSION_DEFAULTS, **(settings or {})}
    return SparkSession.builder.appName("tillbook").config(map=options).getOrCreate()


@contextmanager
def defaults(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any of `settings` that are not already set on the session."""
    with _settings_lock:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


@contextmanager
def at_least(spark: SparkSession, key: str, floor: int) -> Iterator[None]:
    """Temporarily raise a setting to `floor` if its current value is lower."""
    with _settings_lock, ExitStack() as stack:
        if int(original_value := spark.conf.get(key)) < floor:
            stack.callback(spark.conf.set, key, original_value)
            spark.conf.set(key, floor)
        yield


def create_literal_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame whose rows are embedded in the query plan.

    Unlike one created from a plain list, it needs no Spark job and has size statistics.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


@contextmanager
def side_by_side(
    spark: SparkSession,
) -> Iterator[Callable[[Callable[[], Any]], Future]]:
    """Yield a function that submits a step to a thread pool. Wait for all steps on exit."""
    with ThreadPoolExecutor(max_workers=MAX_STEPS) as pool:
        yield lambda step: pool.submit(
            copy_context().run, inheritable_thread_target(spark)(step)
        )


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so small ones don't leave the cluster idle."""
    with side_by_side(spark) as submit:
        futures = [submit(step) for step in steps]
        return [future.result() for future in futures]
