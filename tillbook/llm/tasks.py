"""Helpers for running NumPy and Arrow code inside Spark tasks with bounded memory."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

# Spark passes thousands of rows per batch, and intermediate arrays are many times larger than the
# input text, so batches are processed in slices of about this size. A single text is never split.
SLICE_BYTES = 2 * 1024 * 1024

ArrayFunction = Callable[[pa.Array], pa.Array]


class WorkerSingleton:
    """An object that is lazily created once per Python worker and reused across tasks."""

    def __init__(self, factory: Callable[[], Any]):
        sc = SparkSession.active().sparkContext
        self._slot = sc.broadcast({"recipe": cloudpickle.dumps(factory)})

    def get(self) -> Any:
        state = self._slot.value
        if "built" not in state:
            state["built"] = pickle.loads(state["recipe"])()
        return state["built"]


def iter_slices(values: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive slices of about SLICE_BYTES from a string or binary array without nulls."""
    end_offsets = np.cumsum(pc.binary_length(values).to_numpy(), dtype=np.int64)
    split_points = np.flatnonzero(np.diff(end_offsets // SLICE_BYTES)) + 1
    for start, stop in pairwise([0, *split_points.tolist(), len(values)]):
        yield values.slice(start, stop - start)


def coalesce_batches(
    batches: Iterator[pa.RecordBatch],
    min_size: int,
    size_fn: Callable[[pa.RecordBatch], int] = len,
) -> Iterator[pa.Table]:
    """Combine consecutive batches into tables of at least `min_size`; the last may be smaller."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        pending.append(batch)
        if sum(map(size_fn, pending)) >= min_size:
            yield pa.Table.from_batches(pending)
            pending = []
    if pending:
        yield pa.Table.from_batches(pending)


def map_slices(
    values: Column, factory: Callable[[], ArrayFunction], result_type: str
) -> Column:
    """Map each value to one result, using a function that `factory` creates once per worker."""
    singleton = WorkerSingleton(factory)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(singleton.get(), iter_slices(batch))
            pa.default_memory_pool().release_unused()

    return arrow_udf(apply, result_type)(values)


def map_texts(
    text: Column, factory: Callable[[], ArrayFunction], result_type: str
) -> Column:
    """Apply `map_slices` to a text column after replacing nulls and invalid UTF-8."""
    return map_slices(sanitize_text(text), factory, result_type)


def sanitize_text(text: Column) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(text.cast("string"), lit("")))


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
