"""Detect groups that are too large for one task and range-partition them into ordered slices.

A small sample is used only to choose the slice boundaries. Every row is still processed, and the
operators built on this module return the same result for any choice of boundaries.
"""

from __future__ import annotations

import json
import logging
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    expr,
    from_json,
    get,
    lit,
    struct,
    try_element_at,
    when,
)
from pyspark.sql.types import ArrayType

from tillbook.session import SLICE_ROWS

log = logging.getLogger(__name__)

SLICE_COLUMN = "_slice"

# Approximate cap on the number of slices; slice size grows with the input to stay within it. This
# bounds the sample and every table with one row per slice.
MAX_SLICES = 16_384
SAMPLES_PER_SLICE = 20


def _hash_sql(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(keys) or 0})"


def group_hash(keys: Sequence[str]) -> Column:
    """Hash the group keys. Collisions are harmless: colliding groups just share slice boundaries.

    Placing the hash before the keys also speeds up sorting by group. Spark's prefix comparison uses
    the first eight bytes of the first sort key, which are identical for ids such as CUST10000123.
    """
    return expr(_hash_sql(keys))


def _position(keys: Sequence[str], order_by: Sequence[str]) -> Column:
    return struct(group_hash(keys).alias("_group"), *order_by)


def is_boundary_slice() -> Column:
    """Return whether a row is in a boundary slice, which holds exactly the rows equal to a boundary."""
    return expr(f"{SLICE_COLUMN} > 0 AND {SLICE_COLUMN} % 2 = 0")


@dataclass(frozen=True)
class SkewedGroups:
    """The skewed groups of a table and their sorted slice boundaries (`cuts`)."""

    keys: Sequence[str]
    order: Sequence[str]
    cuts: Column
    cuts_per_group: Counter[int]
    slice_rows: int

    def contain_row(self) -> Column:
        hashes = ", ".join(f"{key_hash}L" for key_hash in self.cuts_per_group)
        return expr(f"{_hash_sql(self.keys)} IN ({hashes})")

    def with_slices(self, df: DataFrame) -> DataFrame:
        """Add a slice id: 0 for non-skewed groups, and increasing in sort order for skewed ones.

        Rows between two boundaries get an odd id, and rows equal to a boundary get an even id.
        """
        sort_key = col("_position")
        strides = [
            1 << bit
            for bit in reversed(range(self.cuts_per_group.total().bit_length()))
        ]

        def advance_index(index: Column, stride: Column) -> Column:
            is_past_boundary = try_element_at(self.cuts, index + stride) < sort_key
            return when(is_past_boundary, index + stride).otherwise(index)

        def to_slice_id(index: Column) -> Column:
            return (
                2 * index + 1 + get(self.cuts, index).eqNullSafe(sort_key).cast("int")
            )

        binary_search = aggregate(lit(strides), lit(0), advance_index, to_slice_id)
        skewed_sort_key = when(self.contain_row(), _position(self.keys, self.order))
        return (
            df.withColumn("_position", skewed_sort_key)
            .withColumn(
                SLICE_COLUMN, when(sort_key.isNull(), 0).otherwise(binary_search)
            )
            .drop("_position")
        )

    def hot_slices(self, df: DataFrame) -> DataFrame:
        """Return only the rows in skewed groups, with their slice ids."""
        return self.with_slices(df.filter(self.contain_row()))


def find_skewed_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = (),
    row_count: int | None = None,
) -> SkewedGroups | None:
    """Return the groups that span more than one slice, or None if there are none.

    This counts the rows, unless `row_count` is given, and then samples the key and sort columns,
    so `df` should be a filtered scan or a materialized table.
    """
    if row_count is None:
        row_count = df.count()
    slice_rows = max(SLICE_ROWS.value(df.sparkSession), row_count // MAX_SLICES)
    if row_count <= slice_rows:
        return None

    step = min(SAMPLES_PER_SLICE, slice_rows)
    # PySpark ignores the seed unless `fraction` is also passed by keyword.
    sample_df = df.sample(fraction=step / slice_rows, seed=1)
    sort_keys_df = sample_df.select(_position(keys, order_by).alias("at"))
    # Every `step`-th sampled sort key is a boundary if the key one step earlier is in the same group.
    boundaries_json = (
        sort_keys_df.selectExpr("sort_array(collect_list(at)) AS seen")
        .selectExpr(
            f"to_json(filter(seen, (at, i) -> i % {step} = 0"
            f" AND at._group = get(seen, i - {step})._group))"
        )
        .first()[0]
    )
    boundary_counts = Counter(
        boundary["_group"] for boundary in json.loads(boundaries_json)
    )
    if not boundary_counts:
        return None
    log.info("Splitting %d hot groups by %s", len(boundary_counts), list(keys))
    boundaries = from_json(
        lit(boundaries_json), ArrayType(sort_keys_df.schema["at"].dataType)
    )
    return SkewedGroups(keys, order_by, boundaries, boundary_counts, slice_rows)
