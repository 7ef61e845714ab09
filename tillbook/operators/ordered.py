"""Skew-aware ordered window functions that spread a large group across tasks.

Non-skewed groups use a plain window. A skewed group is range-partitioned into slices, the window
runs within each slice, and the carry-over between slices is computed from one aggregated row per
slice. That table is broadcast, since `skew.MAX_SLICES` bounds it regardless of input size.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    last,
    max_by,
    min_by,
    struct,
    when,
    xxhash64,
)

from tillbook.operators.joins import null_safe_join
from tillbook.operators.skew import (
    SLICE_COLUMN,
    find_skewed_groups,
    group_hash,
    is_boundary_slice,
)

_PRECEDING_ROWS_FRAME = (Window.unboundedPreceding, -1)


def _group_window(*keys: str) -> WindowSpec:
    return Window.partitionBy(group_hash(keys), *keys)


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    measures: Mapping[str, Column],
    row_count: int | None = None,
) -> DataFrame:
    """Add a per-group running total for each measure, including rows tied with the current row.

    Equivalent to `sum(measure) OVER (PARTITION BY keys ORDER BY order_by)`; `keys` may be empty.
    Passing `row_count` saves a scan; it is only used to size the slices.
    """
    skewed = find_skewed_groups(df, keys, order_by, row_count)
    if skewed is None:
        window = _group_window(*keys).orderBy(*order_by)
        return df.withColumns(
            {name: F.sum(expr).over(window) for name, expr in measures.items()}
        )

    # Any number of rows can tie on a slice boundary. Their running total comes entirely from the
    # per-slice offsets, so they can safely be salted across partitions.
    salt = when(is_boundary_slice(), xxhash64(*df.columns))
    slice_window = _group_window(*keys, SLICE_COLUMN, "_scatter").orderBy(*order_by)
    sliced_df = skewed.with_slices(df).withColumn("_scatter", salt)
    partial_df = sliced_df.withColumns(
        {
            name: F.sum(when(~is_boundary_slice(), expr)).over(slice_window)
            for name, expr in measures.items()
        }
    )

    offset_window = Window.partitionBy(*keys).orderBy(SLICE_COLUMN)

    def compute_offset(name: str) -> Column:
        prior_sum = F.sum(name).over(offset_window.rowsBetween(*_PRECEDING_ROWS_FRAME))
        return (
            when(is_boundary_slice(), F.sum(name).over(offset_window))
            .otherwise(prior_sum)
            .alias(name)
        )

    offsets_df = (
        skewed.hot_slices(df)
        .groupBy(*keys, SLICE_COLUMN)
        .agg(*(F.sum(expr).alias(name) for name, expr in measures.items()))
        .select(
            *keys,
            SLICE_COLUMN,
            struct(*map(compute_offset, measures)).alias("_carried"),
        )
    )

    def add_offset(name: str) -> Column:
        local_sum = col(name)
        offset = col(f"_carried.{name}")
        return coalesce(local_sum + offset, local_sum, offset).cast(
            partial_df.schema[name].dataType
        )

    joined_df = null_safe_join(
        partial_df, broadcast(offsets_df), [*keys, SLICE_COLUMN], "left"
    )
    return joined_df.select(
        *df.columns, *(add_offset(name).alias(name) for name in measures)
    )


def with_nearest_value(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    output_col: str,
    *,
    following: bool = False,
) -> DataFrame:
    """Add the nearest non-null `value` among the group's preceding (or following) rows.

    `order_by` must be unique within a group. For a value that is never null, such as a struct,
    this is equivalent to `lag` (or `lead`).
    """
    direction, edge_agg = (desc, min_by) if following else (asc, max_by)

    def find_nearest(
        column: Column, partition_cols: Sequence[str], sort_cols: Sequence[str]
    ) -> Column:
        window = _group_window(*partition_cols).orderBy(*map(direction, sort_cols))
        return last(column, ignorenulls=True).over(
            window.rowsBetween(*_PRECEDING_ROWS_FRAME)
        )

    skewed = find_skewed_groups(df, keys, order_by)
    if skewed is None:
        return df.withColumn(output_col, find_nearest(value, keys, order_by))

    partial_df = skewed.with_slices(df).withColumn(
        output_col, find_nearest(value, [*keys, SLICE_COLUMN], order_by)
    )
    carryover_df = (
        skewed.hot_slices(df)
        .groupBy(*keys, SLICE_COLUMN)
        .agg(edge_agg(value, when(value.isNotNull(), struct(*order_by))).alias("_edge"))
        .select(
            *keys,
            SLICE_COLUMN,
            find_nearest(col("_edge"), keys, [SLICE_COLUMN]).alias("_carried"),
        )
    )
    joined_df = null_safe_join(
        partial_df, broadcast(carryover_df), [*keys, SLICE_COLUMN], "left"
    )
    return joined_df.withColumn(output_col, coalesce(output_col, "_carried")).drop(
        "_carried", SLICE_COLUMN
    )
