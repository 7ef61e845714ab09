"""Sigma clipping: iteratively remove outlier amounts until none remain.

A group's retained amounts always form a contiguous range, so the rows don't need to be rescanned
on every iteration. Spark aggregates each group into a histogram of amount bands with their count,
sum and sum of squares, and a task narrows the range over that histogram using integer arithmetic.

The result is exact unless a clipping bound falls inside a band. In that case the pass still yields
estimates of all the bounds, and the next pass expands ("opens") the bands around them into one bin
per distinct amount. Two passes are usually enough, regardless of the row or iteration count.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit
from pyspark.sql.pandas.types import from_arrow_schema

from tillbook.functions.money import amount_band, from_cents, to_cents
from tillbook.operators.joins import lookup_join
from tillbook.schemas import MONEY
from tillbook.sources.scratch import materialize

# Number of extra bands to expand on each side of the band containing an estimated bound.
MARGIN = 3

_CLIP_RESULT_SCHEMA = pa.schema(
    {
        "label": pa.string(),
        "is_exact": pa.bool_(),
        "open_bands": pa.list_(pa.int64()),
        "removals": pa.int32(),
        "kept_count": pa.int64(),
        "removed_count": pa.int64(),
        "mean_amount": pa.float64(),
        "stddev_amount": pa.float64(),
        "largest": pa.int64(),
    }
)


def compute_sigma_clipped_stats(df: DataFrame, key: str, num_stddevs: int) -> DataFrame:
    """Compute sigma-clipped statistics of non-null amounts, grouped by the string column `key`.

    Each iteration removes all amounts strictly more than `num_stddevs` population standard
    deviations from the mean of those remaining. `rounds` counts the iterations that removed rows.
    """
    if num_stddevs < 1:
        raise ValueError("deviations must be at least 1")
    amount = col("amount")
    amounts_df = df.where(amount.isNotNull()).select(
        col(key).alias("label"),
        amount_band(amount).alias("band"),
        to_cents(amount).alias("cents"),
    )
    stats_df = materialize(
        _sigma_clip(
            _build_histogram(amounts_df.withColumn("is_open", lit(False))), num_stddevs
        )
    )
    while not stats_df.where("NOT is_exact").isEmpty():
        open_bands_df = stats_df.selectExpr(
            "label", "explode(open_bands) AS band", "true AS is_open"
        )
        stats_df = materialize(
            _sigma_clip(
                _build_histogram(
                    lookup_join(amounts_df, open_bands_df, ["label", "band"])
                ),
                num_stddevs,
            )
        )
    return stats_df.select(
        col("label").alias(key),
        col("removals").alias("rounds"),
        "kept_count",
        "removed_count",
        "mean_amount",
        "stddev_amount",
        from_cents(col("largest")).cast(MONEY).alias("max_kept"),
    )


def _build_histogram(amounts_df: DataFrame) -> DataFrame:
    """Aggregate into one bin per band, or one per distinct amount where `is_open` is true."""
    return amounts_df.groupBy(
        "label", "band", "is_open", expr("if(is_open, cents, 0)")
    ).agg(
        F.min("cents").alias("least"),
        F.max("cents").alias("greatest"),
        count("*").alias("size"),
        expr("sum(CAST(cents AS decimal(20,0)))").alias("total"),
        expr("sum(CAST(cents AS decimal(20,0)) * cents)").alias("squares"),
    )


def _sigma_clip(histogram_df: DataFrame, num_stddevs: int) -> DataFrame:
    def clip_group(group: pa.Table) -> pa.Table:
        bins = group.sort_by("least").drop_columns("label").to_pydict()
        bin_mins = bins["least"]
        bin_maxes = bins["greatest"]
        bands = bins["band"]
        prefix_sums = [
            [0, *accumulate(map(int, bins[name]))]
            for name in ("size", "total", "squares")
        ]
        open_bands = {band for band, is_open in zip(bands, bins["is_open"]) if is_open}
        start, stop, rounds, is_exact = 0, len(bands), 0, True
        while True:
            n, total, sum_squares = (sums[stop] - sums[start] for sums in prefix_sums)
            scaled_variance = n * sum_squares - total * total
            scaled_threshold = math.isqrt(num_stddevs * num_stddevs * scaled_variance)
            low = -((scaled_threshold - total) // n)
            high = (total + scaled_threshold) // n
            # A bin that straddles a bound is kept whole, which makes this pass approximate.
            first = bisect_left(bin_maxes, low, start, stop)
            last = bisect_right(bin_mins, high, start, stop) - 1
            is_exact &= low <= bin_mins[first] and bin_maxes[last] <= high
            for edge, is_clipped in (
                (first, low > bin_mins[start]),
                (last, high < bin_maxes[stop - 1]),
            ):
                if is_clipped:
                    open_bands.update(
                        range(bands[edge] - MARGIN, bands[edge] + MARGIN + 1)
                    )
            if (first, last + 1) == (start, stop):
                break
            start, stop, rounds = first, last + 1, rounds + 1
        stats = {
            "label": group["label"][0].as_py(),
            "is_exact": is_exact,
            "open_bands": sorted(open_bands),
            "removals": rounds,
            "kept_count": n,
            "removed_count": prefix_sums[0][-1] - n,
            "mean_amount": total / (100 * n),
            "stddev_amount": math.sqrt(scaled_variance) / (100 * n),
            "largest": bin_maxes[last],
        }
        return pa.Table.from_pylist([stats], _CLIP_RESULT_SCHEMA)

    return histogram_df.groupBy("label").applyInArrow(
        clip_group, from_arrow_schema(_CLIP_RESULT_SCHEMA)
    )
