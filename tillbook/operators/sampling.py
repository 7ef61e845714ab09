"""Exact-size stratified sampling that is independent of row order and partitioning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    floor,
    lit,
    log2,
    row_number,
    shiftrightunsigned,
    signum,
    when,
    xxhash64,
)

from tillbook.operators.joins import lookup_join
from tillbook.sources.scratch import materialize_for_sizing

_HASH_RANGE = 2**63 - 1


def stratified_sample(
    df: DataFrame, strata: Sequence[str], id_col: str, one_in: int, seed: int
) -> DataFrame:
    """Sample `ceil(n / one_in)` rows from each stratum of size n, with a `weight` that sums to n.

    Each row's unique id is hashed, and the rows with the lowest hashes are selected. The cutoff
    lies close to `1 / one_in` of the hash range, so hashes are counted in bands that halve in
    width towards that point. Bands below the cutoff are selected in full. Only the band containing
    the cutoff is sorted, and it holds about sqrt(n) rows.
    """
    if one_in < 1:
        raise ValueError("one_in must be at least 1")
    row_hash = shiftrightunsigned(xxhash64(lit(seed), id_col), 1)
    hashed_df = df.withColumn("_ticket", row_hash - _HASH_RANGE // one_in).withColumn(
        "_band", floor(signum("_ticket") * log2(F.abs("_ticket").cast("double") + 1))
    )

    stratum_window = Window.partitionBy(*strata)
    selected_bands_df = (
        hashed_df.groupBy(*strata, "_band")
        .agg(count("*").alias("_size"))
        .withColumns(
            {
                "n": F.sum("_size").over(stratum_window),
                "before": F.sum("_size").over(stratum_window.orderBy("_band"))
                - col("_size"),
            }
        )
        .withColumn("draws", expr(f"(n + {one_in - 1}) div {one_in}"))
        .selectExpr(
            *strata, "_band", "_size", "draws - before AS _open", "n / draws AS weight"
        )
        .filter("_open > 0")
    )

    is_fully_selected = col("_open") >= col("_size")
    rank_window = Window.partitionBy(
        *strata, "_band", when(is_fully_selected, col(id_col))
    )
    return (
        lookup_join(
            hashed_df,
            materialize_for_sizing(selected_bands_df),
            [*strata, "_band"],
            "inner",
        )
        .withColumn("_place", row_number().over(rank_window.orderBy("_ticket", id_col)))
        .filter("_place <= _open")
        .select(*df.columns, "weight")
    )
