"""Count item co-occurrences without exploding baskets into item pairs.

Identical baskets are first deduplicated and counted. Each task then encodes a block of baskets as a
binary basket-by-item matrix and multiplies it by its transpose to get all pair counts at once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, expr, sort_array

from tillbook.operators.skew import group_hash

BLOCK_BASKETS = 256


def count_cooccurrences(df: DataFrame, basket: Sequence[str], item: str) -> DataFrame:
    """Return one row per ordered pair of distinct items (`first`, `second`) that share a basket.

    `item` must be a non-null string column. `with_both`, `with_first`, `with_second` and
    `all_baskets` are basket counts.
    """
    baskets_df = (
        df.groupBy(group_hash(basket), *basket)
        .agg(sort_array(collect_set(item)).alias("items"))
        .groupBy("items")
        .count()
    )
    # Add a null sentinel item to every basket so the product also yields the total basket count.
    counts_df = (
        _count_pairs_per_block(
            baskets_df.withColumn("items", expr("concat(items, array(NULL))"))
        )
        .groupBy("first", "second")
        .agg(F.sum("with_both").alias("with_both"))
    )
    # An item co-occurs most often with itself, so its maximum pair count is its basket count.
    max_count = F.max("with_both")
    return counts_df.withColumns(
        {
            "with_first": max_count.over(Window.partitionBy("first")),
            "with_second": max_count.over(Window.partitionBy("second")),
            "all_baskets": counts_df.agg(max_count).scalar(),
        }
    ).filter("first <> second")


def _count_pairs_per_block(baskets_df: DataFrame) -> DataFrame:
    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_BASKETS):
                block = batch.slice(start, BLOCK_BASKETS)
                encoded_items = (
                    block["items"].flatten().dictionary_encode(null_encoding="encode")
                )
                items = encoded_items.dictionary
                basket_ids = np.repeat(
                    np.arange(block.num_rows), block["items"].value_lengths()
                )
                incidence = np.zeros((block.num_rows, len(items)))
                incidence[basket_ids, encoded_items.indices] = 1
                counts = ((incidence.T * block["count"].to_numpy()) @ incidence).astype(
                    np.int64
                )
                first, second = counts.nonzero()
                yield pa.record_batch(
                    [items.take(first), items.take(second), counts[first, second]],
                    names=["first", "second", "with_both"],
                )

    return baskets_df.mapInArrow(
        count_pairs, "first string, second string, with_both long"
    )
