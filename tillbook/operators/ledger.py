"""Running balances that reject any change that would take the balance below a floor.

Until an account's first rejection, its balance is a window sum, and most accounts never have one.
After that, each change depends on all earlier rejections, so those rows are replayed sequentially.

A skewed account is split into slices, which are processed like separate accounts once their opening
balances are known. Those balances are computed in one sequential scan. A slice, or a block within
it, whose minimum running balance doesn't breach the floor is applied in a single step. Other blocks
are replayed once from their actual opening balance, so the work is linear in the account's size.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count_if,
    expr,
    lit,
    row_number,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tillbook.operators.skew import (
    SLICE_COLUMN,
    SkewedGroups,
    find_skewed_groups,
    group_hash,
)
from tillbook.session import SEGMENT_ROWS, create_literal_df
from tillbook.sources.scratch import materialize

ACCOUNT_KEY = "customer_id"
BLOCK_ROWS = 1024

_OPENING_BALANCES_SCHEMA = (
    f"{ACCOUNT_KEY} string, {SLICE_COLUMN} int, opening long, floor long"
)
_CLOSING_BALANCES_SCHEMA = pa.schema(
    {ACCOUNT_KEY: pa.string(), SLICE_COLUMN: pa.int32(), "closing": pa.int64()}
)


def compute_balances_with_floor(
    df: DataFrame,
    accounts_df: DataFrame,
    order_by: Sequence[str],
    replay_counter: Accumulator | None = None,
) -> DataFrame:
    """Add a `refused` flag and the `balance` after each row. Rows without an account are dropped.

    `df` has `customer_id`, a non-null `change` and an `order_by` key that is unique per customer.
    `accounts_df` has one row per `customer_id` with its `opening` and `floor`. Money is in cents.
    `replay_counter` counts individually replayed changes; each is replayed at most twice.
    """
    spark = df.sparkSession
    replay_counter = replay_counter or spark.sparkContext.accumulator(0)
    openings_df = accounts_df.select(
        ACCOUNT_KEY, lit(0).alias(SLICE_COLUMN), "opening", "floor"
    )
    hot = find_skewed_groups(df, [ACCOUNT_KEY], order_by)
    if hot is None:
        sliced_df = df.withColumn(SLICE_COLUMN, lit(0))
    else:
        sliced_df = hot.with_slices(df)
        openings = _compute_slice_opening_balances(df, accounts_df, hot, replay_counter)
        openings_df = openings_df.unionByName(
            create_literal_df(spark, openings, _OPENING_BALANCES_SCHEMA)
        )

    slice_window = Window.partitionBy("_run", ACCOUNT_KEY, SLICE_COLUMN).orderBy(
        *order_by
    )
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_df = (
        sliced_df.join(openings_df, [ACCOUNT_KEY, SLICE_COLUMN])
        .withColumn("_run", group_hash([ACCOUNT_KEY, SLICE_COLUMN]))
        .withColumn("_sum", col("opening") + F.sum("change").over(running_window))
        .withColumn("_breaches", count_if(expr("_sum < floor")).over(running_window))
    )
    pre_breach_df = running_df.where("_breaches = 0").selectExpr(
        *df.columns, "false", "_sum"
    )
    return (
        running_df.where("_breaches > 0")
        .withColumn("_before", _replayed_balance(replay_counter))
        .withColumn("refused", expr("_before + change < floor"))
        .selectExpr(
            *df.columns, "refused", "if(refused, _before, _before + change) AS balance"
        )
        .union(pre_breach_df)
    )


def _replayed_balance(replay_counter: Accumulator) -> Column:
    """Compute the balance before each row by replaying changes sequentially.

    Each slice's rows must be contiguous and sorted, starting at its first rejected change.
    """

    def replay_changes(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        balance = 0
        for columns in batches:
            balances = []
            column_values = (
                column.to_numpy(zero_copy_only=False).tolist() for column in columns
            )
            for is_first_breach, previous_sum, floor, change in zip(*column_values):
                if is_first_breach:
                    balance = previous_sum
                balances.append(balance)
                if balance + change >= floor:
                    balance += change
            replay_counter.add(len(balances))
            yield pa.array(balances, pa.int64())

    inputs = map(
        expr, ["_breaches = 1 AND _sum < floor", "_sum - change", "floor", "change"]
    )
    # Each result depends on earlier rows, so mark the UDF nondeterministic to block filter pushdown.
    return arrow_udf(replay_changes, "long").asNondeterministic()(*inputs)


@dataclass
class _ReplayState:
    """A skewed account's pending slices (`ahead`) and its balance before the first of them."""

    balance: int = 0
    floor: int = 0
    ahead: deque[Row] = field(default_factory=deque)
    openings: dict[int, int] = field(default_factory=dict)

    def pass_slice(self, closing: int) -> None:
        self.openings[self.ahead.popleft()[SLICE_COLUMN]] = self.balance
        self.balance = closing

    def reach_a_refusal(self) -> bool:
        """Advance to the next slice that breaches the floor, and return whether there is one."""
        while self.ahead and self.balance + self.ahead[0].lowest >= self.floor:
            self.pass_slice(self.balance + self.ahead[0].total)
        return bool(self.ahead)


def _compute_slice_opening_balances(
    df: DataFrame,
    accounts_df: DataFrame,
    hot: SkewedGroups,
    replay_counter: Accumulator,
) -> list[tuple[str, int, int, int]]:
    """Compute the exact opening balance of each slice of the skewed accounts.

    Each iteration replays one segment (`leg`) in parallel for every account that has reached a
    rejection. `skew.MAX_SLICES` bounds the data collected to the driver.
    """
    blocks_df = materialize(_build_change_blocks(df, hot), partition_by=["leg"])
    slices_df = blocks_df.groupBy(ACCOUNT_KEY, SLICE_COLUMN, "leg").agg(
        F.sum("total").alias("total"), F.min(expr("before + lowest")).alias("lowest")
    )
    states: dict[str, _ReplayState] = defaultdict(_ReplayState)
    for row in sorted(
        slices_df.join(accounts_df.where(hot.contain_row()), ACCOUNT_KEY).collect()
    ):
        state = states[row[ACCOUNT_KEY]]
        state.balance, state.floor = row.opening, row.floor
        state.ahead.append(row)

    while pending := {
        account: state for account, state in states.items() if state.reach_a_refusal()
    }:
        for account, _, closing in sorted(
            _replay_segments(blocks_df, pending, replay_counter).collect()
        ):
            states[account].pass_slice(closing)
    return [
        (account, slice_id, opening, state.floor)
        for account, state in states.items()
        for slice_id, opening in state.openings.items()
    ]


def _build_change_blocks(df: DataFrame, hot: SkewedGroups) -> DataFrame:
    """Group each skewed slice into blocks of ordered `changes`.

    Each block has its sum (`total`), its minimum prefix sum (`lowest`) and the sum of the slice's
    earlier changes (`before`).
    """
    # Slice IDs increase by two because even IDs are reserved for the split points themselves.
    ids_per_segment = 2 * max(1, SEGMENT_ROWS.value(df.sparkSession) // hot.slice_rows)
    window = Window.partitionBy(ACCOUNT_KEY, SLICE_COLUMN).orderBy(*hot.order)
    sum_before_block = expr("min_by(summed - change, place)")
    return (
        hot.hot_slices(df)
        .withColumns(
            {"place": row_number().over(window), "summed": F.sum("change").over(window)}
        )
        .groupBy(
            ACCOUNT_KEY, SLICE_COLUMN, expr(f"place div {BLOCK_ROWS}").alias("block")
        )
        .agg(
            expr("sort_array(collect_list(struct(place, change))).change").alias(
                "changes"
            ),
            F.sum("change").alias("total"),
            (F.min("summed") - sum_before_block).alias("lowest"),
            sum_before_block.alias("before"),
        )
        .withColumn("leg", expr(f"{SLICE_COLUMN} div {ids_per_segment}"))
    )


def _replay_segments(
    blocks_df: DataFrame, states: dict[str, _ReplayState], replay_counter: Accumulator
) -> DataFrame:
    """Return the `closing` balance of each pending slice in every account's current segment."""

    def replay_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        balances, closings = {}, {}
        for batch in batches:
            for block, changes in zip(
                batch.drop_columns("changes").to_pylist(), batch["changes"]
            ):
                balance = balances.get(block[ACCOUNT_KEY], block["opening"])
                floor = block["floor"]
                if balance + block["lowest"] >= floor:
                    balance += block["total"]
                else:
                    replay_counter.add(len(changes))
                    for change in changes.values.to_numpy().tolist():
                        if balance + change >= floor:
                            balance += change
                balances[block[ACCOUNT_KEY]] = balance
                closings[block[ACCOUNT_KEY], block[SLICE_COLUMN]] = block | {
                    "closing": balance
                }
        yield pa.RecordBatch.from_pylist(
            list(closings.values()), _CLOSING_BALANCES_SCHEMA
        )

    segment_starts = [
        (
            account,
            state.ahead[0].leg,
            state.ahead[0][SLICE_COLUMN],
            state.balance,
            state.floor,
        )
        for account, state in states.items()
    ]
    schema = (
        f"{ACCOUNT_KEY} string, leg long, first_slice int, opening long, floor long"
    )
    segments_df = create_literal_df(blocks_df.sparkSession, segment_starts, schema)
    return (
        blocks_df.where(
            col("leg").isin([state.ahead[0].leg for state in states.values()])
        )
        .join(broadcast(segments_df), [ACCOUNT_KEY, "leg"])
        .where(col(SLICE_COLUMN) >= col("first_slice"))
        .repartition(ACCOUNT_KEY)
        .sortWithinPartitions(ACCOUNT_KEY, SLICE_COLUMN, "block")
        .mapInArrow(replay_blocks, from_arrow_schema(_CLOSING_BALANCES_SCHEMA))
    )
