"""Page's cumulative sum (CUSUM) alarm with resets, parallelized even within a single entity.

The recurrence is sequential: add an increment, floor the total at 0, and reset it to 0 after it
exceeds the limit. To distribute a long history, split it into time blocks, then:

1. Reduce each block except an entity's last to a transition function that maps every possible
   starting total to its ending total.
2. Apply these functions in order to find each block's starting total.
3. Run the recurrence on each block from that total.

Totals use fixed-point units of one trillionth of the limit, so the result doesn't depend on the
order of additions or, therefore, on the block boundaries.
"""

from collections import deque
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    dense_rank,
    floor,
    greatest,
    isnull,
    lead,
    least,
    lit,
    rint,
)
from pyspark.sql.types import StructType

from siteops.operators.slices import SLICE_COLUMN, with_slices
from siteops.storage.scratch import materialize

BLOCK_ROWS = 50_000
LIMIT_UNITS = 10**12

_INITIAL_STRIDE = 128


def cusum_alarms(
    df: DataFrame,
    entity_col: str,
    time_col: str,
    increment_col: str,
    limit: float,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return the rows where an entity's CUSUM of ``increment_col`` exceeds ``limit``.

    The total before the reset is added as ``excess``. The input is scanned several times.
    """
    units = rint(
        least(greatest(col(increment_col) / limit, lit(-1.0)), lit(2.0)) * LIMIT_UNITS
    )
    increments_df = with_slices(df, entity_col, time_col).withColumn(
        "_units", units.cast("bigint")
    )
    slice_blocks_df = materialize(
        _assign_slices_to_blocks(increments_df, entity_col, block_rows)
    )
    non_final_df = increments_df.join(
        slice_blocks_df.filter("_block < _last_block"), [SLICE_COLUMN, entity_col]
    )
    block_keys = [entity_col, "_block"]
    outcomes_df = _compute_block_outcomes(
        _sort_within_groups(non_final_df, block_keys, time_col, *block_keys, "_units")
    )
    end_totals_df = _propagate_block_totals(
        _sort_within_groups(
            outcomes_df, [entity_col], "_block", *block_keys, "_outcomes"
        )
    )
    start_totals_df = end_totals_df.select(
        entity_col, (col("_block") + 1).alias("_block"), "_total"
    )
    initial_state_df = materialize(slice_blocks_df.join(start_totals_df, block_keys))
    blocks_df = increments_df.join(
        initial_state_df, [SLICE_COLUMN, entity_col], "left"
    ).fillna(0, ["_block", "_total"])

    sorted_df = _sort_within_groups(
        blocks_df, block_keys, time_col, *df.columns, "_total", "_units"
    )
    excess = col("_before") / LIMIT_UNITS * limit + col(increment_col)
    return _find_block_alarms(sorted_df).select(*df.columns, excess.alias("excess"))


def _assign_slices_to_blocks(
    increments_df: DataFrame, entity_col: str, block_rows: int
) -> DataFrame:
    """Assign each slice a zero-based block number, keeping only entities with multiple blocks."""
    entity_window = Window.partitionBy(entity_col)
    preceding_rows = F.sum("count").over(entity_window.orderBy(SLICE_COLUMN)) - col(
        "count"
    )
    return (
        increments_df.groupBy(SLICE_COLUMN, entity_col)
        .count()
        .withColumn("_block", floor(preceding_rows / block_rows))
        .withColumn("_block", dense_rank().over(entity_window.orderBy("_block")) - 1)
        .withColumn("_last_block", F.max("_block").over(entity_window))
        .filter("_last_block > 0")
        .drop("count")
    )


def _sort_within_groups(
    df: DataFrame, group_cols: list[str], order_col: str, *columns: str
) -> DataFrame:
    """Select ``columns`` in contiguous, sorted groups, flagging each last row with ``_closes``."""
    is_last = isnull(
        lead(order_col).over(Window.partitionBy(*group_cols).orderBy(order_col))
    )
    sorted_df = df.withColumn("_closes", is_last).sortWithinPartitions(
        *group_cols, order_col
    )
    return sorted_df.select(*columns, "_closes")


class BlockOutcomes:
    """A block's transition function, mapping every possible starting total to its ending total.

    Starting totals from ``low`` to ``high`` have not been reset yet and are offset by ``drift``.
    All others have been reset to 0 at some point, so whole ranges of them share one current total.
    These totals are stored sorted and relative to the drift, so an increment only touches the
    entries it resets at either end, and merges them.
    """

    def __init__(self) -> None:
        self.low = 0
        self.high = LIMIT_UNITS
        self.drift = 0
        self.range_starts: deque[tuple[int, list[int]]] = deque()

    def add(self, increment: int) -> None:
        self.drift += increment
        totals = self.range_starts
        relative_zero = -self.drift
        reset_starts = []
        while totals and (
            totals[0][0] <= relative_zero or totals[-1][0] > relative_zero + LIMIT_UNITS
        ):
            _, starts = (
                totals.popleft() if totals[0][0] <= relative_zero else totals.pop()
            )
            starts, reset_starts = sorted((starts, reset_starts), key=len)
            reset_starts += starts
        if self.low <= self.high:
            low = max(self.low, 1 - self.drift)
            high = min(self.high, LIMIT_UNITS - self.drift)
            if low > self.low or high < self.low:
                reset_starts.append(self.low)
            elif high < self.high:
                reset_starts.append(high + 1)
            self.low, self.high = low, high
        if reset_starts:
            totals.appendleft((relative_zero, reset_starts))

    def pieces(self) -> list[tuple[int, int, int]]:
        """Return the piecewise linear function as sorted (start, slope, intercept) segments.

        From ``start`` up to the next segment, a total maps to ``slope * total + intercept``.
        """
        ranges = self.range_starts
        constant_segments = [
            (start, 0, total + self.drift)
            for total, starts in ranges
            for start in starts
        ]
        return sorted(
            constant_segments
            + ([(self.low, 1, self.drift)] if self.low <= self.high else [])
        )


def find_alarms(increments: np.ndarray, total: int) -> dict[int, int]:
    """Map the index of each increment that triggers an alarm to the total before it.

    Until an alarm, the total is the cumulative sum minus its running minimum, if negative. This is
    evaluated in chunks that double in size, so little work is wasted when an alarm resets the sum.
    """
    alarms, offset, stride = {}, 0, _INITIAL_STRIDE
    while offset < len(increments):
        sums = total + np.cumsum(increments[offset : offset + stride])
        totals = sums - np.minimum(np.minimum.accumulate(sums), 0)
        alarm_index = int(np.argmax(totals > LIMIT_UNITS))
        if totals[alarm_index] > LIMIT_UNITS:
            alarms[offset + alarm_index] = (
                totals[alarm_index] - increments[offset + alarm_index]
            )
            offset = offset + alarm_index + 1
            total = 0
            stride = _INITIAL_STRIDE
        else:
            offset = offset + stride
            total = totals[-1]
            stride = 2 * stride
    return alarms


def _align_batches_to_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[slice]]]:
    """Realign batches to block boundaries, yielding each batch with its blocks' index ranges."""
    pending = []
    for batch in batches:
        block_ends = np.flatnonzero(batch["_closes"].to_numpy(zero_copy_only=False)) + 1
        if len(block_ends):
            bounds = [0, *(block_ends + sum(map(len, pending)))]
            aligned_batch = pa.concat_batches([*pending, batch[: block_ends[-1]]])
            yield aligned_batch, list(map(slice, bounds, bounds[1:]))
            pending, batch = [], batch[block_ends[-1] :]
        pending.append(batch)


def _compute_block_outcomes(sorted_df: DataFrame) -> DataFrame:
    """Return each block's last row, with its serialized transition function in ``_outcomes``."""

    def reduce_block(increments: np.ndarray) -> bytes:
        outcomes = BlockOutcomes()
        for increment in increments.tolist():
            outcomes.add(increment)
        return np.array(outcomes.pieces(), np.int64).tobytes()

    def reduce_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, blocks in _align_batches_to_blocks(batches):
            increments = batch["_units"].to_numpy()
            outcomes = pa.array([reduce_block(increments[block]) for block in blocks])
            yield batch.filter(batch["_closes"]).append_column("_outcomes", outcomes)

    return sorted_df.mapInArrow(
        reduce_blocks, _extend_schema(sorted_df, "_outcomes binary")
    )


def _propagate_block_totals(sorted_df: DataFrame) -> DataFrame:
    """Add each block's ending ``_total``. Outcomes are streamed rather than held in memory."""

    def propagate_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            end_totals = []
            for outcomes, is_last in zip(
                batch["_outcomes"], batch["_closes"].to_pylist()
            ):
                segments = np.frombuffer(outcomes.as_py(), np.int64).reshape(-1, 3)
                _, slope, intercept = segments[
                    np.searchsorted(segments[:, 0], total, "right") - 1
                ]
                end_totals.append(slope * total + intercept)
                total = 0 if is_last else end_totals[-1]
            yield batch.append_column("_total", pa.array(end_totals, pa.int64()))

    return sorted_df.mapInArrow(
        propagate_totals, _extend_schema(sorted_df, "_total bigint")
    )


def _find_block_alarms(sorted_df: DataFrame) -> DataFrame:
    """Return the rows that trigger an alarm, with the preceding total in ``_before``."""

    def detect_alarms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, blocks in _align_batches_to_blocks(batches):
            increments, start_totals = (
                batch["_units"].to_numpy(),
                batch["_total"].to_numpy(),
            )
            alarms = {
                block.start + index: previous_total
                for block in blocks
                for index, previous_total in find_alarms(
                    increments[block], start_totals[block.start]
                ).items()
            }
            alarm_batch = batch.take(pa.array(alarms.keys(), pa.int64()))
            yield alarm_batch.append_column(
                "_before", pa.array(alarms.values(), pa.int64())
            )

    return sorted_df.mapInArrow(
        detect_alarms, _extend_schema(sorted_df, "_before bigint")
    )


def _extend_schema(df: DataFrame, column_ddl: str) -> StructType:
    return StructType(df.schema.fields + StructType.fromDDL(column_ddl).fields)
