"""Partition a corpus into a fixed number of shards, minimizing the size of the largest.

Rows that share a key form an atomic group. Groups are range-sorted by key and assigned cumulative
byte offsets, and each shard is a contiguous range of groups. A capacity is feasible if greedy
packing fits every group, and a binary search finds the minimum. Shard boundaries are then spaced as
evenly as that capacity allows.

The greedy check needs only the group boundary at each split point. Group offsets therefore stay in
a materialized table, and the search fetches only the pages that contain its split points: a few per
shard, regardless of corpus size.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    crc32,
    desc,
    exists,
    expr,
    lit,
    octet_length,
    sequence,
    sha2,
    struct,
    unhex,
)

from siteops.llm.arrays import to_structs
from siteops.llm.frames import (
    salted_left_join,
    materialize_and_cleanup,
    row_as_struct,
    text_or_empty,
    with_offsets,
)

ROW_OVERHEAD = 16
PAGE_BYTES = 1 << 19


def text_group_key() -> Column:
    """Hash the text to co-locate duplicates and randomize the order. Null is treated as empty."""
    return unhex(sha2(text_or_empty(), 256))


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    group: Column | None = None,
    page_bytes: int = PAGE_BYTES,
) -> DataFrame:
    """Return each row's ``group``, ``size``, ``text_crc32``, ``shard`` and ``slot`` in the shard.

    A row's size is its text length in bytes (0 if null) plus a fixed overhead. Slots are zero-based
    and ordered by group and ID, and duplicate rows each get their own. Null keys form one group. A
    shard is empty only if there are fewer groups than shards.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    rows_df = docs.select(
        "doc_id",
        (text_group_key() if group is None else group).alias("group"),
        (octet_length(text_or_empty()).cast("long") + ROW_OVERHEAD).alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
    )
    sort_cols = ["group", "doc_id", "text_crc32"]
    rows_df = with_offsets(
        materialize_and_cleanup(rows_df), sort_cols, offset=col("size"), row=lit(1)
    )
    extents_df = rows_df.groupBy("group").agg(
        F.min("offset").alias("start"),
        F.max(col("offset") + col("size")).alias("end"),
        F.min("row").alias("row"),
    )
    boundaries = _PagedBoundaries(
        materialize_and_cleanup(extents_df.drop("group")), page_bytes
    )
    starts = [
        start
        for start in _find_shard_starts(boundaries, n_shards)
        if start < boundaries.total
    ]
    first_rows = np.array(boundaries.first_rows(starts), np.int64)

    def assign_shard_and_slot(offsets: pa.Array, row_numbers: pa.Array) -> pa.Array:
        shard = np.searchsorted(starts, offsets, "right") - 1
        return to_structs(
            shard=shard.astype(np.int32),
            slot=row_numbers.to_numpy() - first_rows[shard],
        )

    assignment = arrow_udf(assign_shard_and_slot, "struct<shard: int, slot: long>")(
        "offset", "row"
    )
    assignments_df = rows_df.withColumn("place", assignment)
    return assignments_df.select("doc_id", "group", "size", "text_crc32", "place.*")


def write_shards(
    docs: DataFrame, output_dir: str, n_shards: int, group: Column | None = None
) -> None:
    """Write the documents as Parquet partitioned by ``shard``, replacing any column of that name.

    Large shards span multiple files, so even a heavily skewed group isn't written by a single task.
    """
    group_key = struct((text_group_key() if group is None else group).alias("key"))
    shard_lookup_df = (
        assign_shards(docs, n_shards, group_key).select("group", "shard").distinct()
    )
    keyed_df = docs.select(group_key.alias("group"), "doc_id", row_as_struct(docs))
    joined_df = salted_left_join(keyed_df, shard_lookup_df, "group", spread_by="doc_id")
    partitioned_df = joined_df.repartitionByRange("shard", "group", "doc_id")
    output_df = partitioned_df.select(
        col("row").withField("shard", col("shard")).alias("row")
    )
    output_df.select("row.*").write.partitionBy("shard").parquet(output_dir)


class _PagedBoundaries:
    """Byte offsets of group boundaries, loaded lazily by page.

    On a cache miss, the offset is assumed to be a boundary and its page is recorded for fetching.
    This assumption is optimistic, so a capacity found to be too small is guaranteed to be so.
    """

    def __init__(self, extents_df: DataFrame, page_bytes: int):
        self._extents = extents_df
        self._page_bytes = page_bytes
        total_bytes, max_group_bytes = extents_df.agg(
            F.max("end"), F.max(col("end") - col("start"))
        ).first()
        self.total = total_bytes or 0
        self.largest_group = max_group_bytes or 0
        self._ends: dict[int, int] = {}
        self._starts: list[int] = []
        self._guessed: set[int] = set()

    def around(self, offset: int) -> tuple[int, int]:
        """Return the nearest boundaries at or below, and at or above, ``offset``."""
        offset = min(max(offset, 0), self.total)
        if 0 < offset < self.total:
            index = bisect_right(self._starts, offset)
            start = self._starts[index - 1] if index else None
            if start is None or offset > self._ends[start]:
                self._guessed.add(offset // self._page_bytes)
            elif start < offset < self._ends[start]:
                return start, self._ends[start]
        return offset, offset

    def confirm(self, run_lookups: Callable[[], object]) -> bool:
        """Return whether ``run_lookups`` ran without cache misses, fetching any missing pages."""
        self._guessed.clear()
        run_lookups()
        if not self._guessed:
            return True
        first_page, last_page = (
            expr(f"({bound}) div {self._page_bytes}") for bound in ("start", "end - 1")
        )
        on_missing_page = exists(
            sequence(first_page, last_page), lambda page: page.isin(self._guessed)
        )
        self._ends.update(
            self._extents.filter(on_missing_page).select("start", "end").collect()
        )
        self._starts = sorted(self._ends)
        return False

    def last_starts(self, count: int) -> list[int]:
        """Return the sorted start offsets of the last ``count`` groups, left-padded with zeros."""
        starts_desc = [
            row.start for row in self._extents.orderBy(desc("start")).take(count)
        ]
        return [0] * (count - len(starts_desc)) + starts_desc[::-1]

    def first_rows(self, starts: list[int]) -> list[int]:
        """Return the number of rows before each boundary in ``starts``, which must be ascending."""
        rows = self._extents.filter(col("start").isin(starts)).select("row").collect()
        return sorted(row_number for row_number, in rows)


def _find_min_capacity(boundaries: _PagedBoundaries, n_shards: int) -> int:
    def is_feasible(capacity: int) -> bool:
        packed_bytes = 0
        for _ in range(n_shards):
            packed_bytes, _ = boundaries.around(packed_bytes + capacity)
        return packed_bytes == boundaries.total

    avg_shard_bytes = -(-boundaries.total // n_shards)
    low, high = (
        max(avg_shard_bytes, boundaries.largest_group),
        avg_shard_bytes + boundaries.largest_group,
    )
    while True:
        low = bisect_left(range(high), True, lo=low, key=is_feasible)
        if boundaries.confirm(lambda: is_feasible(low)):
            return low


def _find_shard_starts(boundaries: _PagedBoundaries, n_shards: int) -> list[int]:
    """Return the start offset of each shard.

    Each is the group boundary nearest to an even split of the remaining bytes, subject to every
    shard fitting the minimum capacity.
    """
    capacity = _find_min_capacity(boundaries, n_shards)
    max_nonempty_starts = boundaries.last_starts(n_shards)

    def compute_starts() -> list[int]:
        min_starts = [boundaries.total] * (n_shards + 1)
        for shard in reversed(range(n_shards)):
            _, min_starts[shard] = boundaries.around(min_starts[shard + 1] - capacity)
        starts = [0]
        for shard in range(1, n_shards):
            prev_start = starts[-1]
            low = max(min_starts[shard], boundaries.around(prev_start + 1)[1])
            high = min(
                boundaries.around(prev_start + capacity)[0], max_nonempty_starts[shard]
            )
            target = prev_start + (boundaries.total - prev_start) // (
                n_shards - shard + 1
            )
            nearest = min(
                boundaries.around(target), key=lambda boundary: abs(boundary - target)
            )
            starts.append(max(low, min(nearest, high)))
        return starts

    while not boundaries.confirm(compute_starts):
        pass
    return compute_starts()
