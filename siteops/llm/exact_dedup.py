"""Exact deduplication using Grace hash partitioning.

Records are spilled to the shared directory and partitioned by content hash. A bucket that fits in
memory is deduplicated with an open-addressing hash table that compares full contents, so hash
collisions can't merge different texts. An oversized bucket is spilled again and recursively
repartitioned with a different hash.

Rehashing can't split up duplicates of the same text. Each spill therefore first merges duplicates
within chunks of bounded size, which shrinks a large group at each level until it fits.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    inline,
    least,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    regexp_replace,
    sha2,
    struct,
    xxhash64,
)

from siteops.llm.arrays import iter_text_chunks, to_lists, to_structs
from siteops.llm.frames import (
    ROW_KEY,
    apply_keep_decisions,
    row_key,
    get_shuffle_partitions,
    materialize_and_cleanup,
    text_or_empty,
)
from siteops.storage.scratch import temporary_folder

BUCKET_BYTES = 32 << 20

_RECORD_OVERHEAD = 96
# Each record is the top-ranked representative of ``copies`` duplicate rows. Its ``members`` are
# the records from the previous level that were merged into it.
_RECORD_SCHEMA = (
    f"record long, key {ROW_KEY}, length int, content binary, hash long, copies long, "
    f"members array<struct<record: long, key: {ROW_KEY}>>"
)
_MERGED_COLUMNS = ["record", "key", "length", "content", "hash", "copies"]


def without_whitespace() -> Column:
    return regexp_replace(text_or_empty(), r"[\x20\x09-\x0D]+", "")


def find_exact_duplicates(
    docs: DataFrame, content: Column | None = None, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Return ``keep_id``, ``group_size``, ``kept`` and the content's ``text_sha256`` per row.

    Rows are duplicates if their ``content`` is equal. It defaults to the text without ASCII
    whitespace, so null, empty and blank texts form one group. Exactly one row per group is kept,
    even among identical rows: the one with the longest text in code points, with ties broken by
    the smallest ID, nulls last.
    """
    decisions = _compute_dedup_decisions(docs, content, bucket_bytes)
    return decisions.select(
        "key.doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def drop_exact_duplicates(
    docs: DataFrame, content: Column | None = None, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as kept."""
    return apply_keep_decisions(
        docs, _compute_dedup_decisions(docs, content, bucket_bytes)
    )


def _compute_dedup_decisions(
    docs: DataFrame, content: Column | None, bucket_bytes: int
) -> DataFrame:
    content = without_whitespace() if content is None else coalesce(content, lit(""))
    records = docs.select(
        monotonically_increasing_id().alias("record"),
        row_key(),
        length(text_or_empty()).alias("length"),
        content.cast("binary").alias("content"),
    ).withColumns({"hash": xxhash64("content"), "copies": lit(1).cast("long")})

    def deduplicate_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_text_chunks(batch["content"], bucket_bytes):
                yield from _merge_duplicates(pa.table(batch[chunk])).to_batches()

    is_kept = (col("record") == col("outcome.winner")).alias("kept")
    with temporary_folder(docs.sparkSession, "spills") as work:
        spill = _spill(
            records.mapInArrow(deduplicate_chunks, _RECORD_SCHEMA), bucket_bytes, work
        )
        return materialize_and_cleanup(
            _resolve(spill, 0, bucket_bytes, work).select("key", "outcome.*", is_kept)
        )


def _spill(records: DataFrame, bucket_bytes: int, work: str) -> DataFrame:
    # Cap the weight so any eight records fit in a bucket; otherwise recursion might not terminate.
    weight = least(octet_length("content") + _RECORD_OVERHEAD, lit(bucket_bytes // 8))
    return materialize_and_cleanup(records.withColumn("weight", weight), work)


def _resolve(spill: DataFrame, level: int, bucket_bytes: int, work: str) -> DataFrame:
    """Return the duplicate group's ``outcome`` for every member of the spilled records."""
    target_bytes = bucket_bytes / 2
    total_bytes = spill.agg(F.sum("weight")).first()[0] or 0
    n_buckets = max(
        math.ceil(total_bytes / target_bytes), 2 * get_shuffle_partitions(spill)
    )
    records = spill.withColumn(
        "bucket", pmod(xxhash64("hash", lit(level)), lit(n_buckets))
    )
    bucket_sizes = records.groupBy("bucket").agg(F.sum("weight").alias("load"))
    oversized_buckets = bucket_sizes.filter(col("load") > bucket_bytes)

    if oversized_buckets.isEmpty():
        outcomes = _resolve_buckets(records)
    else:
        oversized_buckets = materialize_and_cleanup(oversized_buckets, work)
        salt = pmod(xxhash64("record", lit(level)), ceil(col("load") / target_bytes))
        salted_records = records.join(oversized_buckets, "bucket").withColumn(
            "portion", salt
        )
        next_spill = _spill(
            _merge_within_buckets(salted_records, "bucket", "portion"),
            bucket_bytes,
            work,
        )
        outcomes = _resolve_buckets(
            records.join(oversized_buckets, "bucket", "left_anti")
        ).unionByName(_resolve(next_spill, level + 1, bucket_bytes, work).drop("key"))
    members = spill.select("record", "members")
    return members.join(outcomes, "record").select(inline("members"), "outcome")


def _resolve_buckets(records: DataFrame) -> DataFrame:
    """Return each record's outcome. All records with equal content must be in the same bucket."""
    outcome = struct(
        col("record").alias("winner"),
        col("key.doc_id").alias("keep_id"),
        col("copies").alias("group_size"),
        sha2("content", 256).alias("text_sha256"),
    )
    groups = _merge_within_buckets(records, "bucket").select(
        "members", outcome.alias("outcome")
    )
    return groups.select(explode("members.record").alias("record"), "outcome")


def _merge_within_buckets(records: DataFrame, *keys: str) -> DataFrame:
    buckets = records.select(*keys, *_MERGED_COLUMNS).groupBy(*keys)
    return buckets.applyInArrow(_merge_duplicates, _RECORD_SCHEMA)


def _merge_duplicates(records: pa.Table) -> pa.Table:
    """Merge duplicates into one record per distinct content."""
    records = records.select(_MERGED_COLUMNS).combine_chunks().to_batches()[0]
    group_ids = group_duplicates(records["content"], records["hash"].to_numpy())
    sort_keys = pa.table(
        {
            "group": group_ids,
            "length": records["length"],
            "id": records["key"].field("doc_id"),
        }
    )
    order = pc.sort_indices(
        sort_keys,
        [("group", "ascending"), ("length", "descending"), ("id", "ascending")],
    ).to_numpy()
    starts = np.flatnonzero(np.diff(group_ids[order], prepend=-1))
    members = to_structs(record=records["record"], key=records["key"]).take(order)
    representatives = pa.table(records.drop_columns("copies").take(order[starts]))
    copies = np.add.reduceat(records["copies"].to_numpy()[order], starts)
    return representatives.append_column("copies", pa.array(copies)).append_column(
        "members", to_lists(np.append(starts, len(order)), members)
    )


def group_duplicates(contents: pa.Array, hashes: np.ndarray) -> np.ndarray:
    """Return a group ID per value: the index of the equal value stored in the hash table.

    The table uses linear probing with a load factor of at most 0.5. Each iteration advances all
    pending values by one probe.
    """
    mask = (1 << (2 * len(hashes)).bit_length()) - 1
    slots = np.full(mask + 1, -1)
    group_ids = np.full(len(hashes), -1)
    pending = np.arange(len(hashes))
    probes = hashes & mask
    while len(pending):
        is_empty = slots[probes] < 0
        slots[probes[is_empty]] = pending[is_empty]
        entries = slots[probes]
        is_resolved = entries == pending
        hash_matches = np.flatnonzero(
            ~is_resolved & (hashes[entries] == hashes[pending])
        )
        is_equal = pc.equal(
            contents.take(entries[hash_matches]), contents.take(pending[hash_matches])
        )
        is_resolved[hash_matches] = is_equal.to_numpy(zero_copy_only=False)
        group_ids[pending[is_resolved]] = entries[is_resolved]
        pending = pending[~is_resolved]
        probes = (probes[~is_resolved] + 1) & mask
    return group_ids
