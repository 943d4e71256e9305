"""Store the corpus as blocks of hashed words and compute corpus-wide counts of their keys.

Counting n-grams with one row per occurrence would shuffle many times the corpus size. Instead,
each block pre-aggregates its keys and sends one count request (a row of ``parcels``) per bucket of
the key space. A bucket sums its requests and responds to each in the original key order, so
responses don't need to include keys. A block sends each key once regardless of its frequency, and
nothing is broadcast. Keys are 64-bit hashes.

With millions of blocks, the hottest key's bucket would receive a request from every block, and
other requests would shrink to single keys. Blocks are therefore partitioned into sections of about
50 GB of text, each with its own buckets. With multiple sections, those buckets merge their
requests, query the global buckets just as a block would, and relay the responses. Up to about
800 TB, this bounds each task's fan-in and fan-out by the number of blocks in a section.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from siteops.llm.arrays import (
    lengths_to_offsets,
    from_binaries,
    compress_array,
    iter_text_chunks,
    to_binaries,
    to_lists,
    decompress_array,
)
from siteops.llm.frames import (
    ROW_KEY,
    row_key,
    get_shuffle_partitions,
    materialize_and_cleanup,
)
from siteops.llm.tasks import CHUNK_BYTES
from siteops.llm.words import hash_strings, split_words

KEYS_PER_BUCKET = 1 << 20
BLOCKS_PER_SECTION = 1 << 14

_BLOCK_SCHEMA = (
    f"kind int, keys array<{ROW_KEY}>, n_docs long, n_words long, "
    "lengths binary, vocabulary binary, codes binary"
)
_COUNT_REQUEST_SCHEMA = "bucket long, sender long, keys binary, counts binary"
_COUNT_RESPONSE_SCHEMA = "bucket long, sender long, totals binary, n_distinct long"


@dataclass(frozen=True)
class Block:
    """A row written by ``store_blocks``, including any columns joined to it."""

    row: pa.StructScalar

    def __getitem__(self, name: str):
        return self.row[name].as_py()

    def keys(self) -> pa.StructArray:
        """Return the ``row_key`` of each document."""
        return self.row["keys"].values

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-document word offsets and the word hashes."""
        vocabulary = np.frombuffer(self["vocabulary"], np.uint64)
        offsets = lengths_to_offsets(decompress_array(self["lengths"], np.int64))
        return offsets, vocabulary[decompress_array(self["codes"], np.int32)]

    def totals(self, name: str = "totals") -> np.ndarray:
        """Decompress a totals column joined from ``count_in_corpus``."""
        return decompress_array(self[name], np.int64)


def store_blocks(
    docs: DataFrame, work_dir: str, kind: Column | None = None
) -> DataFrame:
    """Tokenise on whitespace, lower-case A-Z, and write a few megabytes per row to ``work_dir``.

    Each ``block`` holds whole documents of one ``kind``, with ``n_docs`` and ``n_words`` counts.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for kind_value in pc.unique(batch["kind"]):
                kind_batch = batch.filter(pc.equal(batch["kind"], kind_value))
                for chunk in iter_text_chunks(kind_batch["text"], CHUNK_BYTES):
                    yield _encode_block(kind_batch[chunk])

    kind = lit(0) if kind is None else kind
    blocks = docs.select(kind.alias("kind"), row_key(), "text").mapInArrow(
        encode_batches, _BLOCK_SCHEMA
    )
    return materialize_and_cleanup(
        blocks.withColumn("block", monotonically_increasing_id()), work_dir
    )


def _encode_block(docs: pa.RecordBatch) -> pa.RecordBatch:
    words = split_words(docs["text"])
    return pa.record_batch(
        {
            "kind": docs["kind"][:1],
            "keys": to_lists([0, len(docs)], docs["key"]),
            "n_docs": [len(docs)],
            "n_words": [len(words.codes)],
            "lengths": [compress_array(np.diff(words.bounds))],
            "vocabulary": [hash_strings(words.vocabulary).tobytes()],
            "codes": [compress_array(words.codes)],
        }
    )


def map_blocks(
    blocks: DataFrame, func: Callable[[Block], dict], schema: str
) -> DataFrame:
    """Apply ``func`` to every block. It must return a dict of columns, with any number of rows."""

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_struct_array():
                yield pa.record_batch(func(Block(row)))

    return blocks.mapInArrow(map_batches, schema)


def count_in_corpus(
    blocks: DataFrame,
    extract_keys: Callable[[Block], np.ndarray],
    counted: Column | None = None,
    section_blocks: int = BLOCKS_PER_SECTION,
) -> DataFrame:
    """Count occurrences of each block's keys across the ``counted`` blocks (all by default).

    ``extract_keys`` returns a block's keys including duplicates, about one per word. The result has
    ``totals`` for each ``block`` that has keys, aligned with its sorted distinct keys. The
    ``n_distinct`` column sums to the number of distinct keys in the counted blocks.
    ``section_blocks`` roughly caps the requests per bucket and doesn't affect the totals.
    """
    n_blocks, estimated_keys = blocks.agg(
        count("*"), F.sum(col("n_words") + col("n_docs"))
    ).first()
    n_sections = max(math.ceil(n_blocks / section_blocks), 1)
    total_buckets = max(
        math.ceil((estimated_keys or 0) / KEYS_PER_BUCKET),
        2 * get_shuffle_partitions(blocks),
    )
    buckets_per_section = math.ceil(total_buckets / n_sections)

    def build_requests(block: Block) -> dict:
        keys, counts = np.unique(extract_keys(block), return_counts=True)
        first_bucket = block["section"] * buckets_per_section
        return _build_count_requests(
            block["block"],
            keys,
            counts * block["counted"],
            buckets_per_section,
            first_bucket,
        )

    sectioned_blocks = blocks.withColumns(
        {
            "counted": lit(True) if counted is None else counted,
            "section": pmod(xxhash64("block"), lit(n_sections)),
        }
    )
    grouped_requests = map_blocks(
        sectioned_blocks, build_requests, _COUNT_REQUEST_SCHEMA
    ).groupBy("bucket")
    if n_sections == 1:
        responses = grouped_requests.applyInArrow(
            _resolve_count_requests, _COUNT_RESPONSE_SCHEMA
        )
    else:
        responses = _count_across_sections(
            grouped_requests, buckets_per_section * n_sections
        )
    return _by_sender(responses).withColumnRenamed("sender", "block")


def _count_across_sections(grouped_requests: GroupedData, n_buckets: int) -> DataFrame:
    """Resolve each section's requests by aggregating them in ``n_buckets`` global buckets."""

    def merge_requests(parcels: pa.Table) -> pa.Table:
        keys, codes = np.unique(
            from_binaries(parcels["keys"], np.uint64)[1], return_inverse=True
        )
        return pa.table(
            _build_count_requests(
                parcels["bucket"][0].as_py(),
                keys,
                _sum_counts(parcels, codes),
                n_buckets,
            )
        )

    def relay_response(parcels: pa.Table, response: pa.Table) -> pa.Table:
        offsets, keys = from_binaries(parcels["keys"], np.uint64)
        totals = decompress_array(response["totals"][0].as_py(), np.int64)
        codes = np.unique(keys, return_inverse=True)[1]
        return _build_count_responses(
            parcels, offsets, totals[codes], response["n_distinct"][0].as_py()
        )

    responses = (
        grouped_requests.applyInArrow(merge_requests, _COUNT_REQUEST_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(_resolve_count_requests, _COUNT_RESPONSE_SCHEMA)
    )
    return grouped_requests.cogroup(
        _by_sender(responses).groupBy("sender")
    ).applyInArrow(relay_response, _COUNT_RESPONSE_SCHEMA)


def _build_count_requests(
    sender: int,
    keys: np.ndarray,
    counts: np.ndarray,
    n_buckets: int,
    first_bucket: int = 0,
) -> dict:
    """Range-partition sorted keys into equal-width buckets. Counts use uint32 when they fit."""
    bucket_ids = ((keys >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)).view(
        np.int64
    )
    starts = np.flatnonzero(np.diff(bucket_ids, prepend=-1))
    offsets = np.append(starts, len(keys))
    count_dtype = np.uint32 if counts.max(initial=0) < 1 << 32 else np.uint64
    return {
        "bucket": first_bucket + bucket_ids[starts],
        "sender": np.full(len(starts), sender),
        "keys": to_binaries(offsets, keys),
        "counts": to_binaries(offsets, counts.astype(count_dtype)),
    }


def _sum_counts(parcels: pa.Table, codes: np.ndarray) -> np.ndarray:
    """Sum the counts per distinct key. ``codes`` holds the dictionary-encoded request keys."""
    n_keys = pc.binary_length(parcels["keys"]).to_numpy() // 8
    buffers_and_sizes = zip(parcels["counts"].to_pylist(), n_keys.tolist())
    counts = np.concatenate(
        [
            np.frombuffer(buffer, f"u{len(buffer) // n}")
            for buffer, n in buffers_and_sizes
        ]
    )
    return np.bincount(codes, counts).astype(np.int64)


def _resolve_count_requests(parcels: pa.Table) -> pa.Table:
    offsets, keys = from_binaries(parcels["keys"], np.uint64)
    codes = pa.array(keys).dictionary_encode().indices.to_numpy()
    totals = _sum_counts(parcels, codes)
    return _build_count_responses(
        parcels, offsets, totals[codes], np.count_nonzero(totals)
    )


def _build_count_responses(
    parcels: pa.Table, offsets: np.ndarray, totals: np.ndarray, distinct_count: int
) -> pa.Table:
    """Build one response per request. The first also carries the bucket's distinct key count."""
    n_distinct = np.zeros(len(parcels), np.int64)
    n_distinct[0] = distinct_count
    columns = {"totals": to_binaries(offsets, totals), "n_distinct": n_distinct}
    return pa.table(
        {"bucket": parcels["bucket"], "sender": parcels["sender"], **columns}
    )


def _by_sender(answers: DataFrame) -> DataFrame:
    """Concatenate each sender's responses in key order."""

    def concat_responses(responses: pa.Table) -> pa.Table:
        _, totals = from_binaries(responses.sort_by("bucket")["totals"], np.int64)
        columns = {
            "totals": [compress_array(totals)],
            "n_distinct": [pc.sum(responses["n_distinct"])],
        }
        return pa.table({"sender": responses["sender"][:1], **columns})

    schema = "sender long, totals binary, n_distinct long"
    return answers.groupBy("sender").applyInArrow(concat_responses, schema)
