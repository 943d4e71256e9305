"""Detect and remove evaluation benchmark passages in training documents.

Texts are normalised by lower-casing A-Z and splitting on non-alphanumeric ASCII characters. A
*window* is a word n-gram of a benchmark item; a shorter item forms a single window, unless it has
no words. A hash set of the windows is broadcast, every n-gram of every document is looked up in
it, and matches are verified word by word. The corpus is never shuffled.

A benchmark larger than ``block_bytes`` is broadcast one block of items at a time, and the corpus is
scanned once per block. The result doesn't depend on how the benchmark is split.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, octet_length, xxhash64

from siteops.llm.arrays import lengths_to_offsets, expand_ranges, to_lists, to_structs
from siteops.llm.frames import (
    materialize_and_cleanup,
    row_as_struct,
    text_or_empty,
    with_offsets,
)
from siteops.llm.spans import replace_spans
from siteops.llm.tasks import WorkerSingleton, text_udf
from siteops.llm.words import (
    NON_ALPHANUMERIC,
    Words,
    extend_hash,
    hash_shingles,
    split_words,
    count_remaining_words,
)

_SPANS_TYPE = "array<struct<start: long, end: long, first_word: long, n_words: long>>"
_SCAN_RESULT_TYPE = (
    f"struct<n_words: long, n_hit: long, spans: {_SPANS_TYPE}, items: array<string>>"
)


@dataclass(frozen=True)
class Decontaminator:
    """Checks documents for n-gram overlap with a benchmark of ``item_id`` and ``text``.

    A word is a *hit* if it falls within any window match. A document is *contaminated* if it has a
    hit and at least ``min_hit_percent`` of its words are hits. Null texts have no words. Items with
    a null ID still match but aren't listed, and duplicate IDs are listed once. Duplicate documents
    get the same result, and an empty benchmark matches nothing.
    """

    benchmark: DataFrame
    window: int = 13
    min_hit_percent: int = 5
    block_bytes: int = 16 << 20

    def report(self, docs: DataFrame) -> DataFrame:
        """Return ``n_words``, ``n_hit``, hit ``spans``, ``items`` and ``contaminated`` per row."""
        return self._scan(docs.select("doc_id", "text")).select(
            "row.doc_id", "found.*", self._is_contaminated().alias("contaminated")
        )

    def drop_documents(self, docs: DataFrame) -> DataFrame:
        """Drop contaminated documents and return the rest unchanged."""
        return self._scan(docs).filter(~self._is_contaminated()).select("row.*")

    def cut_spans(self, docs: DataFrame) -> DataFrame:
        """Return all documents, with each matched span replaced by a newline."""
        return replace_spans(self._scan(docs), col("found.spans"), lambda span: "\n")

    def _is_contaminated(self) -> Column:
        n_hit = col("found.n_hit")
        n_words = col("found.n_words")
        return (n_hit > 0) & (100 * n_hit >= self.min_hit_percent * n_words)

    def _scan(self, docs: DataFrame) -> DataFrame:
        """Return each document as a ``row`` struct, with its matches in ``found``."""
        items = self.benchmark.select(
            col("item_id").cast("string"), text_or_empty().alias("text")
        )
        items = with_offsets(
            items, [xxhash64("text")], offset=octet_length("text") + 16
        )
        block = floor(col("offset") / self.block_bytes)
        last_block = items.agg(F.max(block)).first()[0] or 0

        scanned = docs.select(
            row_as_struct(docs), lit(None).cast(_SCAN_RESULT_TYPE).alias("found")
        )
        for block_index in range(last_block + 1):
            scanned = scanned.withColumn(
                "found", self._findings(items.filter(block == block_index))
            )
            if block_index < last_block:
                scanned = materialize_and_cleanup(scanned)
        return scanned

    def _findings(self, items: DataFrame) -> Column:
        """Build a column that merges previous matches with those for one block of items."""
        block = items.select("item_id", "text").toArrow()
        window_set = WindowSet(block["item_id"], block["text"], self.window)
        shared_window_set = WorkerSingleton(items.sparkSession, lambda: window_set)
        scan_udf = text_udf(
            lambda *columns: _scan_texts(shared_window_set.get(), *columns),
            _SCAN_RESULT_TYPE,
        )
        return scan_udf("row.text", "found.spans", "found.items")


class WindowSet:
    """A chained hash set of distinct benchmark windows, tracking the items that contain each."""

    def __init__(
        self, item_ids: pa.ChunkedArray, texts: pa.ChunkedArray, window_size: int
    ):
        words = split_words(texts.combine_chunks(), NON_ALPHANUMERIC)
        self.item_ids = item_ids.combine_chunks()
        self._vocabulary = words.vocabulary
        self._codes = words.codes

        starts, hashes = hash_shingles(words.bounds, words.hashes(), window_size)
        hash_order = np.argsort(hashes)
        starts = starts[hash_order]
        hashes = hashes[hash_order]
        lengths = np.minimum(count_remaining_words(words.bounds)[starts], window_size)
        is_new = np.diff(lengths, prepend=0) != 0
        for offset in range(window_size):
            codes = words.codes[starts + np.minimum(offset, lengths - 1)]
            is_new[1:] |= codes[1:] != codes[:-1]

        self._items = words.owners()[starts].astype(np.int32)
        self._item_bounds = np.append(np.flatnonzero(is_new), len(starts)).astype(
            np.int32
        )
        self._hashes = hashes[is_new]
        self._starts = starts[is_new].astype(np.int32)
        self.lengths = lengths[is_new].astype(np.int32)
        self._distinct_lengths = set(np.unique(self.lengths).tolist())

        bits = len(self._hashes).bit_length() + 1
        self._shift = np.uint64(64 - bits)
        chain_lengths = np.bincount(self._chain_of(self._hashes), minlength=1 << bits)
        self._chains = lengths_to_offsets(chain_lengths).astype(np.int32)

    def occurrences(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word index and the window index of every match."""
        hashes = words.hashes()
        remaining_words = count_remaining_words(words.bounds)
        matches = [np.empty((2, 0), np.int64)]
        ngram_hashes = hashes
        for length in range(1, max(self._distinct_lengths, default=0) + 1):
            if length in self._distinct_lengths:
                starts, window_indices = self._look_up(ngram_hashes)
                has_valid_length = (self.lengths[window_indices] == length) & (
                    remaining_words[starts] >= length
                )
                matches.append(
                    self._verified(
                        words,
                        starts[has_valid_length],
                        window_indices[has_valid_length],
                        length,
                    )
                )
            ngram_hashes = extend_hash(ngram_hashes[:-1], hashes[length:])
        return tuple(np.concatenate(matches, axis=1))

    def items_of(self, window_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's items, as paired positions in ``window_indices`` and ``item_ids``."""
        starts = self._item_bounds[window_indices]
        positions, entries = expand_ranges(
            starts, self._item_bounds[window_indices + 1] - starts
        )
        return positions, self._items[entries]

    def _chain_of(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> self._shift).view(np.int64)

    def _look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        chains = self._chain_of(hashes)
        starts = self._chains[chains]
        ends = self._chains[1:][chains]
        occupied = np.flatnonzero(ends > starts)
        positions, window_indices = expand_ranges(
            starts[occupied], (ends - starts)[occupied]
        )
        positions = occupied[positions]
        is_match = self._hashes[window_indices] == hashes[positions]
        return positions[is_match], window_indices[is_match]

    def _verified(
        self, words: Words, starts: np.ndarray, window_indices: np.ndarray, length: int
    ):
        is_match = np.ones(len(starts), bool)
        for offset in range(length):
            doc_words = words.vocabulary.take(words.codes[starts + offset])
            benchmark_words = self._vocabulary.take(
                self._codes[self._starts[window_indices] + offset]
            )
            is_match &= pc.equal(doc_words, benchmark_words).to_numpy(
                zero_copy_only=False
            )
        return np.stack([starts[is_match], window_indices[is_match]])


def _scan_texts(
    window_set: WindowSet, texts: pa.Array, spans: pa.Array, items: pa.Array
) -> pa.Array:
    """Find window matches and merge them with the spans and items from previous blocks."""
    words = split_words(texts, NON_ALPHANUMERIC)
    word_to_doc = words.owners()
    starts, matched_windows = window_set.occurrences(words)

    item_ids_by_doc = [set(prev_ids or ()) for prev_ids in items.to_pylist()]
    doc_indices, window_indices = np.unique(
        np.stack([word_to_doc[starts], matched_windows]), axis=1
    )
    positions, item_indices = window_set.items_of(window_indices)
    doc_indices, item_indices = np.unique(
        np.stack([doc_indices[positions], item_indices]), axis=1
    )
    for doc_index, item_id in zip(
        doc_indices.tolist(), window_set.item_ids.take(item_indices).to_pylist()
    ):
        item_ids_by_doc[doc_index].add(item_id)

    prev_spans = spans.flatten()
    prev_doc_starts = words.bounds[pc.list_parent_indices(spans).to_numpy()]
    merged_spans, n_hit = _merge_runs(
        words,
        np.concatenate(
            [starts, prev_doc_starts + prev_spans.field("first_word").to_numpy()]
        ),
        np.concatenate(
            [
                window_set.lengths[matched_windows],
                prev_spans.field("n_words").to_numpy(),
            ]
        ),
    )
    return to_structs(
        n_words=np.diff(words.bounds),
        n_hit=n_hit,
        spans=merged_spans,
        items=pa.array(
            [sorted(ids - {None}) for ids in item_ids_by_doc], pa.list_(pa.string())
        ),
    )


def _merge_runs(words: Words, starts: np.ndarray, lengths: np.ndarray):
    """Merge overlapping or adjacent word ranges, returning each text's spans and hit count."""
    order = np.argsort(starts)
    starts, max_ends = starts[order], np.maximum.accumulate((starts + lengths)[order])
    doc_indices = np.searchsorted(words.bounds, starts, "right") - 1
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = (starts[1:] > max_ends[:-1]) | (
        doc_indices[1:] != doc_indices[:-1]
    )
    starts = starts[is_span_start]
    ends = max_ends[np.roll(is_span_start, -1)]
    doc_indices = doc_indices[is_span_start]
    spans = to_structs(
        start=words.code_points(words.starts[starts], doc_indices),
        end=words.code_points(words.ends[ends - 1], doc_indices),
        first_word=starts - words.bounds[doc_indices],
        n_words=ends - starts,
    )
    offsets = np.searchsorted(doc_indices, np.arange(len(words.bounds)))
    return to_lists(offsets, spans), np.diff(lengths_to_offsets(ends - starts)[offsets])
