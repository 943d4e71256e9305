"""Vectorized word tokenization for batches of texts, avoiding a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from siteops.llm.arrays import (
    lengths_to_offsets,
    from_binaries,
    offsets_to_row_indices,
    to_binaries,
)

# Sets of ASCII word separators.
WHITESPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# Fibonacci hashing constant: the odd integer nearest to 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words from a batch of texts, flattened in row order."""

    vocabulary: pa.StringArray  # Distinct words
    codes: np.ndarray  # Vocabulary index of each word
    bounds: np.ndarray  # Offset of each text's words in ``codes``
    data: np.ndarray  # UTF-8 bytes of the texts, each terminated by a newline
    text_starts: np.ndarray  # Byte offset of each text in ``data``
    starts: np.ndarray  # Byte offset of each word in ``data``
    ends: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the row index of the text containing each word."""
        return offsets_to_row_indices(self.bounds)

    def hashes(self) -> np.ndarray:
        return hash_strings(self.vocabulary)[self.codes]

    def code_points(self, positions: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
        """Convert byte offsets in ``data`` to code point offsets within their respective texts."""
        continuation_offsets = np.flatnonzero(self.data >> 6 == 0b10)
        text_starts = self.text_starts - np.searchsorted(
            continuation_offsets, self.text_starts
        )
        return (
            positions
            - np.searchsorted(continuation_offsets, positions)
            - text_starts[row_indices]
        )


def split_words(
    texts: pa.Array, separators: bytes = WHITESPACE, fold: bool = True
) -> Words:
    """Split texts on ASCII separators, which must include newline. ``fold`` lowercases A-Z."""
    terminated_texts = pc.binary_join_element_wise(
        texts.cast(pa.string()).fill_null(""), "", "\n"
    )
    text_starts, data = from_binaries(terminated_texts, np.uint8)
    raw_bytes = data.tobytes()
    in_word = np.frombuffer(
        raw_bytes.translate(bytes(b not in separators for b in range(256))), bool
    )
    word_boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    starts = word_boundaries[0::2]
    ends = word_boundaries[1::2]
    word_bytes = raw_bytes.translate(
        bytes(range(256)).lower() if fold else None, separators
    )
    words = to_binaries(
        lengths_to_offsets(ends - starts), np.frombuffer(word_bytes, np.uint8)
    )
    encoded = words.view(pa.string()).dictionary_encode()
    offsets = np.searchsorted(starts, text_starts)
    codes = encoded.indices.to_numpy()
    return Words(encoded.dictionary, codes, offsets, data, text_starts, starts, ends)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def extend_hash(sequence_hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """Combine the hash of each word sequence with the hash of its next word."""
    return (
        sequence_hashes ^ (sequence_hashes >> np.uint64(32))
    ) * _HASH_MULTIPLIER + word_hashes


def count_remaining_words(offsets: np.ndarray) -> np.ndarray:
    """Count the words from each word to the end of its text, inclusive."""
    return np.repeat(offsets[1:], np.diff(offsets)) - np.arange(offsets[-1])


def hash_shingles(
    offsets: np.ndarray, word_hashes: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and hash of every shingle of ``length`` words within each text.

    A text with at least one but fewer than ``length`` words produces a single shingle.
    """
    n_remaining = count_remaining_words(offsets)
    shingle_hashes = word_hashes
    for step in range(1, length):
        shingle_hashes = np.where(
            n_remaining > step,
            extend_hash(shingle_hashes, np.roll(word_hashes, -step)),
            shingle_hashes,
        )
    is_start = n_remaining >= length
    is_start[offsets[:-1][np.diff(offsets) > 0]] = True
    starts = np.flatnonzero(is_start)
    return starts, shingle_hashes[starts]
