"""Cache tokenization results per distinct piece of text, for tokenizers that support it.

A byte-level tokenizer pre-tokenizes with a regex before merging, and tokens never cross those
boundaries. Text can therefore be split wherever the regex is guaranteed to split, and most of the
resulting pieces are cache hits.
"""

import json
import os
from collections.abc import Callable
from pathlib import Path
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa

from siteops.llm.arrays import from_binaries, to_binaries
from siteops.llm.words import WHITESPACE

FOLDER_VARIABLE = "TOKENIZER_DIR"

_STOPS = b".,;:!?"
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = b"\xc2\x9a\x80\x81"
_CACHE_BYTES, _ENTRY_BYTES = 100 << 20, 130

Value = TypeVar("Value")


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """Read a tokenizer's JSON definition. It is broadcast, so executors don't need the file."""
    return Path(folder or os.environ[FOLDER_VARIABLE], name).read_text(encoding="utf-8")


def supports_piecewise_encoding(tokenizer_json: str) -> bool:
    """Return whether encoding a text piece by piece gives the same tokens as encoding it whole."""
    config = json.loads(tokenizer_json)
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or set(token["content"].encode()) & set(WHITESPACE + _STOPS)
            for token in config["added_tokens"]
        )
    )


class PieceCache(Generic[Value]):
    """A size-bounded cache of per-piece results that computes cache misses in batches."""

    def __init__(self, compute: Callable[[list[str]], list[Value]], cut: bool):
        self._compute, self._cut = compute, cut
        self._known: dict[bytes, Value] = {}
        self._bytes = 0

    def apply(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[Value]]:
        """Return each text's piece offset, each piece's index into the results, and the results."""
        text_offsets, data = from_binaries(texts.fill_null(""), np.uint8)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        if self._cut:
            is_boundary[_find_safe_splits(data)] = True
        piece_offsets = np.flatnonzero(is_boundary)
        encoded = to_binaries(piece_offsets, data).dictionary_encode()
        unique_pieces = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        return (
            np.searchsorted(piece_offsets, text_offsets),
            encoded.indices.to_numpy(),
            self._get(unique_pieces),
        )

    def _get(self, pieces: list[bytes]) -> list[Value]:
        if self._bytes > _CACHE_BYTES:
            self._known, self._bytes = {}, 0
        results = list(map(self._known.get, pieces))
        miss_indices = [index for index, result in enumerate(results) if result is None]
        uncached = [pieces[index] for index in miss_indices]
        for index, result in zip(
            miss_indices, self._compute(list(map(bytes.decode, uncached)))
        ):
            results[index] = self._known[pieces[index]] = result
        self._bytes += _ENTRY_BYTES * len(uncached) + 2 * sum(map(len, uncached))
        return results


def _find_safe_splits(data: np.ndarray) -> np.ndarray:
    """Find whitespace after non-whitespace, and sentence punctuation after ASCII alphanumerics."""

    def byte_mask(byte_values) -> np.ndarray:
        return np.isin(np.arange(256), list(byte_values))

    delimiter_mask = data.tobytes().translate(byte_mask(WHITESPACE + _STOPS).tobytes())
    offsets = np.flatnonzero(np.frombuffer(delimiter_mask, bool))
    prev_byte, second_prev_byte = (
        data.take(offsets - lag, mode="clip") for lag in (1, 2)
    )
    after_multibyte_text = (prev_byte >= 0x80) & ~byte_mask(_UNICODE_SPACE_BYTES)[
        second_prev_byte
    ]
    after_text = byte_mask(range(0x21, 0x7F))[prev_byte] | after_multibyte_text
    after_alnum = byte_mask(code for code in range(128) if chr(code).isalnum())[
        prev_byte
    ]
    return offsets[
        np.where(byte_mask(WHITESPACE)[data[offsets]], after_text, after_alnum)
    ]
