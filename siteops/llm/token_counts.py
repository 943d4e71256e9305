"""Count byte-pair encoding (BPE) tokens without materializing them.

A word's symbols form a linked list, and a heap orders the mergeable adjacent pairs by rank. The
token count is the initial symbol count minus the number of merges. An n-byte word takes O(n log n),
so long strings without whitespace are safe. Counting is one pass over full texts, with no shuffle.
"""

import json
import re
from collections.abc import Mapping
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length
from tokenizers import pre_tokenizers

from siteops.llm.arrays import lengths_to_offsets
from siteops.llm.frames import text_or_empty
from siteops.llm.pieces import PieceCache, supports_piecewise_encoding
from siteops.llm.tasks import WorkerSingleton, text_udf


def count_tokens(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Return each row's UTF-8 ``n_bytes`` and its ``n_tokens`` under a byte-level BPE tokenizer.

    No BOS or EOS tokens are added, and a special token in the text counts as one token. Both counts
    are 0 for null and empty texts. Duplicate rows are counted independently.
    """
    model = json.loads(tokenizer_json)["model"]
    unsupported_options = (
        "dropout",
        "ignore_merges",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )
    if (
        model["type"] != "BPE"
        or any(map(model.get, unsupported_options))
        or not supports_piecewise_encoding(tokenizer_json)
    ):
        raise ValueError("only plain byte-level BPE tokenizers can be counted")
    counter = WorkerSingleton(docs.sparkSession, lambda: TokenCounter(tokenizer_json))
    n_tokens = text_udf(lambda texts: counter.get().count(texts), "long")("text")
    n_bytes = octet_length(text_or_empty()).cast("long")
    return docs.select("doc_id", n_bytes.alias("n_bytes"), n_tokens.alias("n_tokens"))


class TokenCounter:
    """Pre-tokenizes text into words and counts the symbols remaining after BPE merges."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        merges = config["model"]["merges"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        )
        self._ranks = {tuple(pair): rank for rank, pair in enumerate(pairs)}
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]), key=len
        )
        self._specials = re.compile(
            "|".join(map(re.escape, reversed(special_tokens))) or "(?!)"
        )
        self._split = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str
        self._cache = PieceCache(
            lambda pieces: list(map(self._count_piece, pieces)), cut=True
        )

    def count(self, texts: pa.Array) -> pa.Array:
        text_offsets, piece_indices, counts = self._cache.apply(texts)
        return pa.array(
            np.diff(
                lengths_to_offsets(np.array(counts, np.int64)[piece_indices])[
                    text_offsets
                ]
            )
        )

    def _count_piece(self, piece: str) -> int:
        segments = self._specials.split(piece)
        n_tokens = len(segments) - 1
        for segment in segments:
            for word, _ in self._split(segment):
                n_tokens += len(word) - count_merges(word, self._ranks)
        return n_tokens


def count_merges(word: str, ranks: Mapping[tuple[str, str], int]) -> int:
    """Count the BPE merges applied to ``word``, lowest rank first and leftmost on ties."""
    get_rank = ranks.get
    heap = [
        (rank, i)
        for i, rank in enumerate(map(get_rank, pairwise(word)))
        if rank is not None
    ]
    heapify(heap)
    # The empty string is a sentinel for both ends of the list and a tombstone for merged symbols.
    symbols = [*word, ""]
    next_indices = list(range(1, len(word) + 2))
    prev_indices = list(range(-1, len(word)))
    n_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_indices[left]
        if get_rank((symbols[left], symbols[right])) != rank:
            continue
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = ""
        prev_index = prev_indices[left]
        next_index = next_indices[right]
        next_indices[left], prev_indices[next_index] = next_index, left
        n_merges += 1
        if (rank := get_rank((symbols[prev_index], merged))) is not None:
            heappush(heap, (rank, prev_index))
        if (rank := get_rank((merged, symbols[next_index]))) is not None:
            heappush(heap, (rank, left))
    return n_merges
