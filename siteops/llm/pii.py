"""PII detection and redaction using regex patterns and a skip-chain CRF tagger.

The tagger labels every token. Skip edges link each repeated token (ignoring case and punctuation)
to its first occurrence in the document, so context at one mention informs the others at any
distance. Secrets matched by a context pattern, and their repeats, are flagged even if the training
data had no similar examples.

Tagging is a single pass over full texts, with no shuffle. Only training uses a sample.
"""

from bisect import bisect_left
from collections.abc import Callable
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, octet_length, struct

from siteops.llm.arrays import iter_text_chunks
from siteops.llm.frames import bounded_sample, row_as_struct
from siteops.llm.pii_patterns import (
    KINDS,
    SECRET_HINT,
    Span,
    find_context_spans,
    in_order,
    pattern_spans,
    weak_spans,
)
from siteops.llm.skip_chain import FEATURE_BITS, Graph, SkipChainCRF
from siteops.llm.spans import replace_spans
from siteops.llm.tasks import text_udf
from siteops.llm.words import WHITESPACE, extend_hash, hash_strings, split_words

_SEPARATORS = WHITESPACE + b"=:;,\"'`<>[]{}|!?*#$&%/\\"
# Regex replacements that map a token to its word shape, such as "Aa" or "9.9.9.9".
_SHAPE_RULES = (
    (r"\p{Lu}+", "A"),
    (r"[\p{Ll}\p{Lo}]+", "a"),
    ("[0-9]+", "9"),
    ("[Aa9]{4,}", "X"),
)
_TRAINING_BATCH_BYTES = 128 << 10
# Small enough for a batch's belief propagation messages to fit in the CPU cache.
_TAGGING_BATCH_BYTES = 32 << 10

_SPANS_TYPE = "array<struct<kind: string, start: long, end: long>>"
_ARROW_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


@dataclass(frozen=True)
class _Tokens:
    """A tokenized batch of texts: the CRF graph, plus each token's text index and offsets."""

    graph: Graph
    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def graph_of(self, text_slice: slice) -> Graph:
        """Return the subgraph for a slice of texts.

        Relies on edges being sorted by target node and never crossing text boundaries.
        """
        start, end = np.searchsorted(self.owners, [text_slice.start, text_slice.stop])
        chain, skips = (
            edges[:, slice(*np.searchsorted(edges[1], [start, end]))] - start
            for edges in (self.graph.chain, self.graph.skips)
        )
        return Graph(self.graph.features[:, start:end], chain, skips)


@dataclass(frozen=True)
class PiiTagger:
    """Detects spans of the PII kinds in ``pii_patterns.KINDS``.

    Null and empty texts have no spans, and duplicate rows get identical spans. A kind missing from
    the training data can only be detected by its format pattern or a secret context pattern.
    """

    crf: SkipChainCRF

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        annotate: Callable[[str], list[Span]] = weak_spans,
        sample_bytes: int = 12 << 20,
        steps: int = 200,
    ) -> "PiiTagger":
        """Train on up to ``sample_bytes`` of whole documents, labelled by ``annotate``."""
        text_df = docs.select("doc_id", "text")
        row_bytes = octet_length("text") + 16
        sample_df = bounded_sample(
            text_df, struct("doc_id", "text"), row_bytes, sample_bytes
        )
        texts = pc.unique(sample_df.select("text").toArrow()["text"])
        batches = []
        for chunk in iter_text_chunks(texts, _TRAINING_BATCH_BYTES):
            tokens = _tokenize(texts[chunk])
            spans = map(annotate, texts[chunk].to_pylist())
            batches.append((tokens.graph, _label_tokens(tokens, spans)))
        return cls(SkipChainCRF.fit(batches, len(KINDS) + 1, steps))

    def report(self, docs: DataFrame) -> DataFrame:
        """Return ``pattern_spans`` and all ``spans`` for each row, sorted by start, then kind.

        Pattern spans are always kept. Secrets matched by context are trimmed around them, and CRF
        predictions are added only where they overlap neither.
        """
        tagged_df = docs.select("doc_id", self._find("text").alias("found"))
        return tagged_df.select("doc_id", "found.*")

    def redact(self, docs: DataFrame) -> DataFrame:
        """Replace each PII span with a placeholder for its kind, such as ``<EMAIL>``."""
        tagged_df = docs.select(row_as_struct(docs), self._find("text").alias("found"))
        return replace_spans(
            tagged_df, col("found.spans"), lambda span: f"<{span['kind'].upper()}>"
        )

    def _find(self, text_col: str) -> Column:
        return text_udf(
            self.tag, f"struct<pattern_spans: {_SPANS_TYPE}, spans: {_SPANS_TYPE}>"
        )(text_col)

    def tag(self, texts: pa.Array) -> pa.StructArray:
        """Detect PII spans in a batch of texts."""
        pattern_matches = [[] for _ in range(len(texts))]
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, "[0-9@]")
        ).to_pylist():
            pattern_matches[row] = pattern_spans(texts[row].as_py())

        spans = list(pattern_matches)
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, SECRET_HINT)
        ).to_pylist():
            spans[row] = _add_secret_spans(texts[row].as_py(), pattern_matches[row])

        tokens = _tokenize(texts)
        graphs = map(tokens.graph_of, iter_text_chunks(texts, _TAGGING_BATCH_BYTES))
        predictions = [self.crf.marginals(graph).argmax(axis=0) for graph in graphs]
        labels = np.concatenate([np.zeros(0, np.int64), *predictions])
        has_prev = np.zeros(len(labels), bool)
        has_prev[tokens.graph.chain[1]] = True
        tagged_nodes = np.flatnonzero(labels)
        rows, row_starts = np.unique(tokens.owners[tagged_nodes], return_index=True)
        for row, nodes in zip(rows, np.split(tagged_nodes, row_starts[1:])):
            predicted_spans = _build_tagged_spans(
                tokens, nodes, labels, has_prev, spans[row]
            )
            spans[row] = in_order(spans[row] + predicted_spans)
        arrays = [
            pa.array(pattern_matches, _ARROW_SPANS_TYPE),
            pa.array(spans, _ARROW_SPANS_TYPE),
        ]
        return pa.StructArray.from_arrays(arrays, ["pattern_spans", "spans"])


def _add_secret_spans(text: str, pattern_matches: list[Span]) -> list[Span]:
    """Return ``pattern_matches`` plus secrets matched by context, trimmed to avoid overlap."""
    secret_mask = np.zeros(len(text) + 1, bool)
    for _, start, end in find_context_spans(text, ["secret"]):
        secret_mask[start:end] = True
    for _, start, end in pattern_matches:
        secret_mask[start:end] = False
    intervals = (
        np.flatnonzero(np.diff(secret_mask, prepend=False)).reshape(-1, 2).tolist()
    )
    return in_order(
        pattern_matches + [Span("secret", *interval) for interval in intervals]
    )


def _tokenize(texts: pa.Array) -> _Tokens:
    words = split_words(texts, _SEPARATORS, fold=False)
    prev_byte = words.data[words.starts - 1]
    positions = np.arange(len(words.codes))
    text_ids = words.owners()
    vocab_ids = words.codes
    vocab = pc.utf8_rtrim(words.vocabulary, ".")
    lengths = pc.utf8_length(vocab).to_numpy()[vocab_ids]

    lower_vocab = pc.utf8_lower(vocab)
    normalized_hashes = hash_strings(
        pc.replace_substring_regex(lower_vocab, r"[^\pL\pN]+", "")
    )[vocab_ids]
    group_keys = extend_hash(normalized_hashes, text_ids.astype(np.uint64))
    group_ids = pa.array(group_keys).dictionary_encode().indices.to_numpy()

    def find_first_occurrences(candidates: np.ndarray) -> np.ndarray:
        first_by_group = np.full(len(positions), len(positions))
        np.minimum.at(first_by_group, group_ids[candidates], candidates)
        return first_by_group[group_ids]

    first_positions = find_first_occurrences(positions)
    repeats = np.flatnonzero(first_positions != positions)
    # Truecasing: a lowercase token uses its first capitalized form in the same document, if any.
    has_upper = pc.not_equal(vocab, lower_vocab).to_numpy(zero_copy_only=False)[
        vocab_ids
    ]
    first_cased = find_first_occurrences(np.flatnonzero(has_upper))
    vocab_ids = vocab_ids[
        np.where(has_upper | (first_cased == len(positions)), positions, first_cased)
    ]

    vocab_shapes = vocab
    for pattern, replacement in _SHAPE_RULES:
        vocab_shapes = pc.replace_substring_regex(vocab_shapes, pattern, replacement)
    shape = hash_strings(vocab_shapes)[vocab_ids]
    lowercase_hashes = hash_strings(pc.utf8_lower(words.vocabulary))

    def get_context_hashes(offset: int) -> np.ndarray:
        shifted = positions + offset
        in_bounds = (shifted >= words.bounds[text_ids]) & (
            shifted < words.bounds[text_ids + 1]
        )
        return lowercase_hashes[words.codes.take(shifted, mode="clip")] * in_bounds

    adjacent = np.flatnonzero((np.diff(positions) == 1) & (np.diff(text_ids) == 0))
    prev_shape, next_shape = np.zeros((2, len(positions)), np.uint64)
    prev_shape[adjacent + 1], next_shape[adjacent] = (
        shape[adjacent],
        shape[adjacent + 1],
    )
    templates = [
        np.zeros_like(shape),
        shape,
        extend_hash(shape, np.minimum(lengths, 24).astype(np.uint64)),
        extend_hash(shape, prev_byte),
        extend_hash(shape, prev_shape),
        extend_hash(shape, next_shape),
        hash_strings(pc.utf8_slice_codeunits(vocab, 0, 3))[vocab_ids],
        get_context_hashes(-2),
        get_context_hashes(-1),
        get_context_hashes(1),
    ]
    features = np.empty((len(templates), len(positions)), np.int32)
    for index, template in zip(np.arange(len(templates), dtype=np.uint64), templates):
        features[index] = extend_hash(template + index, index) >> np.uint64(
            64 - FEATURE_BITS
        )

    chain = np.stack([adjacent, adjacent + 1])
    skips = np.stack([first_positions[repeats], repeats])
    starts = words.code_points(words.starts[positions], text_ids)
    return _Tokens(Graph(features, chain, skips), text_ids, starts, starts + lengths)


def _label_tokens(tokens: _Tokens, spans_by_text) -> np.ndarray:
    """Label each token with the kind of an overlapping span, or 0 if there is none."""
    labels = np.zeros(len(tokens.owners), np.int64)
    for row, spans in enumerate(spans_by_text):
        token_slice = slice(*np.searchsorted(tokens.owners, [row, row + 1]))
        for kind, start, end in spans:
            first = np.searchsorted(tokens.ends[token_slice], start, "right")
            labels[token_slice][
                first : np.searchsorted(tokens.starts[token_slice], end)
            ] = (KINDS.index(kind) + 1)
    return labels


def _build_tagged_spans(
    tokens: _Tokens,
    nodes: np.ndarray,
    labels: np.ndarray,
    has_prev: np.ndarray,
    rule_spans: list[Span],
) -> list[Span]:
    """Merge a text's adjacent same-kind tokens into spans, skipping overlaps with ``rule_spans``."""
    starts = [span.start for span in rule_spans]
    max_ends = list(accumulate((span.end for span in rule_spans), max, initial=0))
    spans, prev_node = [], None
    for node in nodes.tolist():
        span = Span(
            KINDS[labels[node] - 1], int(tokens.starts[node]), int(tokens.ends[node])
        )
        if (
            span.start == span.end
            or max_ends[bisect_left(starts, span.end)] > span.start
        ):
            continue
        if has_prev[node] and prev_node == node - 1 and spans[-1].kind == span.kind:
            span = span._replace(start=spans.pop().start)
        spans.append(span)
        prev_node = node
    return spans
