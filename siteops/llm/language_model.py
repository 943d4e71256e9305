"""Score documents with an n-gram language model smoothed by deleted interpolation.

Following Jelinek and Mercer (1980), a token's probability is a weighted mean of a uniform floor and
the maximum-likelihood estimates of every order. Weights are bucketed by the length of the longest
context seen in training and the log2 of its count. They are fitted by expectation-maximization on
10% of the training documents (the deleted fold), whose own counts are subtracted during fitting.
Scoring then uses the counts from all training documents.

All n-grams are counted without pruning, and the counts remain distributed.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, shiftright, when, xxhash64

from siteops.llm.blocks import Block, count_in_corpus, map_blocks, store_blocks
from siteops.llm.frames import materialize_and_cleanup
from siteops.llm.words import extend_hash, hash_strings
from siteops.storage.scratch import temporary_folder

_UNSEEN, _RETAINED, _DELETED = range(3)
_FOLDS = 10
# Words never contain spaces, so they can't be confused with these sentinel tokens.
_START, _END = hash_strings(pa.array(["start of text", "end of text"]))

_LEVELS = 64
# Held-out tokens are aggregated by their estimates, each quantized to half a bit in one byte.
_STEPS_PER_BIT, _IMPOSSIBLE = 2, 255
_MAX_ORDER = 6

_SCORES_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"


@dataclass(frozen=True)
class _CorpusStats:
    """Document and token totals of the corpus used to count n-grams."""

    docs: int
    tokens: int


def score_documents(docs: DataFrame, held_out: Column, order: int = 3) -> DataFrame:
    """Train on rows where ``held_out`` is false or null, then score every row.

    Text is split on ASCII whitespace, A-Z is lowercased, and an end token is appended, so null or
    blank text has one token. Duplicate rows each count. The output includes ``held_out`` and:

    - ``score``: the model's log10 probability of the text, and its per-token ``perplexity``;
    - ``base_score``: the log10 probability under an add-one smoothed unigram baseline;
    - ``n_tokens``, of which ``n_known`` are in the vocabulary, and the total ``train_tokens``.

    Out-of-vocabulary words share one extra vocabulary entry. With no training rows, both scores
    are 0.
    """
    if not 1 <= order <= _MAX_ORDER:
        raise ValueError(f"the order must be from 1 to {_MAX_ORDER}")
    in_deleted_fold = pmod(xxhash64("doc_id", "text"), lit(_FOLDS)) == 0
    split = when(held_out, _UNSEEN).when(in_deleted_fold, _DELETED).otherwise(_RETAINED)
    with temporary_folder(docs.sparkSession, "ngrams") as temp_dir:
        return materialize_and_cleanup(
            _compute_scores(store_blocks(docs, temp_dir, split), order, temp_dir)
        )


def _compute_scores(blocks: DataFrame, order: int, temp_dir: str) -> DataFrame:
    is_training = col("kind") != _UNSEEN
    deleted = blocks.filter(col("kind") == _DELETED)

    blocks_with_counts = blocks
    tuning_blocks = deleted
    vocab_size = 0
    for length in range(1, order + 1):
        key_fn = partial(_highest_order_ngrams, length=length)
        counts = materialize_and_cleanup(
            count_in_corpus(blocks, key_fn, is_training), temp_dir
        )
        fold_counts = materialize_and_cleanup(
            count_in_corpus(deleted, key_fn), temp_dir
        )
        fold_counts = fold_counts.select("block", col("totals").alias(f"own{length}"))
        totals = counts.select("block", col("totals").alias(f"all{length}"))
        blocks_with_counts = blocks_with_counts.join(totals, "block")
        tuning_blocks = tuning_blocks.join(totals, "block").join(fold_counts, "block")
        if length == 1:
            vocab_size = counts.agg(F.sum("n_distinct")).first()[0] or 0

    training_stats = _compute_corpus_stats(blocks.filter(is_training))
    retained_stats = _compute_corpus_stats(blocks.filter(col("kind") == _RETAINED))
    weights = _learn_weights(tuning_blocks, order, retained_stats, 1 / (vocab_size + 1))
    score_fn = partial(
        _score_block, training=training_stats, vocabulary=vocab_size, weights=weights
    )
    return map_blocks(blocks_with_counts, score_fn, _SCORES_SCHEMA).withColumns(
        {
            "train_tokens": lit(training_stats.tokens).cast("long"),
            "perplexity": F.pow(10.0, -col("score") / col("n_tokens")),
        }
    )


def _compute_corpus_stats(blocks: DataFrame) -> _CorpusStats:
    n_docs, n_words = (
        total or 0 for total in blocks.agg(F.sum("n_docs"), F.sum("n_words")).first()
    )
    return _CorpusStats(n_docs, n_docs + n_words)


def _hash_ngrams(block: Block, order: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return document offsets and, per order, the hash of the n-gram ending at each token."""
    offsets, words = block.words()
    tokens = np.insert(words, offsets[1:], _END)
    doc_starts = offsets[:-1] + np.arange(len(offsets) - 1)
    ngrams = [tokens]
    while len(ngrams) < order:
        ngrams.append(
            extend_hash(_lag_within_documents(ngrams[-1], doc_starts, _START), tokens)
        )
    return doc_starts, ngrams


def _highest_order_ngrams(block: Block, length: int) -> np.ndarray:
    return _hash_ngrams(block, length)[1][-1]


def _lag_within_documents(
    values: np.ndarray, doc_starts: np.ndarray, fill_value
) -> np.ndarray:
    shifted = np.roll(values, 1)
    shifted[doc_starts] = fill_value
    return shifted


def _counts(
    block: Block, order: int, delete_own: bool
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Like ``_hash_ngrams``, but return each n-gram's count instead of its hash."""
    doc_starts, ngrams = _hash_ngrams(block, order)
    counts = []
    for length, keys in enumerate(ngrams, 1):
        totals = block.totals(f"all{length}") - (
            block.totals(f"own{length}") if delete_own else 0
        )
        counts.append(totals[np.unique(keys, return_inverse=True)[1]])
    return doc_starts, counts


def _estimate_ngram_probabilities(
    doc_starts: np.ndarray, counts: list[np.ndarray], stats: _CorpusStats
):
    """Return each token's bucket and its maximum-likelihood estimate for each order.

    Every word is followed by a token, so a context's count equals that of the matching n-gram.
    """
    context_counts = [np.full(len(counts[0]), stats.tokens)]
    context_counts += [
        _lag_within_documents(count, doc_starts, stats.docs) for count in counts[:-1]
    ]
    buckets = np.zeros(len(counts[0]), np.int64)
    for length, context_count in enumerate(context_counts, 1):
        buckets = np.where(
            context_count > 0, length * _LEVELS + np.frexp(context_count)[1], buckets
        )
    return buckets, [
        count / np.maximum(total, 1) for count, total in zip(counts, context_counts)
    ]


def _learn_weights(
    deleted: DataFrame, order: int, retained: _CorpusStats, floor: float
) -> np.ndarray:
    """Fit interpolation weights for the uniform floor and each order, one row per bucket."""

    def build_histogram(block: Block) -> dict:
        cells, estimates = _estimate_ngram_probabilities(
            *_counts(block, order, delete_own=True), retained
        )
        for estimate in estimates:
            with np.errstate(divide="ignore"):
                quantized = np.minimum(
                    np.rint(-_STEPS_PER_BIT * np.log2(estimate)), _IMPOSSIBLE
                )
            cells = cells << 8 | quantized.astype(np.int64)
        cells, token_counts = np.unique(cells, return_counts=True)
        return {"cell": cells, "tokens": token_counts}

    def fit_bucket(histogram: pa.Table) -> pa.Table:
        histogram = histogram.sort_by("cell")
        bucket = histogram["bucket"][0].as_py()
        shifts = 8 * (order - 1 - np.arange(bucket // _LEVELS))
        quantized = histogram["cell"].to_numpy()[:, None] >> shifts & 0xFF
        estimates = np.where(
            quantized == _IMPOSSIBLE, 0, np.exp2(-quantized / _STEPS_PER_BIT)
        )
        likelihoods = np.insert(estimates, 0, floor, axis=1)
        weights = fit_mixture_weights(likelihoods, histogram["tokens"].to_numpy())
        return pa.table({"bucket": [bucket], "weights": [weights]})

    weights_by_bucket = dict(
        map_blocks(deleted, build_histogram, "cell long, tokens long")
        .groupBy("cell")
        .agg(F.sum("tokens").alias("tokens"))
        .withColumn("bucket", shiftright("cell", 8 * order))
        .groupBy("bucket")
        .applyInArrow(fit_bucket, "bucket long, weights array<double>")
        .collect()
    )
    weight_table = np.zeros(((order + 1) * _LEVELS, order + 1))
    for length in range(order + 1):
        # Forward-fill buckets with no held-out tokens from the next lower-count bucket.
        weights = 1 / (length + 1)
        for bucket in range(length * _LEVELS, (length + 1) * _LEVELS):
            weight_table[bucket, : length + 1] = weights = weights_by_bucket.get(
                bucket, weights
            )
    return weight_table


def fit_mixture_weights(likelihoods: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Fit one mixture weight per column to maximize the likelihood of rows weighted by ``counts``.

    Each column gets a pseudocount of 1 so that no weight reaches 0. The objective is strictly
    concave, and expectation-maximization runs until convergence.
    """
    weights = np.full(likelihoods.shape[1], 1 / likelihoods.shape[1])
    while True:
        expected_counts = 1 + weights * (
            (counts / (likelihoods @ weights)) @ likelihoods
        )
        weights, previous_weights = expected_counts / expected_counts.sum(), weights
        if np.abs(weights - previous_weights).max() < 1e-7:
            return weights


def _score_block(
    block: Block, training: _CorpusStats, vocabulary: int, weights: np.ndarray
) -> dict:
    doc_starts, counts = _counts(block, weights.shape[1] - 1, delete_own=False)
    buckets, estimates = _estimate_ngram_probabilities(doc_starts, counts, training)
    components = [1 / (vocabulary + 1), *estimates]
    token_probs = sum(
        weight[buckets] * component for weight, component in zip(weights.T, components)
    )
    baseline_probs = (counts[0] + 1) / (training.tokens + vocabulary + 1)
    return {
        "doc_id": block.keys().field("doc_id"),
        "held_out": np.full(len(doc_starts), block["kind"] == _UNSEEN),
        "n_tokens": np.diff(doc_starts, append=len(token_probs)),
        "n_known": np.add.reduceat(counts[0] > 0, doc_starts, dtype=np.int64),
        "base_score": np.add.reduceat(np.log10(baseline_probs), doc_starts),
        "score": np.add.reduceat(np.log10(token_probs), doc_starts),
    }
