"""Toxicity scoring with a factorization machine over hashed terms.

Each document is represented as a set of terms, lowercased and hashed to 22 bits. Terms are
alphanumeric words and their stems, so inflected forms of an insult share features. Features are
binary rather than frequency-based, so one insult in a long text isn't diluted. Pairwise
interactions capture terms that are toxic only in combination, such as an insult and a group name.

Every term in the labelled documents gets a weight and latent factors; regularization alone limits
its influence. Spark extracts and materializes the terms, and training loads them one bounded block
at a time. Inference scores full texts in a single pass without a shuffle.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    explode,
    first,
    lit,
    log,
    pmod,
    size,
    sqrt,
    when,
    xxhash64,
)

from siteops.llm.arrays import (
    distinct_per_row,
    from_binaries,
    from_lists,
    to_binaries,
    to_lists,
)
from siteops.llm.factorization import FactorizationMachine
from siteops.llm.frames import bounded_sample, materialize_and_cleanup
from siteops.llm.tasks import text_udf
from siteops.llm.words import NON_ALPHANUMERIC, hash_strings, split_words
from siteops.storage.scratch import materialize, temporary_folder

THRESHOLD = 0.7

# Caps the model size. With fewer buckets, harmless words often collide with insults.
_HASH_BUCKETS = 1 << 22
# Word prefixes serve as language-independent stems (McNamee, Nicholas and Mayfield, 2009).
_STEM_LENGTHS = 4, 5
# Critical value of the G-test at p = 0.001.
_G_CRITICAL_VALUE = 10.83
_TYPICAL_ERROR = 0.25
# L2-to-L1 penalty ratio and factor learning rate, for rows of ``_SHORT_ROW`` terms.
_FACTOR_PENALTY = 5
_FACTOR_RATE = 0.1
_SHORT_ROW = 25
# Terms in fewer rows get a higher factor penalty, so their context-free linear weight dominates.
_FEW_ROWS = 100

_BATCH_ROWS = 512
# Terms per block (about 32 MB) and the number of passes over all blocks.
_BLOCK_TERMS, _PASSES = 8 << 20, 3


@dataclass(frozen=True)
class ToxicityModel:
    """Deterministic toxicity classifier. Null or empty texts score as having no known terms."""

    terms: np.ndarray
    machine: FactorizationMachine

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        sample_rows: int = 100_000,
        n_factors: int = 8,
        steps: int = 1500,
        dropout: float = 0.2,
    ) -> "ToxicityModel":
        """Train on at most ``sample_rows`` of ``labels`` (``doc_id`` and ``toxic``, 0 or 1).

        Invalid labels and labels with no matching document are ignored. Labels for the same id or
        for duplicate texts are averaged into one example. With no examples, every score is 0.5.
        Insults tend to co-occur, so training masks a ``dropout`` fraction of each text's terms
        (Wager, Wang and Liang, 2013).
        """
        valid_df = labels.filter(
            col("toxic").cast("int").isin(0, 1) & col("doc_id").isNotNull()
        )
        mean_labels_df = valid_df.groupBy("doc_id").agg(
            avg(col("toxic").cast("int")).alias("label")
        )
        sample_df = bounded_sample(mean_labels_df, col("doc_id"), lit(1), sample_rows)
        with temporary_folder(docs.sparkSession, "examples") as temp_dir:
            examples_df = materialize_and_cleanup(
                _build_examples(docs, sample_df), temp_dir
            )
            agg_exprs = F.count("*"), coalesce(F.sum("label"), lit(0.0))
            n_examples, n_toxic = examples_df.agg(*agg_exprs).first()
            term_stats = _compute_term_statistics(examples_df, n_examples, n_toxic)
            terms, doc_freq, g_statistic, row_length = (
                column.to_numpy() for column in term_stats.columns
            )
            # Set each term's L1 penalty to its gradient noise, typical error * sqrt(doc_freq), and
            # reduce it as the term's association with the label exceeds the critical value.
            significance = np.maximum(g_statistic / _G_CRITICAL_VALUE, 1) ** 2
            l1_penalty = _TYPICAL_ERROR / (
                np.sqrt(doc_freq, dtype=np.float32) * significance * (1 - dropout)
            )
            # Long rows have many term pairs, so small factors could add up to a false positive.
            length_scale = np.maximum(row_length / _SHORT_ROW, 1)
            rarity_scale = np.sqrt(1 + _FEW_ROWS / doc_freq, dtype=np.float32)
            model = FactorizationMachine.fit(
                _iter_batches(
                    _split_into_blocks(examples_df, terms, doc_freq.sum(), temp_dir),
                    steps,
                    dropout,
                ),
                prior=(n_toxic + 1) / (n_examples + 2),
                lasso=l1_penalty,
                ridge=_FACTOR_PENALTY * length_scale * rarity_scale * l1_penalty,
                factor_rates=_FACTOR_RATE * np.minimum(significance / length_scale, 1),
                n_factors=n_factors,
            )
        return cls(terms, model)

    def score(self, text: Column | str = "text") -> Column:
        """Return a column with the probability that each text is toxic."""
        return text_udf(self.predict, "double")(text)

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Keep only the documents that score below ``threshold``."""
        return docs.filter(self.score() < threshold)

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return toxicity scores for a batch of texts."""
        return pa.array(
            self.machine.predict(*_build_features(self.terms, *_hash_terms(texts)))
        )


def _hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(texts, NON_ALPHANUMERIC)
    vocabulary = pc.utf8_lower(words.vocabulary)
    term_hashes = [hash_strings(vocabulary)]
    for stem_length in _STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(vocabulary, 0, stem_length).dictionary_encode()
        term_hashes.append(hash_strings(stems.dictionary)[stems.indices.to_numpy()])
    offsets, codes = distinct_per_row(words.bounds, words.codes)
    buckets = np.stack(term_hashes, axis=1).astype(np.int32) & (_HASH_BUCKETS - 1)
    return distinct_per_row(offsets * len(term_hashes), buckets[codes].ravel())


def _build_features(vocabulary: np.ndarray, offsets: np.ndarray, terms: np.ndarray):
    """Map each row's terms to ``vocabulary`` indices. Drop unseen terms, which have no weight."""
    term_to_index = np.full(_HASH_BUCKETS, -1, np.int32)
    term_to_index[vocabulary] = np.arange(len(vocabulary))
    feature_indices = term_to_index[terms]
    known_positions = np.flatnonzero(feature_indices >= 0)
    return np.searchsorted(known_positions, offsets), feature_indices[known_positions]


def _build_examples(docs: DataFrame, sampled_labels: DataFrame) -> DataFrame:
    """Deduplicate the sampled documents by their set of ``terms``, averaging ``label``."""
    hash_terms_udf = text_udf(lambda texts: to_lists(*_hash_terms(texts)), "array<int>")
    return (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select("label", hash_terms_udf("text").alias("terms"))
        .groupBy(xxhash64("terms").alias("example"))
        .agg(avg("label").alias("label"), first("terms").alias("terms"))
        .withColumn("size", size("terms").cast("long"))
    )


def _split_into_blocks(
    examples: DataFrame, terms: np.ndarray, n_entries: int, temp_dir: str
) -> list[DataFrame]:
    """Encode ``features`` as bytes and partition the examples into blocks that fit in memory."""

    def to_features(term_lists: pa.Array) -> pa.Array:
        return to_binaries(*_build_features(terms, *from_lists(term_lists)))

    n_blocks = math.ceil(n_entries / _BLOCK_TERMS)
    if not n_blocks:
        return []
    features_col = arrow_udf(to_features, "binary")("terms").alias("features")
    block_col = pmod("example", lit(n_blocks)).alias("block")
    partitioned_df = materialize(
        examples.select("example", "label", features_col, block_col),
        "block",
        within=temp_dir,
    )
    return [
        partitioned_df.filter(col("block") == block_id) for block_id in range(n_blocks)
    ]


def _iter_batches(
    blocks: list[DataFrame], steps: int, dropout: float
) -> Iterator[tuple]:
    """Yield seeded mini-batches of (offsets, features, labels), covering every row in each pass."""
    rng = np.random.default_rng(0)
    block_schedule = blocks * _PASSES if len(blocks) > 1 else blocks
    for block_df in block_schedule:
        rows = block_df.toArrow().sort_by("example").combine_chunks()
        if not len(rows):
            continue
        n_batches = math.ceil(max(steps / len(block_schedule), len(rows) / _BATCH_ROWS))
        for batch_indices in np.resize(
            rng.permutation(len(rows)), (n_batches, _BATCH_ROWS)
        ):
            batch = rows.take(batch_indices)
            offsets, features = from_binaries(batch["features"], np.int32)
            keep_indices = np.flatnonzero(
                rng.random(len(features), np.float32) >= dropout
            )
            yield np.searchsorted(keep_indices, offsets), features[keep_indices], batch[
                "label"
            ].to_numpy()


def _compute_term_statistics(
    examples: DataFrame, n_examples: int, n_toxic: float
) -> pa.Table:
    """Compute each term's document frequency, G statistic against the label and RMS row length."""
    doc_freq = col("n_docs")
    toxic_freq = col("n_toxic")

    def sum_xlogx(*counts: Column) -> Column:
        return sum(when(count > 0, count * log(count)).otherwise(0) for count in counts)

    cells = (
        toxic_freq,
        doc_freq - toxic_freq,
        n_toxic - toxic_freq,
        n_examples - n_toxic - doc_freq + toxic_freq,
    )
    marginals = doc_freq, n_examples - doc_freq, lit(n_toxic), lit(n_examples - n_toxic)
    g_statistic = 2 * (sum_xlogx(*cells, lit(n_examples)) - sum_xlogx(*marginals))
    return (
        examples.select("label", "size", explode("terms").alias("term"))
        .groupBy("term")
        .agg(
            F.count("*").alias("n_docs"),
            F.sum("label").alias("n_toxic"),
            F.sum(col("size") * col("size")).alias("squares"),
        )
        .select(
            "term",
            doc_freq.cast("int"),
            F.round(g_statistic, 3).cast("float").alias("g"),
            sqrt(col("squares") / doc_freq).cast("float").alias("row_length"),
        )
        .toArrow()
        .sort_by("term")
    )
