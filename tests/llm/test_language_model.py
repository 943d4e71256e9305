import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from siteops.llm import language_model
from siteops.llm.language_model import fit_mixture_weights, score_documents
from tests.llm.corpus import EDGE_CASE_ROWS, collect_multiset, documents, tokenize


def generate_trigram_text(seed):
    """Generate text in which most words are determined by the previous two."""
    rng = random.Random(seed)
    words = [seed % 5, seed % 11]
    while len(words) < 60:
        likely_word = (words[-2] + 3 * words[-1]) % 17
        words.append(likely_word if rng.random() < 0.8 else rng.randrange(40))
    return " ".join(f"W{word}" for word in words)


ROWS = [
    (doc_id, generate_trigram_text(doc_id)) for doc_id in range(300)
] + EDGE_CASE_ROWS[:-1]


def is_held_out(doc_id):
    return doc_id is not None and doc_id % 4 == 1 and doc_id > 0


def extract_trigrams(text):
    tokens = [" start", " start", *tokenize(text), " end"]
    return list(zip(tokens, tokens[1:], tokens[2:]))


def brute_force_scores(rows, weights):
    train_trigrams = [
        gram
        for doc_id, text in rows
        if not is_held_out(doc_id)
        for gram in extract_trigrams(text)
    ]
    ngram_counts = Counter(gram[-n:] for gram in train_trigrams for n in (1, 2, 3))
    context_counts = Counter(gram[-n:-1] for gram in train_trigrams for n in (1, 2, 3))
    vocab_size = len({gram[-1] for gram in train_trigrams}) + 1
    for doc_id, text in rows:
        n_known = base_score = score = 0
        for gram in extract_trigrams(text):
            seen_orders = [n for n in (1, 2, 3) if context_counts[gram[-n:-1]]]
            estimates = [1 / vocab_size] + [
                ngram_counts[gram[-n:]] / context_counts[gram[-n:-1]]
                for n in seen_orders
            ]
            bucket = (
                64 * seen_orders[-1]
                + context_counts[gram[-seen_orders[-1] : -1]].bit_length()
            )
            assert weights[bucket, : len(estimates)].sum() == pytest.approx(1)
            score += math.log10(weights[bucket, : len(estimates)] @ estimates)
            base_score += math.log10(
                (ngram_counts[gram[-1:]] + 1) / (len(train_trigrams) + vocab_size)
            )
            n_known += ngram_counts[gram[-1:]] > 0
        token_counts = len(extract_trigrams(text)), n_known, len(train_trigrams)
        yield doc_id, is_held_out(doc_id), *token_counts, round(base_score, 5), round(
            score, 5
        )


def test_scores_match_brute_force_and_beat_unigram_baseline_on_held_out_text(
    spark, monkeypatch
):
    captured_weights = []
    learn_weights = language_model._learn_weights
    monkeypatch.setattr(
        language_model,
        "_learn_weights",
        lambda *args: captured_weights.append(learn_weights(*args))
        or captured_weights[0],
    )
    scores = score_documents(documents(spark, ROWS), col("doc_id") % 4 == 1)
    exact_columns = "doc_id", "held_out", "n_tokens", "n_known", "train_tokens"
    actual = collect_multiset(
        scores, *exact_columns, F.round("base_score", 5), F.round("score", 5)
    )
    assert actual == Counter(brute_force_scores(ROWS, captured_weights[0]))

    held_out_rows = [row for row in actual if row[1]]
    assert sum(row[-1] for row in held_out_rows) > 0.7 * sum(
        row[-2] for row in held_out_rows
    )
    rare_weights = captured_weights[0][3 * 64 + 1]
    frequent_weights = captured_weights[0][3 * 64 + 6]
    assert frequent_weights[3] > 0.6 and frequent_weights[3] > rare_weights[3]


def test_expectation_maximisation_recovers_mixture_weights():
    components = np.array([[0.7, 0.2, 0.1, 0.0], [0.1, 0.1, 0.4, 0.4]]).T
    weights = fit_mixture_weights(components, 1e6 * components @ [0.3, 0.7])
    assert weights == pytest.approx([0.3, 0.7], abs=1e-4)


def test_scores_are_zero_without_training_rows(spark):
    scores = score_documents(documents(spark, EDGE_CASE_ROWS), lit(True), order=2)
    actual = collect_multiset(scores, "n_known", "train_tokens", "base_score", "score")
    assert actual == {(0, 0, 0.0, 0.0): len(EDGE_CASE_ROWS)}


def test_empty_table(spark):
    assert score_documents(documents(spark, []), lit(False), order=1).collect() == []
