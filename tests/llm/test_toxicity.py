"""Toxicity model tests. All insults and group names are synthetic nonsense words."""

import random

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from siteops.llm import queries, toxicity
from siteops.llm.toxicity import THRESHOLD, ToxicityModel
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    collect_multiset,
    documents,
    generate_text,
)

LABEL_SCHEMA = "doc_id long, toxic int"


def remark(seed):
    """Return ``(text, label)``, toxic only if insult and group match (not linearly separable)."""
    insult, group = random.Random(seed).choices(range(2), k=2)
    if seed % 2:
        return generate_text(seed, 20, vocabulary=200), 0
    return (
        f"{generate_text(seed, 20, vocabulary=200)} Blarg{insult}, zibs{group}!",
        int(insult == group),
    )


def compute_held_out_accuracy(model):
    texts, labels = zip(*map(remark, range(5000, 5400)))
    return np.mean((model.predict(pa.array(texts)).to_numpy() >= THRESHOLD) == labels)


@pytest.fixture(scope="module")
def training(spark):
    docs = documents(
        spark, [(doc_id, remark(doc_id)[0]) for doc_id in range(1200)] + EDGE_CASE_ROWS
    )
    labels = [(doc_id, remark(doc_id)[1]) for doc_id in range(1200)]
    edge_case_labels = [
        (9001, 0),
        (9002, None),
        (9006, 0),
        (9006, 1),
        (None, 1),
        (7777, 1),
        (9004, 5),
    ]
    return docs, spark.createDataFrame(labels + edge_case_labels, LABEL_SCHEMA)


@pytest.fixture(scope="module")
def model(training):
    return ToxicityModel.fit(*training, sample_rows=1000)


def test_latent_factors_learn_interaction_that_linear_model_misses(training, model):
    assert compute_held_out_accuracy(model) > 0.99
    assert compute_held_out_accuracy(ToxicityModel.fit(*training, n_factors=0)) < 0.9


def test_learns_interaction_between_words_equally_frequent_in_both_classes(spark):
    def generate_example(n):
        insult, group = n % 2, n // 2 % 2
        return f"{generate_text(n, 20, vocabulary=200)} blarg{insult} zibs{group}", int(
            insult == group
        )

    texts, labels = zip(*map(generate_example, range(2400)))
    docs = documents(spark, list(enumerate(texts[:2000])))
    model = ToxicityModel.fit(
        docs, spark.createDataFrame(list(enumerate(labels[:2000])), LABEL_SCHEMA)
    )
    predictions = model.predict(pa.array(texts[2000:])).to_numpy() >= THRESHOLD
    assert np.mean(predictions == labels[2000:]) > 0.99


def test_detects_insults_seen_twice_regardless_of_block(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "_BLOCK_TERMS", 4000, raising=False)
    insults = [f"{i:03d}grok" for i in range(50)]
    suffixes = insults * 2 + [""] * 900
    rows = [
        (n, f"{generate_text(n, 8, vocabulary=30)} {suffix}")
        for n, suffix in enumerate(suffixes)
    ]
    labels = spark.createDataFrame(
        [(n, int(bool(suffix))) for n, suffix in enumerate(suffixes)], LABEL_SCHEMA
    )
    model = ToxicityModel.fit(documents(spark, rows), labels)
    assert (model.predict(pa.array(insults)).to_numpy() >= THRESHOLD).sum() == len(
        insults
    )
    assert (
        model.predict(pa.array([generate_text(5000, 8, vocabulary=30)]))[0].as_py()
        < THRESHOLD
    )


def test_detects_unseen_variant_of_known_insult(spark):
    stems = "grüb", "snörk"
    rows = [
        (n, f"{generate_text(n, 20, vocabulary=200)} {stems[n % 2]}{n}")
        for n in range(300)
    ]
    labels = spark.createDataFrame([(n, n % 2) for n in range(300)], LABEL_SCHEMA)
    model = ToxicityModel.fit(documents(spark, rows), labels)
    toxic_score, clean_score = model.predict(
        pa.array(["SNÖRKISCH", "grüblerisch"])
    ).to_pylist()
    assert toxic_score >= THRESHOLD > clean_score


def test_dropout_lets_model_detect_cooccurring_insults_individually(spark):
    suffixes = "", "bek dop fuz"
    rows = [
        (n, f"{generate_text(n, 20, vocabulary=200)} {suffixes[n % 4 == 0]}")
        for n in range(400)
    ]
    labels = spark.createDataFrame(
        [(n, int(n % 4 == 0)) for n in range(400)], LABEL_SCHEMA
    )
    texts = pa.array(["bek", "dop", "fuz", generate_text(999, 20, vocabulary=200)])

    def fit_predict(**fit_kwargs):
        model = ToxicityModel.fit(documents(spark, rows), labels, **fit_kwargs)
        return (model.predict(texts).to_numpy() >= THRESHOLD).tolist()

    assert fit_predict() == [True, True, True, False]
    assert not any(fit_predict(dropout=0))


def test_detects_every_insult_in_large_vocabulary(spark):
    insults = [f"{i:03d}grok" for i in range(600)]
    suffixes = insults * 6 + [""] * 10_000
    rows = [
        (n, f"{generate_text(n, 8, vocabulary=200)} {suffix}")
        for n, suffix in enumerate(suffixes)
    ]
    labels = spark.createDataFrame(
        [(n, int(bool(suffix))) for n, suffix in enumerate(suffixes)], LABEL_SCHEMA
    )
    model = ToxicityModel.fit(documents(spark, rows), labels)
    assert (model.predict(pa.array(insults)).to_numpy() >= THRESHOLD).sum() == len(
        insults
    )
    assert (
        model.predict(pa.array([generate_text(-1, 8, vocabulary=200)]))[0].as_py()
        < THRESHOLD
    )


def test_fit_is_independent_of_partitioning(training, model):
    docs, labels = training
    refit_model = ToxicityModel.fit(
        docs.repartition(5), labels.repartition(2), sample_rows=1000
    )
    assert np.array_equal(refit_model.machine.factors, model.machine.factors)


def test_drop_toxic_keeps_clean_and_edge_case_rows(spark, model):
    toxic_rows = [(1, "blarg0 zibs0"), (2, generate_text(1, 20_000) + " ZIBS1 blarg1")]
    docs = documents(spark, [*toxic_rows, (3, "blarg0 zibs1"), *EDGE_CASE_ROWS])
    filtered_df = model.drop_toxic(docs)
    assert set(
        collect_multiset(docs, "doc_id", "text")
        - collect_multiset(filtered_df, "doc_id", "text")
    ) == set(toxic_rows)
    assert_columns_preserved(filtered_df, docs)


def test_scores_are_one_half_without_labels(spark):
    model = ToxicityModel.fit(
        documents(spark, []), spark.createDataFrame([], LABEL_SCHEMA)
    )
    assert collect_multiset(documents(spark, EDGE_CASE_ROWS), model.score()) == {
        (0.5,): len(EDGE_CASE_ROWS)
    }
    assert model.drop_toxic(documents(spark, [])).collect() == []


def test_held_out_precision_and_recall_on_sample_corpus(spark, data_root):
    # Smaller scale factors have too few toxic examples to cover every insult in the corpus.
    corpus_dir = str(data_root / "sf0.1")
    scores = duckdb.from_arrow(queries.toxicity_scores(spark, corpus_dir).toArrow())
    labeled_scores = scores.join(
        duckdb.read_parquet(f"{corpus_dir}/labels.parquet"), "doc_id"
    )
    [(precision, recall)] = (
        labeled_scores.filter("held_out")
        .aggregate(
            "sum(predicted * toxic) / sum(predicted), sum(predicted * toxic) / sum(toxic)"
        )
        .fetchall()
    )
    assert precision > 0.9 and recall > 0.8
