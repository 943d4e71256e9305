from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import array_join

from siteops.llm import words as words_module
from siteops.llm.decontamination import Decontaminator, WindowSet
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    collect_multiset,
    documents,
    generate_text,
    tokenize,
)

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
PASSAGE = generate_text(1, 30).split()
BENCHMARK_ITEMS = [
    (10, " ".join(PASSAGE[:20])),
    (9, " ".join(PASSAGE[5:])),
    (9, " ".join(PASSAGE[5:])),
    (3, "Naïve, 日本語!"),
    (4, "one"),
    (None, "comes twice"),
    (5, None),
    (6, "?!"),
]
ROWS = [
    *EDGE_CASE_ROWS,
    (1, "é " + ", ".join(PASSAGE).upper() + " end"),
    (2, " ".join(PASSAGE[:12])),
    (3, " ".join(PASSAGE[12:24])),
    (4, " ".join(PASSAGE[:13]) + " filler" * 247),
    (5, " ".join(PASSAGE[:13]) + " filler" * 248),
    (6, "it comes"),
    (7, "twice over"),
]


def brute_force_contamination(text):
    words = tokenize(text, WORD_PATTERN)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in BENCHMARK_ITEMS:
        item = tokenize(item, WORD_PATTERN)
        n = min(13, len(item))
        ngrams = {
            tuple(item[start : start + n]) for start in range(len(item) - n + 1) if n
        }
        for start in range(len(words)):
            if tuple(words[start : start + n]) in ngrams:
                hit_positions.update(range(start, start + n))
                matched_ids.add(item_id)
    joined_ids = ",".join(sorted(map(str, matched_ids - {None})))
    return (
        len(words),
        len(hit_positions),
        joined_ids,
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@pytest.fixture
def benchmark(spark):
    return spark.createDataFrame(BENCHMARK_ITEMS, "item_id long, text string")


@pytest.mark.parametrize("block_bytes", [1 << 20, 200])
def test_report_matches_brute_force_for_any_block_size(spark, benchmark, block_bytes):
    report_df = Decontaminator(benchmark, block_bytes=block_bytes).report(
        documents(spark, ROWS)
    )
    actual = collect_multiset(
        report_df,
        "doc_id",
        "n_words",
        "n_hit",
        array_join("items", ","),
        "contaminated",
    )
    assert actual == Counter(
        (doc_id, *brute_force_contamination(text)) for doc_id, text in ROWS
    )
    assert {(4, 260, 13, "10", True), (5, 261, 13, "10", False)} <= set(actual)


def test_drop_documents_preserves_uncontaminated_documents(spark, benchmark):
    docs_df = documents(spark, ROWS)
    clean_df = Decontaminator(benchmark).drop_documents(docs_df)
    assert collect_multiset(clean_df, "doc_id", "text") == Counter(
        row for row in ROWS if not brute_force_contamination(row[1])[3]
    )
    assert_columns_preserved(clean_df, docs_df)


def test_cut_spans_removes_only_matched_words(spark, benchmark):
    docs_df = documents(spark, ROWS)
    clean_df = Decontaminator(benchmark).cut_spans(docs_df)
    rows = collect_multiset(clean_df, "doc_id", "text", "n_chars")
    assert rows.total() == len(ROWS)
    assert {(1, "é \n end", 7), (9001, None, None), (6, "it comes", 8)} <= set(rows)
    assert_columns_preserved(clean_df, docs_df)


def test_hash_collisions_do_not_cause_false_positives(monkeypatch):
    monkeypatch.setattr(
        words_module, "hash_strings", lambda words: np.zeros(len(words), np.uint64)
    )
    windows = WindowSet(
        pa.chunked_array([["1", "2"]]), pa.chunked_array([["a b", "c d"]]), 13
    )
    starts, _ = windows.occurrences(words_module.split_words(pa.array(["a d c d b a"])))
    assert starts.tolist() == [2]


def test_handles_empty_corpus_or_benchmark(spark, benchmark):
    assert Decontaminator(benchmark).report(documents(spark, [])).collect() == []
    report_df = Decontaminator(benchmark.limit(0)).report(documents(spark, ROWS))
    assert collect_multiset(report_df, "n_hit", "contaminated") == {
        (0, False): len(ROWS)
    }
