"""Tests for the predefined queries and the pipeline on the sample corpus."""

import subprocess
import sys
import zlib
from collections import Counter

import duckdb
import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.sql.functions import col

import corpus_pipeline
from siteops.llm import frames, queries, spec_sql
from tests.llm.corpus import EDGE_CASE_ROWS, collect_multiset, documents

SQL_BY_QUERY = {
    queries.decontamination: spec_sql.CONTAMINATION,
    queries.exact_dedup: spec_sql.EXACT_DUPLICATES,
    queries.jaccard_join: spec_sql.NEAR_DUPLICATE_COMPONENTS,
}
OUTPUT_SCHEMAS = {
    queries.personal_data: "n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, "
    "base_sha256 string, spans string",
    queries.language_model_scores: "held_out boolean, n_tokens bigint, n_known bigint, "
    "train_tokens bigint, base_score double, score double, perplexity double",
    queries.source_mix: "size bigint, source_size bigint, target double, taken bigint, "
    "first_position bigint, last_position bigint",
    queries.token_files: "start bigint, n_tokens bigint, ids_crc32 bigint",
    queries.token_counts: "n_bytes bigint, n_tokens bigint, over_limit boolean",
    queries.shards: "size bigint, text_crc32 bigint, law string, shard int, slot bigint, "
    "grown_shard int",
}


def run_sql(statement, corpus_dir, docs=None):
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.read_parquet(f"{corpus_dir}/{name}.parquet").create_view(name)
    if docs is not None:
        connection.register("documents", docs.toArrow())
    return connection.sql(statement).to_arrow_table()


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, corpus_dir, query):
    actual = query(spark, corpus_dir).toArrow()
    expected = run_sql(SQL_BY_QUERY[query], corpus_dir)
    assert actual.schema.types == expected.schema.types
    assert (
        actual.sort_by("doc_id").to_pylist() == expected.sort_by("doc_id").to_pylist()
    )


@pytest.mark.parametrize("query", OUTPUT_SCHEMAS, ids=lambda query: query.__name__)
def test_query_returns_expected_schema_and_one_row_per_document(
    spark, corpus_dir, query
):
    result = query(spark, corpus_dir)
    assert (
        ", ".join(map(" ".join, result.dtypes))
        == f"doc_id bigint, {OUTPUT_SCHEMAS[query]}"
    )
    ids = Counter((row.doc_id,) for row in result.collect())
    assert ids == collect_multiset(
        spark.read.parquet(f"{corpus_dir}/documents.parquet"), "doc_id"
    )


def run_stages(spark, docs, corpus_dir):
    results = [frames.materialize_and_cleanup(docs)]
    for _, stage in corpus_pipeline.STAGES:
        results.append(
            frames.materialize_and_cleanup(stage(spark, results[-1], corpus_dir))
        )
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    return results


def test_each_pipeline_stage_transforms_its_input(spark, corpus_dir, library_ids):
    sample_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    rows = [
        *map(tuple, sample_df.select("doc_id", "text", "source").collect()),
        *EDGE_CASE_ROWS,
    ]
    results = run_stages(spark, documents(spark, rows), corpus_dir)
    raw, non_toxic, deduped, decontaminated, mixed = (
        collect_multiset(r, "doc_id", "text") for r in results[:-1]
    )
    assert raw > non_toxic > deduped > decontaminated and set(decontaminated) > set(
        mixed
    )
    assert set(EDGE_CASE_ROWS) <= set(decontaminated)
    assert max(Counter(text for _, text in deduped.elements() if text).values()) == 1
    assert set(mixed.values()) <= {1, 2, 3} and max(mixed.values()) > 1

    report = run_sql(
        spec_sql.CONTAMINATION, corpus_dir, results[2].filter("doc_id < 9000")
    )
    contaminated_ids = {
        row["doc_id"] for row in report.to_pylist() if row["contaminated"]
    }
    assert {doc_id for doc_id, _ in deduped - decontaminated} == contaminated_ids

    curriculum = corpus_pipeline.mix_sources(spark, results[3], corpus_dir).collect()
    expected = [
        (row.doc_id, zlib.crc32(np.array([*library_ids(row.text), 0], "<u4")))
        for row in curriculum
    ]
    assert (
        results[-1].orderBy("start").select("doc_id", "ids_crc32").collect() == expected
    )


def test_pipeline_handles_empty_corpus(spark, corpus_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        empty_df = spark.read.parquet(f"{corpus_dir}/{name}.parquet").limit(0)
        empty_df.write.parquet(str(tmp_path / f"{name}.parquet"))
    assert (
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "tokens")).collect()
        == []
    )
    assert (tmp_path / "tokens/manifest").exists()


def test_unordered_rows_are_written_in_doc_id_order(spark):
    docs = frames.materialize_and_cleanup(documents(spark, [(3, "c"), (1, "a")])).union(
        documents(spark, [(2, "b")])
    )
    written_df = corpus_pipeline.write_tokens(spark, docs, "unused")
    assert set(collect_multiset(written_df, "doc_id", "start")) == {
        (1, 0),
        (2, 2),
        (3, 4),
    }


def test_keep_decisions_apply_when_keys_exceed_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(frames, "MAX_BROADCAST_KEYS", 0)
    docs = documents(spark, [(1, "a"), (2, "b"), (2, "b"), (None, "c"), (None, "d")])
    decisions = docs.select(frames.row_key(), col("text").isin("b", "c").alias("kept"))
    assert collect_multiset(
        frames.apply_keep_decisions(docs, decisions), "doc_id", "text"
    ) == {(2, "b"): 1, (None, "c"): 1}


def test_queries_unpickle_without_package_installed_on_workers():
    pickled_queries = cloudpickle.dumps(
        [*SQL_BY_QUERY, *OUTPUT_SCHEMAS, queries.toxicity_scores]
    )
    script = "import pickle, sys; sys.modules['siteops'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run([sys.executable, "-c", script], input=pickled_queries, check=True)
