from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from siteops.llm import blocks as counting
from siteops.llm.arrays import from_binaries
from siteops.llm.blocks import Block, count_in_corpus, store_blocks
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text


@pytest.fixture(scope="module")
def blocks(spark, tmp_path_factory):
    """Store one block per document. Sixty of them contain the hot key "everywhere"."""
    rows = [
        (doc_id, f"everywhere {generate_text(doc_id, 30, vocabulary=300)}")
        for doc_id in range(60)
    ]
    work_dir = str(tmp_path_factory.mktemp("blocks"))
    return store_blocks(
        documents(spark, rows + EDGE_CASE_ROWS), work_dir, F.hash("doc_id")
    )


def collect_blocks(df):
    return [Block(row) for row in df.toArrow().to_struct_array()]


@pytest.mark.parametrize("section_blocks", [1, 8, 1000])
def test_totals_match_brute_force_for_any_section_size(blocks, section_blocks):
    block_filter = col("kind") % 3 != 0
    words = [block.words()[1] for block in collect_blocks(blocks.filter(block_filter))]
    expected = Counter(np.concatenate(words))
    counts_df = count_in_corpus(
        blocks, lambda block: block.words()[1], block_filter, section_blocks
    )
    blocks_with_counts = collect_blocks(blocks.join(counts_df, "block"))

    assert len(blocks_with_counts) == blocks.filter("n_words > 0").count()
    assert sum(block["n_distinct"] for block in blocks_with_counts) == len(expected)
    for block in blocks_with_counts:
        assert block.totals().tolist() == [
            expected[key] for key in np.unique(block.words()[1])
        ]


def test_bucket_fan_in_is_bounded_for_hot_keys(blocks, monkeypatch):
    max_bucket_sizes = []
    original_by_sender = counting._by_sender

    def spy_by_sender(responses_df):
        max_bucket_sizes.append(
            responses_df.groupBy("bucket").count().agg(F.max("count")).first()[0]
        )
        return original_by_sender(responses_df)

    monkeypatch.setattr(counting, "_by_sender", spy_by_sender)
    count_in_corpus(blocks, lambda block: block.words()[1], section_blocks=8)
    assert len(max_bucket_sizes) == 2 and max(max_bucket_sizes) <= 20


def test_counts_can_exceed_32_bits():
    keys = np.array([1, 2], np.uint64)
    requests = [
        counting._build_count_requests(0, keys, np.array(counts), 1)
        for counts in ([1 << 40, 1], [3, 4])
    ]
    responses = counting._resolve_count_requests(
        pa.concat_tables(map(pa.table, requests))
    )
    assert (
        from_binaries(responses["totals"], np.int64)[1].tolist()
        == [(1 << 40) + 3, 5] * 2
    )
