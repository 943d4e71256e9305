import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lower

from siteops.llm import exact_dedup
from siteops.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    group_duplicates,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    collect_multiset,
    documents,
    generate_text,
)

ROWS = [
    *EDGE_CASE_ROWS,
    (1, "ab c"),
    (2, "a b\tc\n"),
    (3, " a\vb\fc"),
    (4, "a bc"),
    (5, "ABC"),
    (6, "arow without any  id"),
    *((doc_id, generate_text(doc_id % 150, 5)) for doc_id in range(100, 300)),
    *((doc_id, "a hot" + " " * (doc_id % 3) + "group") for doc_id in range(300, 600)),
]


def brute_force_dedup(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", row[1] or "")].append(row)
    for content, group in groups.items():
        group.sort(key=lambda row: (-len(row[1] or ""), row[0] is None, row[0]))
        digest = hashlib.sha256(content.encode()).hexdigest()
        for rank, row in enumerate(group):
            yield row, (row[0], group[0][0], len(group), rank == 0, digest)


@pytest.mark.parametrize("bucket_bytes, recurses", [(1 << 24, False), (1000, True)])
def test_groups_match_brute_force_at_any_recursion_depth(
    spark, monkeypatch, bucket_bytes, recurses
):
    depths = []
    original_resolve = exact_dedup._resolve
    monkeypatch.setattr(
        exact_dedup,
        "_resolve",
        lambda *args: depths.append(args[1]) or original_resolve(*args),
    )
    report_df = find_exact_duplicates(
        documents(spark, ROWS, partitions=16), bucket_bytes=bucket_bytes
    )
    assert collect_multiset(report_df) == Counter(
        report_row for _, report_row in brute_force_dedup(ROWS)
    )
    assert (max(depths) > 0) == recurses


def test_deduplication_keeps_one_complete_row_per_group(spark):
    docs_df = documents(spark, ROWS)
    deduplicated_df = drop_exact_duplicates(docs_df)
    expected = Counter(
        row for row, report_row in brute_force_dedup(ROWS) if report_row[3]
    )
    assert collect_multiset(deduplicated_df, "doc_id", "text") == expected
    assert_columns_preserved(deduplicated_df, docs_df)


def test_supports_custom_deduplication_key(spark):
    report_df = find_exact_duplicates(
        documents(spark, [(1, "Ab"), (2, "aB"), (3, None)]), lower("text")
    )
    assert set(collect_multiset(report_df, "doc_id", "keep_id")) == {
        (1, 1),
        (2, 1),
        (3, 3),
    }


@given(st.lists(st.binary(max_size=2), min_size=1))
def test_group_duplicates_handles_hash_collisions(contents):
    groups = group_duplicates(pa.array(contents), np.array([-len(c) for c in contents]))
    assert [contents[group] for group in groups] == contents
    assert len(set(groups)) == len(set(contents))


def test_handles_empty_corpus(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []
