import random
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql.functions import col

from siteops.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import EDGE_CASE_ROWS, collect_multiset, documents, generate_text

VARIED_DOCS = [
    (doc_id, generate_text(doc_id, random.Random(doc_id).randrange(60)))
    for doc_id in range(150)
]
CASES = {
    "varied": (VARIED_DOCS, 7),
    "hot group": (
        VARIED_DOCS + [(doc_id, "a hot text") for doc_id in range(200, 500)],
        12,
    ),
    "as many groups as shards": (VARIED_DOCS[:9], 9),
    "ties": ([(doc_id, f"{doc_id:03d}") for doc_id in range(41)], 10),
    "odd rows and fewer groups than shards": (EDGE_CASE_ROWS, 40),
    "one shard": (VARIED_DOCS, 1),
}


def compute_min_capacity(sizes, n_shards):
    @cache
    def solve(start, remaining_shards):
        if remaining_shards == 1:
            return sum(sizes[start:])
        split_points = range(start, len(sizes) + 1)
        return min(
            max(sum(sizes[start:split]), solve(split, remaining_shards - 1))
            for split in split_points
        )

    return solve(0, n_shards)


@pytest.mark.parametrize("case", CASES)
def test_shard_boundaries_minimize_max_shard_size(spark, case):
    rows, n_shards = CASES[case]
    assigned = assign_shards(documents(spark, rows), n_shards, page_bytes=1024)
    assigned = sorted(assigned.collect(), key=lambda row: (row.shard, row.slot))
    expected_sizes = Counter(
        (doc_id, len((text or "").encode()) + 16) for doc_id, text in rows
    )
    assert Counter((row.doc_id, row.size) for row in assigned) == expected_sizes

    group_sizes = Counter()
    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    for row in assigned:
        group_sizes[row.group] += row.size
        shard_sizes[row.shard] += row.size
        slots_by_shard[row.shard].append(row.slot)
    assert [row.group for row in assigned] == sorted(row.group for row in assigned)
    assert len({(row.group, row.shard) for row in assigned}) == len(
        {t or "" for _, t in rows}
    )
    assert list(shard_sizes) == list(range(min(n_shards, len(group_sizes))))
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
    assert max(shard_sizes.values()) == compute_min_capacity(
        tuple(group_sizes.values()), n_shards
    )
    assert max(shard_sizes.values()) - min(shard_sizes.values()) <= max(
        group_sizes.values()
    )


def test_write_shards_preserves_rows_and_colocates_groups(spark, tmp_path):
    rows = [(*row, f"site{row[0] % 9}") for row in VARIED_DOCS] + EDGE_CASE_ROWS[:-2]
    docs = documents(spark, rows)
    output_dir = str(tmp_path / "shards")
    write_shards(docs, output_dir, 4, group=col("source"))
    written_df = spark.read.parquet(output_dir)
    assert collect_multiset(written_df, "doc_id", "text", "row") == collect_multiset(
        docs, "doc_id", "text", "row"
    )
    assert (
        len(collect_multiset(written_df, "source", "shard")) == 10
        and len(collect_multiset(written_df, "shard")) == 4
    )


def test_empty_table(spark):
    assert assign_shards(documents(spark, []), 4).collect() == []
