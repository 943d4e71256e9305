import math
from collections import Counter, defaultdict
from itertools import accumulate

import pytest

from siteops.llm.mixing import Curriculum, assign_cyclic_schedules, measure
from siteops.llm.tables import SCHEDULES
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    collect_multiset,
    documents,
    generate_text,
    tokenize,
)

SCHEDULE_SCHEMA = "source string, weights array<double>"
SOURCES = {"B": 4, "a": 150, "b": 30, "empty": 0, "é": 12, "￿": 40, "😀": 25, None: 20}
ROWS = [
    (1000 * source_index + i, generate_text(i, 1 + i % 30) if i else None, source)
    for source_index, (source, count) in enumerate(SOURCES.items())
    for i in range(count + 1)
]


def plan_curriculum(docs):
    sizes = measure(docs)
    return Curriculum.plan(sizes, assign_cyclic_schedules(sizes, SCHEDULES))


def brute_force_targets(sizes):
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(SOURCES)}
    targets = {}
    while True:
        scale = (sizes.total() - sum(targets.values())) / sum(weights.values())
        capped_sources = [
            source for source in weights if weights[source] * scale > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * scale for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


def test_sources_reach_capped_targets_regardless_of_partitioning(spark):
    plan = plan_curriculum(documents(spark, ROWS))
    rows_by_id = {row.doc_id: row for row in plan.rows.collect()}
    sizes, sampled_sizes = Counter(), Counter()
    for doc_id, text, source in ROWS:
        sizes[source] += len(tokenize(text))
        sampled_sizes[source] += rows_by_id[doc_id].taken
    targets = brute_force_targets(sizes)
    for doc_id, text, source in ROWS:
        row = rows_by_id[doc_id]
        assert (row.size, row.source_size) == (len(tokenize(text)), sizes[source])
        assert row.target == pytest.approx(targets[source])
        assert row.taken in [n_copies * row.size for n_copies in range(4)]
        assert abs(sampled_sizes[source] - targets[source]) <= 15
    assert sampled_sizes["B"] == 3 * sizes["B"]
    assert collect_multiset(
        plan_curriculum(documents(spark, ROWS[::-1], 5)).placements
    ) == collect_multiset(plan.placements)


def test_positions_follow_inverse_cdf_of_each_schedule(spark):
    schedules = {
        "rise": [0.0, 2.0],
        "flat": [1.0],
        "late": [0.0, 0.0, 4.0],
        "never": [0.0],
    }
    sources = [*schedules, "unlisted"]
    docs = documents(
        spark, [(doc_id, "a b", sources[doc_id % 5]) for doc_id in range(300)]
    )
    plan = Curriculum.plan(
        measure(docs), spark.createDataFrame(schedules.items(), SCHEDULE_SCHEMA)
    )
    placements = plan.placements.orderBy("position").collect()
    progress = defaultdict(list)
    for placement in placements:
        progress[sources[placement.fingerprint.doc_id % 5]].append(placement.progress)
    quantiles = [(i + 0.5) / 100 for i in range(100)]
    assert progress == {
        "flat": pytest.approx(quantiles),
        "rise": pytest.approx([math.sqrt(q) for q in quantiles]),
        "late": pytest.approx([(1 + math.sqrt(q)) / 2 for q in quantiles]),
    }
    assert [placement.position for placement in placements] == list(
        accumulate([2] * 299, initial=0)
    )
    mixed_rows = plan.apply(docs).select("doc_id").collect()
    assert [row.doc_id for row in mixed_rows] == [
        placement.fingerprint.doc_id for placement in placements
    ]


def test_single_source_emits_each_non_blank_edge_case_row_once(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    mixed_df = plan_curriculum(docs).apply(docs)
    assert collect_multiset(mixed_df, "doc_id", "text") == Counter(
        row for row in EDGE_CASE_ROWS if tokenize(row[1])
    )
    assert_columns_preserved(mixed_df, docs)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_empty_table_and_blank_text(spark, rows):
    plan = plan_curriculum(documents(spark, rows))
    assert collect_multiset(plan.rows, "doc_id", "target", "taken") == {
        (i, 0.0, 0): 1 for i, _ in rows
    }


def test_rejects_negative_weights(spark):
    schedules = spark.createDataFrame([("a", [1.0, -1.0])], SCHEDULE_SCHEMA)
    with pytest.raises(Exception, match="below 0"):
        Curriculum.plan(measure(documents(spark, [(1, "x", "a")])), schedules)
