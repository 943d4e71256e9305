import random
from collections import Counter
from itertools import combinations

import pytest

from siteops.llm import jaccard_join
from siteops.llm.components import connected_components
from siteops.llm.jaccard_join import JaccardJoin
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    collect_multiset,
    documents,
    mutate_text,
    generate_text,
    tokenize,
)


def build_corpus():
    texts = [mutate_text(generate_text(1, 150), seed, seed % 5) for seed in range(60)]
    texts += [
        generate_text(2, 40) + " " + generate_text(seed, seed % 12)
        for seed in range(100, 140)
    ]
    texts += [generate_text(seed, 12, vocabulary=2) for seed in range(40)]
    texts += [generate_text(3, 30)] * 20 + [
        generate_text(seed, 50) for seed in range(200, 220)
    ]
    mutated_text = generate_text(4, 120)
    for seed in range(25):
        texts.append(mutated_text := mutate_text(mutated_text, seed, 1))
    texts += ["One", "two words", "TWO\twords", "a row without any id"]
    # Sets of 8, 9 and 10 three-word shingles; the last two have a similarity of exactly 0.9.
    texts += [" ".join("abcdefghijkl"[:length]) for length in (10, 11, 12)]
    random.Random(0).shuffle(texts)
    return [
        *enumerate(texts),
        *EDGE_CASE_ROWS,
        (8000, mutate_text(EDGE_CASE_ROWS[-1][1], 0, 100)),
    ]


def brute_force_clusters(rows, n, threshold_pct):
    shingles = []
    for _, text in rows:
        words = tokenize(text)
        shingles.append(
            {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} - {()}
        )
    components = [{index} for index in range(len(rows))]
    degrees = Counter()
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            degrees.update((a, b))
            merged = components[a] | components[b]
            for member in merged:
                components[member] = merged
    for index, (doc_id, _) in enumerate(rows):
        ids = {rows[member][0] for member in components[index]} - {None}
        yield doc_id, len(shingles[index]), min(ids, default=None), degrees[index]


@pytest.mark.parametrize(
    "n, percent, cells", [(3, 90, 1 << 22), (5, 80, 600), (2, 50, 1)]
)
def test_report_matches_brute_force_across_group_sizes(
    spark, monkeypatch, n, percent, cells
):
    monkeypatch.setattr(jaccard_join, "_GROUPS_PER_PORTION", 8)
    report = JaccardJoin(n, percent / 100, cells).report(
        documents(spark, build_corpus())
    )
    assert collect_multiset(report) == Counter(
        brute_force_clusters(build_corpus(), n, percent)
    )


@pytest.mark.parametrize("cells, portion", [(1 << 22, 256), (300, 2)])
def test_drop_duplicates_keeps_one_row_per_component(
    spark, monkeypatch, cells, portion
):
    monkeypatch.setattr(jaccard_join, "_GROUPS_PER_PORTION", portion)
    docs = documents(spark, build_corpus())
    deduped_df = JaccardJoin(group_cells=cells).drop_duplicates(docs)
    assignments = zip(build_corpus(), brute_force_clusters(build_corpus(), 5, 80))
    assert collect_multiset(deduped_df, "doc_id", "text") == {
        row: 1 for row, result in assignments if result[0] == result[2]
    }
    assert_columns_preserved(deduped_df, docs)


def test_large_cluster_is_fully_deduplicated_with_few_candidate_pairs(
    spark, monkeypatch
):
    pair_counts, original_open = [], JaccardJoin._open

    def spy_open(join, groups, pairs):
        pair_counts.append(pairs.count())
        return original_open(join, groups, pairs)

    monkeypatch.setattr(jaccard_join, "_GROUPS_PER_PORTION", 8)
    monkeypatch.setattr(JaccardJoin, "_open", spy_open)
    texts = [f"{generate_text(1, 104)} ending{i}" for i in range(200)]
    # The first text matches the cluster, the second joins it transitively, the third has no match.
    texts += [
        generate_text(1, 104) + "".join(f" more{n}" for n in range(n_extra))
        for n_extra in (20, 45, 120)
    ]
    deduped_df = JaccardJoin(group_cells=1).drop_duplicates(
        documents(spark, [*enumerate(texts)])
    )
    assert collect_multiset(deduped_df, "doc_id") == {(0,): 1, (202,): 1}
    assert sum(pair_counts) < 4 * len(texts)


def test_path_and_star_graphs_each_form_one_component(spark):
    edges = [(node, node + 1) for node in range(40)] + [
        (999, node) for node in range(100, 150)
    ]
    roots = dict(
        connected_components(spark.createDataFrame(edges + [(7, 7)])).collect()
    )
    assert roots == dict.fromkeys(range(1, 41), 0) | dict.fromkeys(
        [*range(101, 150), 999], 100
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_handles_empty_table_and_blank_text(spark, rows):
    assert collect_multiset(JaccardJoin().report(documents(spark, rows))) == {
        (i, 0, i, 0): 1 for i, _ in rows
    }
