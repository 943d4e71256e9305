"""Tests comparing the skew-resistant operators with sequential reference implementations."""

import random
import statistics
from datetime import timedelta
from itertools import groupby, zip_longest
from operator import itemgetter
from time import process_time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, dayofmonth

from siteops.operators import slices
from siteops.operators.cusum import LIMIT_UNITS, BlockOutcomes, cusum_alarms
from siteops.operators.daily import forward_fill, fill_date_gaps
from siteops.operators.joins import salted_join, null_safe_anti_join
from siteops.operators.medians import exact_median, with_median_deviation
from siteops.operators.sequences import find_runs, merge_sessions, with_next
from siteops.operators.versions import latest_by_key
from tests.support import assert_rows, at, configured, day, frame

EVENT_SCHEMA = "machine string, time timestamp_ntz, state string"
GAP = timedelta(hours=6)


def group_by_machine(rows):
    return [
        list(group)
        for _, group in groupby(sorted(rows, key=itemgetter(0, 1)), itemgetter(0))
    ]


@pytest.fixture(scope="module")
def events():
    """Return unordered events for one dense, two sparse and one single-row machine."""
    rng = random.Random(1)
    rows = [("once", at("2024-03-10 02:30"), None)]
    for machine, intervals in {
        "dense": [1, 7, 40],
        "a": [90, 360, 361],
        "b": [200, 3000],
    }.items():
        time, state = at("2024-03-01"), None
        for _ in range(600):
            time += timedelta(minutes=rng.choice(intervals))
            state = rng.choice([state] * 6 + ["on", "off", None])
            rows.append((machine, time, state))
    rng.shuffle(rows)
    return rows


def compute_reference_runs(rows, same_state, max_gap):
    runs = []
    for group in group_by_machine(rows):
        run = None
        for machine, time, state in group:
            state = [state] if same_state else []
            if not run or run[3:-1] != state or (max_gap and time - run[2] > max_gap):
                runs.append(run := [machine, time, time, *state, 0])
            run[2], run[-1] = time, run[-1] + 1
    return runs


@pytest.fixture(params=["whole days", "cut days"])
def either_slicing(request, monkeypatch):
    if request.param == "cut days":
        monkeypatch.setattr(slices, "CROWDED_ROWS", 4)
        monkeypatch.setattr(slices, "ROWS_PER_CUT", 3)


def test_with_next_links_rows_across_slices(spark, events, either_slicing):
    expected = [
        (*row, *next_row[1:])
        for group in group_by_machine(events)
        for row, next_row in zip_longest(group, group[1:], fillvalue=(None,) * 3)
    ]
    result = with_next(frame(spark, events, EVENT_SCHEMA), "machine", "time", ["state"])
    assert_rows(result, expected)


@pytest.mark.parametrize(
    "same, max_gap", [(["state"], GAP), (["state"], None), ([], GAP)]
)
def test_runs_are_merged_across_slices(spark, events, either_slicing, same, max_gap):
    runs = find_runs(
        frame(spark, events, EVENT_SCHEMA), "machine", "time", same, max_gap
    )
    assert_rows(runs, compute_reference_runs(events, same, max_gap))


def test_merged_partial_sessions_match_full_sessionization(spark, events):
    first, second = (
        find_runs(frame(spark, batch, EVENT_SCHEMA), "machine", "time", max_gap=GAP)
        for batch in (events[:500], events[500:])
    )
    merged = merge_sessions(first.union(second), "machine", GAP)
    assert_rows(merged, compute_reference_runs(events, [], GAP))


def test_latest_by_key_keeps_whole_rows_and_breaks_ties_deterministically(spark):
    rows = [
        ("a", 1, "old"),
        ("a", 2, None),
        (None, 1, "x"),
        (None, 1, "y"),
        (None, 1, "y"),
    ]
    for ordering in (rows, rows[::-1]):
        staged = frame(
            spark, ordering, "id string, version int, value string"
        ).repartition(3)
        latest = latest_by_key(staged, ["id"], ["version"], break_ties=True)
        assert_rows(latest, [("a", 2, None), (None, 1, "y")])


def test_salted_join_matches_left_join(spark):
    facts = frame(
        spark, [(n, [1, 1, 2, 3, None][n % 5]) for n in range(100)], "n int, id int"
    )
    lookup_rows = [(1, "one"), (2, None), (4, "four"), (None, "none")]
    lookup = frame(spark, lookup_rows, "id int, name string")
    assert_rows(
        salted_join(facts, lookup, ["id"], ["n"]), facts.join(lookup, "id", "left")
    )


@pytest.mark.parametrize("keys, broadcast", [(10, True), (20_000, False)])
def test_salted_join_broadcasts_only_if_replicated_lookup_is_below_threshold(
    spark, tmp_path, capsys, keys, broadcast
):
    path = str(tmp_path / "lookup")
    spark.range(keys, numPartitions=1).selectExpr("id", "-id AS value").write.parquet(
        path
    )
    facts = spark.range(100).selectExpr("id AS n", "id % 10 AS id")
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"}):
        joined = salted_join(facts, spark.read.parquet(path), ["id"], ["n"])
        assert_rows(joined.collect(), [(n % 10, n, -(n % 10)) for n in range(100)])
        joined.explain()
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == broadcast


def test_null_safe_anti_join_matches_null_keys(spark):
    df = frame(spark, [(1, None), (1, 2), (None, None)], "a int, b int")
    assert_rows(null_safe_anti_join(df, df.filter("b IS NULL"), ["a", "b"]), [(1, 2)])


def test_forward_fill_never_looks_ahead_or_crosses_entities(spark):
    rows = [("a", 1, None), ("a", 2, 6.0), ("a", 4, None), ("b", 5, None)]
    dated_rows = [(name, day(f"2024-07-0{n}"), fuel) for name, n, fuel in rows]
    series = frame(spark, dated_rows, "id string, date date, fuel double")
    filled = fill_date_gaps(series.withColumn("fuel", forward_fill("fuel", "id")), "id")
    assert_rows(
        filled.withColumn("date", dayofmonth("date")),
        [
            ("a", 1, None, False),
            ("a", 2, 6.0, False),
            ("a", 3, 6.0, True),
            ("a", 4, 6.0, False),
            ("b", 5, None, False),
        ],
    )


@pytest.fixture(scope="module")
def groups():
    rng = random.Random(2)
    return {
        **{
            f"size {n}": [rng.gauss(0, 1) for _ in range(n)]
            for n in (1, 2, 3, 30, 31, 5000, 5001)
        },
        "constant": [4.0] * 200,
        "two far halves": [rng.random() + 1e6 * (n % 2) for n in range(2000)],
        "many ties": [float(rng.randrange(4)) for _ in range(1000)],
    }


def build_grouped_df(spark, groups):
    rows = [
        (name, n, x) for name, values in groups.items() for n, x in enumerate(values)
    ]
    return frame(spark, rows, "name string, n int, x double").repartition(7)


@pytest.mark.parametrize("accuracy", [10, 100, 10_000])
def test_median_is_exact_regardless_of_sketch_accuracy(spark, groups, accuracy):
    medians = exact_median(
        build_grouped_df(spark, groups), ["name"], col("x"), ["n"], accuracy
    )
    expected = [(name, statistics.median(values)) for name, values in groups.items()]
    assert_rows(medians, expected, tolerance=0)


def test_median_deviations_are_exact_for_groups_of_any_size(spark, groups):
    result = with_median_deviation(
        build_grouped_df(spark, groups), ["name"], "x", ["n"]
    )
    expected = []
    for name, values in groups.items():
        median = statistics.median(values)
        mad = statistics.median(abs(value - median) for value in values)
        expected.append((name, len(values), median, mad, len(values)))
    assert_rows(
        result.groupBy("name", "size", "median", "mad").count(), expected, tolerance=0
    )


@pytest.mark.parametrize("bound", [0, 30, 5000])
def test_median_deviations_are_independent_of_large_group_threshold(
    spark, groups, monkeypatch, bound
):
    monkeypatch.setattr("siteops.operators.medians.LARGE_GROUP_ROWS", bound)
    test_median_deviations_are_exact_for_groups_of_any_size(spark, groups)


TENTH = LIMIT_UNITS // 10
NEAR_TENTHS = st.builds(
    lambda n, offset: n * TENTH + offset, st.integers(-11, 11), st.integers(-1, 1)
)


@settings(max_examples=2000, database=None, deadline=None)
@given(
    NEAR_TENTHS.map(lambda total: min(abs(total), LIMIT_UNITS)), st.lists(NEAR_TENTHS)
)
def test_block_outcomes_match_sequential_cusum_for_any_initial_sum(initial_sum, steps):
    outcomes, total = BlockOutcomes(), initial_sum
    for step in steps:
        outcomes.add(step)
        total = total + step if 0 < total + step <= LIMIT_UNITS else 0
    _, slope, intercept = max(
        piece for piece in outcomes.pieces() if piece[0] <= initial_sum
    )
    assert slope * initial_sum + intercept == total


def test_block_outcomes_take_linear_time_for_small_positive_steps():
    outcomes = BlockOutcomes()
    start_time = process_time()
    for _ in range(50_000):
        outcomes.add(LIMIT_UNITS // 50_000)
    assert len(outcomes.pieces()) > 49_000
    assert process_time() - start_time < 1


def test_event_burst_is_split_into_balanced_slices(spark):
    time_expr = (
        "timestamp_ntz'2024-01-01 10:00:30' + id * INTERVAL 1 MILLISECOND AS time"
    )
    sliced = slices.with_slices(
        spark.range(250_000).selectExpr("'a' AS m", time_expr), "m", "time"
    )
    stats = (
        sliced.groupBy(slices.SLICE_COLUMN)
        .agg(count("*"), F.min("time"), F.max("time"))
        .collect()
    )
    assert max(row[1] for row in stats) < 1.1 * slices.ROWS_PER_CUT
    boundaries = [boundary for row in sorted(stats) for boundary in row[2:]]
    assert boundaries == sorted(boundaries)


@pytest.mark.parametrize("block_rows", [1, 100, 10_000])
def test_cusum_alarms_are_independent_of_block_size(spark, either_slicing, block_rows):
    rng = random.Random(3)
    step_generators = {
        "noisy": lambda: rng.gauss(0.05, 0.4),
        "never falls back": lambda: 0.0137,
        "spiking": lambda: rng.choice([-0.1, 0.3123, 40.0, -7.0]),
    }
    rows = [
        (machine, at("2024-03-01") + timedelta(hours=n), generate_step())
        for machine, generate_step in step_generators.items()
        for n in range(1500)
    ]
    expected = []
    for group in group_by_machine(rows):
        total = 0.0
        for row in group:
            total = max(0.0, total + row[2])
            if total > 2:
                expected.append((*row, total))
                total = 0.0

    df = frame(
        spark, rows, "machine string, time timestamp_ntz, step double"
    ).repartition(5)
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 70}):
        assert_rows(
            cusum_alarms(df, "machine", "time", "step", 2.0, block_rows), expected
        )
