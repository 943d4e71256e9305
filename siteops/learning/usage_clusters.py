"""Cluster machines by their time-of-day usage profiles.

A single k-means run often ends in a poor local optimum, so the lowest-cost result of many restarts
is kept. Each run uses all profiles and iterates until convergence. One aggregation performs an
iteration for all runs at once, and only their centroids are collected to the driver.
"""

import json

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode,
    expr,
    from_json,
    inline,
    lit,
    log,
    min_by,
    sequence,
    shiftrightunsigned,
    sqrt,
    xxhash64,
)

from siteops.settings import ACTIVE
from siteops.storage.scratch import materialize

BLOCK_HOURS = 6
PROFILE_COLUMNS = tuple(f"active_{hour:02d}" for hour in range(0, 24, BLOCK_HOURS))
MIN_READINGS = 48
NUM_CLUSTERS = 4
NUM_RESTARTS = 64
# Runs are compared once an iteration reduces their cost by less than this fraction.
TOLERANCE = 1e-3

# Maps each run ID to its centroids.
CentroidsByRun = dict[int, list[list[float]]]


def build_usage_profiles(readings: DataFrame) -> DataFrame:
    """Compute the active ratio per six-hour block for each machine with enough total readings."""
    active_ratios = [
        expr(
            f"avg(double(status <=> '{ACTIVE}'))"
            f" FILTER (WHERE hour(read_at) DIV {BLOCK_HOURS} = {block}) AS {name}"
        )
        for block, name in enumerate(PROFILE_COLUMNS)
    ]
    machines = readings.groupBy("equipment_id").agg(
        count("*").alias("readings"), *active_ratios
    )
    return machines.filter(col("readings") >= MIN_READINGS).drop("readings").dropna()


def cluster_profiles(
    profiles: DataFrame, n_clusters: int = NUM_CLUSTERS, n_restarts: int = NUM_RESTARTS
) -> DataFrame:
    """Add each machine's ``cluster_no`` and its ``distance`` from that cluster's centroid.

    The result has fewer than ``n_clusters`` clusters only if there are fewer distinct profiles.
    """
    profiles = materialize(profiles)
    if profiles.isEmpty():
        return profiles.withColumns({"cluster_no": lit(0), "distance": lit(0.0)})

    best_centroids = _fit_best_centroids(
        profiles, _init_centroids(profiles, n_clusters, n_restarts), TOLERANCE
    )
    final_centroids = {
        0: _fit_best_centroids(profiles, {0: best_centroids}, tolerance=0)
    }
    distance = sqrt("cost").alias("distance")
    return _assign_clusters(profiles, final_centroids).select(
        *profiles.columns, "cluster_no", distance
    )


def _fit_best_centroids(
    profiles: DataFrame, runs: CentroidsByRun, tolerance: float
) -> list[list[float]]:
    """Iterate Lloyd's algorithm until every run converges and return the lowest-cost centroids."""
    converged = []
    prev_costs = dict.fromkeys(runs, np.inf)
    while runs:
        means = {run: list(centroids) for run, centroids in runs.items()}
        costs = dict.fromkeys(runs, 0)
        clusters = _assign_clusters(profiles, runs).groupBy("run", "cluster_no")
        for run, cluster_no, cost, *mean in clusters.agg(
            F.sum("cost"), *map(avg, PROFILE_COLUMNS)
        ).collect():
            means[run][cluster_no] = mean
            costs[run] += cost
        for run, centroids in runs.items():
            is_unchanged = np.allclose(means[run], centroids, rtol=0, atol=1e-12)
            if is_unchanged or costs[run] > (1 - tolerance) * prev_costs[run]:
                converged.append((costs[run], sorted(means.pop(run))))
        runs, prev_costs = means, costs
    return min(converged)[1]


def _init_centroids(
    profiles: DataFrame, n_clusters: int, n_restarts: int
) -> CentroidsByRun:
    """Initialise centroids with k-means++, sampling profiles weighted by their current cost."""
    runs = {run: [] for run in range(n_restarts)}
    run_col = explode(sequence(lit(0), lit(n_restarts - 1))).alias("run")
    candidates = profiles.select("*", run_col, lit(1.0).alias("cost"))
    for cluster_no in range(n_clusters):
        random_bits = shiftrightunsigned(
            xxhash64("equipment_id", "run", lit(cluster_no)), 12
        )
        sampling_key = -log((random_bits + 0.5) / 2**52) / col("cost")
        sampled = (
            candidates.filter("cost > 0")
            .groupBy("run")
            .agg(min_by(array(*PROFILE_COLUMNS), sampling_key))
        )
        for run, profile in sampled.collect():
            runs[run].append(profile)
        candidates = _assign_clusters(profiles, runs)
    return runs


def _assign_clusters(profiles: DataFrame, runs: CentroidsByRun) -> DataFrame:
    """Return the nearest ``cluster_no`` and its squared distance for each profile and ``run``."""
    runs_json = json.dumps(
        [{"run": run, "centres": centroids} for run, centroids in runs.items()]
    )
    runs_col = from_json(
        lit(runs_json), "array<struct<run: int, centres: array<array<double>>>>"
    )
    squared_distances_sql = ", ".join(
        " + ".join(
            f"pow({name} - centres[{n}][{axis}], 2)"
            for axis, name in enumerate(PROFILE_COLUMNS)
        )
        for n in range(max(map(len, runs.values())))
    )
    return (
        profiles.select("*", inline(runs_col))
        .selectExpr(
            *profiles.columns, "run", f"array({squared_distances_sql}) AS squares"
        )
        .selectExpr("*", "array_min(squares) AS cost")
        .selectExpr("*", "int(array_position(squares, cost)) - 1 AS cluster_no")
    )
