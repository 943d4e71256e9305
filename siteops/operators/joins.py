"""Joins for skewed or nullable keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, equal_null, lit, pmod

from siteops.functions.columns import quoted

SALT_BUCKETS = 16


def salted_join(
    facts_df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_cols: Sequence[str],
    salts: int = SALT_BUCKETS,
) -> DataFrame:
    """Left-join facts to a per-key lookup, salting the join keys to mitigate skew.

    Each key's facts are bucketed by a hash of ``salt_cols``, and its lookup row is replicated for
    every bucket. The hash is deterministic, so a retried task partitions its rows the same way. No
    downstream step relies on the salted partitioning, so adaptive query execution (AQE) is free to
    split partitions further, or to broadcast a lookup that turns out to be small.
    """
    salted_df = facts_df.withColumn("_salt", pmod(F.hash(*salt_cols), lit(salts)))
    # Use a cross join because it scales Spark's size estimate. With explode, Spark would
    # underestimate the replicated lookup and broadcast it as if it were a single copy.
    salts_df = lookup_df.sparkSession.range(salts, numPartitions=1).selectExpr(
        "int(id) AS _salt"
    )
    replicated_df = lookup_df.crossJoin(broadcast(salts_df))
    return salted_df.join(replicated_df, [*join_keys, "_salt"], "left").drop("_salt")


def null_safe_anti_join(
    left_df: DataFrame, right_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``left_df`` whose key is not in ``right_df``, treating nulls as equal."""
    aliases = {name: f"_unwanted_{index}" for index, name in enumerate(join_keys)}
    right_keys_df = right_df.select(*map(quoted, join_keys)).toDF(*aliases.values())
    conditions = [equal_null(quoted(name), alias) for name, alias in aliases.items()]
    return left_df.join(right_keys_df, conditions, "left_anti")
