"""Shared DataFrame transformations for the corpus operators."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    lit,
    shiftrightunsigned,
    spark_partition_id,
    split,
    struct,
    xxhash64,
)

from siteops.functions.columns import ColumnOrName, quoted
from siteops.llm.arrays import lengths_to_offsets
from siteops.operators.joins import salted_join
from siteops.storage.scratch import materialize

ROW_KEY = "struct<doc_id: long, text_hash: long>"
# Row keys are 16 bytes, so this limit keeps the broadcast hash table to about 64 MB.
MAX_BROADCAST_KEYS = 500_000

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize_and_cleanup(df: DataFrame, within: str | None = None) -> DataFrame:
    """Materialize the DataFrame and clean up shuffle files that are no longer needed."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df, within=within)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def text_or_empty() -> Column:
    return coalesce("text", lit(""))


def row_as_struct(df: DataFrame) -> Column:
    """Pack all columns into a struct to avoid name collisions with an operator's own columns."""
    return struct(*map(quoted, df.columns)).alias("row")


def row_key() -> Column:
    """Build a key from the document id and text hash to distinguish duplicate or null ids."""
    fields = col("doc_id").cast("long").alias("doc_id"), xxhash64("text").alias(
        "text_hash"
    )
    return struct(*fields).alias("key")


def salted_left_join(
    df: DataFrame, lookup: DataFrame, on: str, spread_by: str
) -> DataFrame:
    """Left-join on a possibly skewed key, using a few salts so that AQE can split it further."""
    return salted_join(df, lookup, [on], [spread_by], salts=4)


def apply_keep_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Filter documents by per-row (``key``, ``kept``) decisions, keeping at most one row per key.

    Only keys with rows to drop are joined. A small key set is broadcast, so only the text of
    duplicate rows is shuffled; a larger one falls back to a shuffle join.
    """
    affected_keys = materialize_and_cleanup(
        decisions.groupBy("key")
        .agg(bool_or("kept").alias("stays"), count("*").alias("rows"))
        .filter(~col("stays") | (col("rows") > 1))
    )
    n_affected, n_duplicate_keys = affected_keys.agg(
        count("*"), count_if("stays")
    ).first()
    if n_affected <= MAX_BROADCAST_KEYS:
        affected_keys = broadcast(affected_keys)
    keyed = docs.select(row_key(), row_as_struct(docs))
    retained = keyed.join(affected_keys, "key", "left_anti")
    if n_duplicate_keys:
        duplicates = keyed.join(affected_keys.filter("stays"), "key", "left_semi")
        retained = retained.unionByName(duplicates.dropDuplicates(["key"]))
    return retained.select("row.*")


def with_offsets(
    df: DataFrame, order: Sequence[ColumnOrName], **amounts: Column
) -> DataFrame:
    """Add an exclusive prefix sum column for each named integer expression, sorted by ``order``.

    Rows are range-partitioned, then sorted and summed within each partition; only one row per
    partition is collected. Range partitioning scans its input twice, so materialize expensive
    input first.
    """
    names = list(amounts)
    with_amounts = df.withColumns(
        {name: amount.cast("long") for name, amount in amounts.items()}
    )

    def compute_partition_cumsums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        running_totals = dict.fromkeys(names, 0)
        for batch in batches:
            for name in names:
                totals = running_totals[name] + lengths_to_offsets(
                    batch[name].to_numpy()
                )
                column_index = batch.schema.get_field_index(name)
                batch = batch.set_column(column_index, name, pa.array(totals[1:]))
                running_totals[name] = totals[-1]
            yield batch

    prefix_sums = materialize_and_cleanup(
        with_amounts.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .mapInArrow(compute_partition_cumsums, with_amounts.schema.toNullable())
        .withColumn("_part", spark_partition_id())
    )
    partition_totals = prefix_sums.groupBy("_part").max(*names).collect()
    for name, amount in amounts.items():
        totals = {row["_part"]: row[f"max({name})"] for row in partition_totals}
        ordered_totals = (
            totals.get(partition, 0) for partition in range(max(totals, default=0))
        )
        base_offset = _long_array(accumulate(ordered_totals, initial=0))[col("_part")]
        prefix_sums = prefix_sums.withColumn(
            name, base_offset + col(name) - amount.cast("long")
        )
    return prefix_sums.drop("_part")


def _long_array(values: Iterable[int]) -> Column:
    """Build an array literal that is sent to the JVM in one call, regardless of its length."""
    return split(lit(",".join(map(str, values))), ",").cast("array<long>")


def bounded_sample(
    df: DataFrame, sample_key: Column, amount: Column, budget: int
) -> DataFrame:
    """Sample rows in ``sample_key`` hash order while the total ``amount`` fits in ``budget``."""
    df = df.filter(amount <= budget)
    total = df.agg(F.sum(amount)).first()[0] or 1
    uniform_hash = shiftrightunsigned(xxhash64(sample_key), 11) / 2**53
    # Oversample by 2x to retain enough rows while keeping the sort small.
    candidates = materialize_and_cleanup(
        df.withColumn("_draw", uniform_hash).filter(uniform_hash < 2 * budget / total)
    )
    ranked = with_offsets(candidates, ["_draw"], _spent=amount)
    return (
        ranked.filter(col("_spent") + amount <= budget)
        .orderBy("_draw")
        .drop("_draw", "_spent")
    )
