"""Base classes and helpers for starting, resuming and replaying streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from datetime import datetime
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from siteops.concurrency import run_concurrently
from siteops.functions.dates import timestamp_literal
from siteops.operators.unions import union_by_name
from siteops.settings import STREAM_BATCH_BYTES
from siteops.storage.scratch import new_scratch_path
from siteops.storage.warehouse import Warehouse

DEFAULT_REPLAY_BATCHES = 3


class StreamJob(ABC):
    """A streaming job that stores its checkpoint alongside its tables in the warehouse."""

    name: str
    needs_arrival_order = False

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    def start(
        self, *streams: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query, or resume it from its checkpoint.

        Runs a micro-batch every ``trigger_interval`` if given; otherwise processes all available
        data and stops.
        """
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        checkpoint_dir = f"{self.warehouse.folder}/checkpoints/{self.name}"
        return (
            self.writer(*streams)
            .trigger(**trigger)
            .start(checkpointLocation=checkpoint_dir)
        )

    @abstractmethod
    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the job's query plan and configure its sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's output table."""


class TableUpdateJob(StreamJob):
    """A job that unions its input streams and applies each micro-batch to stored tables."""

    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        return union_by_name(streams).writeStream.foreachBatch(self.apply)

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch. Must be idempotent, as Spark retries it after any failure."""


def replay(
    job: StreamJob,
    inputs: Sequence[DataFrame],
    arrived_at: str = "ingested_at",
    num_batches: int = DEFAULT_REPLAY_BATCHES,
    max_batch_bytes: int = STREAM_BATCH_BYTES,
) -> DataFrame:
    """Replay stored tables through a job as file streams, in arrival order, and return its result.

    Each table is split into ``num_batches`` equal time periods. The job stops after each period
    and resumes from its checkpoint for the next, as it would on a schedule. A period larger than
    ``max_batch_bytes`` is processed in several micro-batches. Files within a period are unordered,
    so a job that requires arrival order processes each period as a single micro-batch; increase
    ``num_batches`` to limit its batch size instead.
    """
    read_options = (
        {} if job.needs_arrival_order else {"maxBytesPerTrigger": max_batch_bytes}
    )
    spark = job.warehouse.spark
    landing_dirs = [new_scratch_path(spark, "landing") for _ in inputs]
    periods = run_concurrently(
        spark,
        [partial(_split_into_periods, df, arrived_at, num_batches) for df in inputs],
    )

    def stage_as_stream(rows: DataFrame, landing_dir: str) -> DataFrame:
        rows.write.mode("append").parquet(landing_dir)
        return (
            spark.readStream.schema(rows.schema)
            .options(**read_options)
            .parquet(landing_dir)
        )

    for period_dfs in zip(*periods):
        streams = run_concurrently(
            spark,
            [partial(stage_as_stream, *args) for args in zip(period_dfs, landing_dirs)],
        )
        job.start(*streams).awaitTermination()
    return job.result()


def _split_into_periods(rows: DataFrame, time: str, count: int) -> list[DataFrame]:
    min_time, max_time = rows.agg(F.min(time), F.max(time)).first()
    if min_time is None:
        return [rows] * count

    def is_at_or_after(timestamp: datetime) -> Column:
        return col(time) >= timestamp_literal(timestamp)

    inner_bounds = [
        is_at_or_after(min_time + (max_time - min_time) * n / count)
        for n in range(1, count)
    ]
    bounds = [lit(True), *inner_bounds, lit(False)]
    return [
        rows.filter(reached_start & ~reached_end)
        for reached_start, reached_end in pairwise(bounds)
    ]
