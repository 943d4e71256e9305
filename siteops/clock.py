"""A single run timestamp, shared by everything a pipeline run writes."""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import lit

from siteops.functions.dates import timestamp_literal


@dataclass(frozen=True)
class Clock:
    """The run timestamp, injected instead of read from the system so reruns are reproducible.

    A timezone-naive ``instant`` is interpreted as UTC.
    """

    instant: datetime

    @classmethod
    def now(cls) -> Clock:
        return cls(datetime.now(UTC).replace(microsecond=0))

    @property
    def utc(self) -> datetime:
        if self.instant.tzinfo is None:
            return self.instant.replace(tzinfo=UTC)
        return self.instant.astimezone(UTC)

    @property
    def epoch_seconds(self) -> int:
        return math.floor(self.utc.timestamp())

    def ingested_at(self) -> Column:
        """Return the ingestion timestamp column for rows loaded by this run."""
        return timestamp_literal(self.utc.replace(tzinfo=None)).alias("ingested_at")

    def version(self) -> Column:
        """Return the version column, in epoch seconds, for rows derived by this run."""
        return lit(self.epoch_seconds).cast("bigint").alias("version")


# Default clock for the built-in queries, so that their results don't depend on when they run.
# The CLI defaults to the system time.
FIXED_CLOCK = Clock(datetime(2024, 7, 8, tzinfo=UTC))
