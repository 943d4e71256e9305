"""Runner for named job steps, with progress logging and an optional early stop."""

import logging
import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import SparkSession

from siteops.concurrency import run_concurrently

log = logging.getLogger(__name__)


class RunStopped(Exception):
    """Raised to end the run once the ``stop_after`` step has completed."""


@dataclass(frozen=True)
class StepRunner:
    """Runs a job's steps. ``stop_after`` stops the job early, to test restart behavior."""

    spark: SparkSession
    stop_after: str | None = None

    def run(self, steps: Mapping[str, Callable[[], object]]) -> None:
        """Run independent steps concurrently."""
        names = list(steps)
        should_stop = self.stop_after in names
        if should_stop:
            names = names[: names.index(self.stop_after) + 1]
        run_concurrently(
            self.spark, [partial(self._timed, name, steps[name]) for name in names]
        )
        if should_stop:
            raise RunStopped(self.stop_after)

    def _timed(self, name: str, step: Callable[[], object]) -> None:
        self.spark.sparkContext.setJobDescription(name)
        start_time = time.monotonic()
        step()
        log.info("%s took %.1f s", name, time.monotonic() - start_time)
