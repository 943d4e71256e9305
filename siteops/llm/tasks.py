"""UDF helpers for processing text in bounded chunks and initializing state once per worker."""

import pickle
from collections.abc import Callable, Iterator
from typing import Generic, TypeVar

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from siteops.llm.arrays import iter_text_chunks

# Intermediate arrays use roughly 30 times as much memory as the input text.
CHUNK_BYTES = 3 << 20

State = TypeVar("State")


def text_udf(func: Callable[..., pa.Array], return_type: str) -> Callable[..., Column]:
    """Wrap ``func`` in an Arrow UDF run on chunks of a few MB. Its first argument must be text."""

    def process_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for chunk in iter_text_chunks(columns[0], CHUNK_BYTES):
                yield func(*(column[chunk] for column in columns))

    return arrow_udf(process_batches, return_type)


class WorkerSingleton(Generic[State]):
    """An object that is lazily initialized once per Python worker and reused across tasks.

    ``build`` and everything it references are broadcast, so the caller must bound their size.
    """

    def __init__(self, spark: SparkSession, build: Callable[[], State]):
        self._slot = spark.sparkContext.broadcast({"build": cloudpickle.dumps(build)})

    def get(self) -> State:
        cache = self._slot.value
        if "state" not in cache:
            cache["state"] = pickle.loads(cache["build"])()
            del cache["build"]
        return cache["state"]
