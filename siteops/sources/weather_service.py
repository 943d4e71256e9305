"""Fetch daily weather from a weather service for multiple sites and date ranges.

A request is a row with ``site``, ``start_date`` and ``end_date`` (inclusive), plus any extra
columns that the service needs, such as coordinates.
"""

import time
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from http.client import HTTPException
from string import Formatter
from typing import Protocol
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    date_add,
    date_from_unix_date,
    explode,
    least,
    lit,
    sequence,
    unix_date,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from siteops.functions.dates import arrival_id
from siteops.operators.ranking import first_rows

REQUEST_KEY = ("site", "start_date", "end_date")
RESPONSE_COLUMNS = ("response_id", *REQUEST_KEY, "fetched_at", "status_code", "body")
_HTTP_RESPONSE_SCHEMA = "fetched_at timestamp_ntz, status_code int, body string"


class WeatherService(Protocol):
    def answer(self, requests: DataFrame, attempt: int) -> DataFrame:
        """Add ``response_id``, ``fetched_at``, ``status_code`` and ``body`` to the requests."""


@dataclass(frozen=True)
class HttpWeatherService:
    """An HTTP client that runs on the executors with at most ``connections`` concurrent requests.

    ``url_template`` uses request column names as placeholders, as in
    ``https://weather.example/archive?latitude={latitude}&start_date={start_date}``.
    A timeout or connection error produces a response with a null status.
    """

    url_template: str
    connections: int = 8
    timeout_seconds: float = 30.0
    backoff_seconds: float = 2.0

    def answer(self, requests: DataFrame, attempt: int) -> DataFrame:
        required_columns = {
            name for _, name, _, _ in Formatter().parse(self.url_template) if name
        }
        if missing_columns := sorted(required_columns - set(requests.columns)):
            raise ValueError(
                f"the address needs columns that the requests lack: {missing_columns}"
            )
        schema = StructType(
            requests.schema.fields + StructType.fromDDL(_HTTP_RESPONSE_SCHEMA).fields
        )
        arrow_schema = to_arrow_schema(schema)
        template = self.url_template
        timeout = self.timeout_seconds

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for request in batch.to_pylist():
                    url_params = {
                        name: quote(str(value), safe="")
                        for name, value in request.items()
                    }
                    response = get(template.format_map(url_params), timeout)
                    yield pa.RecordBatch.from_pylist(
                        [request | response], schema=arrow_schema
                    )

        time.sleep(self.backoff_seconds * (attempt - 1))
        responses_df = requests.repartition(self.connections, *REQUEST_KEY).mapInArrow(
            fetch_partition, schema
        )
        response_id = arrival_id("fetched_at", *REQUEST_KEY, lit(attempt))
        return responses_df.withColumn("response_id", response_id)


@dataclass(frozen=True)
class RecordedWeatherService:
    """Replays recorded responses: a request's k-th attempt gets its k-th response, if any."""

    responses: DataFrame

    def requests(self) -> DataFrame:
        return self.responses.select(*REQUEST_KEY).distinct()

    def answer(self, requests: DataFrame, attempt: int) -> DataFrame:
        ranked_df = first_rows(
            self.responses, REQUEST_KEY, ["fetched_at", "response_id"], attempt
        )
        attempt_responses_df = ranked_df.where(col("place") == attempt).drop("place")
        return requests.join(attempt_responses_df, list(REQUEST_KEY))


def split_requests(requests: DataFrame, max_days: int = 366) -> DataFrame:
    """Split long date ranges into multiple requests to limit the impact of a single failure."""
    start_days = sequence(unix_date("start_date"), unix_date("end_date"), lit(max_days))
    return (
        requests.withColumn("start_date", explode(start_days))
        .withColumn("start_date", date_from_unix_date("start_date"))
        .withColumn("end_date", least("end_date", date_add("start_date", max_days - 1)))
    )


def get(url: str, timeout: float) -> dict:
    """Send a GET request and return its fetch time, status and body, even if the request fails."""
    try:
        with urlopen(url, timeout=timeout) as response:
            # Local files have no status code, so treat a successful read as 200.
            status, body = response.status or 200, response.read().decode(
                errors="replace"
            )
    except HTTPError as error:
        status, body = error.code, str(error.reason)
    except (OSError, HTTPException):
        status, body = None, None
    fetched_at = datetime.now(UTC).replace(tzinfo=None)
    return {"fetched_at": fetched_at, "status_code": status, "body": body}
