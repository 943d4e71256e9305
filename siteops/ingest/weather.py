"""Fetching weather, loading it into staging and backfilling past dates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    col,
    equal_null,
    isnull,
    lit,
    struct,
    when,
    year,
)

from siteops import tables
from siteops.clock import Clock
from siteops.functions.parsing import leading_date
from siteops.ingest.staging import append_batch, publish_current, quarantine
from siteops.models.silver import WEATHER_MEASURES
from siteops.operators.parallelism import ensure_min_partitions
from siteops.operators.unions import union_by_name
from siteops.operators.versions import latest_by_key
from siteops.sources.weather_json import (
    get_rejected_responses,
    parse_responses,
    explode_weather_entries,
)
from siteops.sources.weather_service import (
    REQUEST_KEY,
    RESPONSE_COLUMNS,
    WeatherService,
)
from siteops.storage.scratch import cached
from siteops.storage.table import TableSpec
from siteops.storage.views import LatestRowsView
from siteops.storage.warehouse import Warehouse

MAX_ATTEMPTS = 3
ENTRY_KEY = ("site", "time_text")


def entry_year() -> Column:
    return year(leading_date("time_text"))


FETCHED_RESPONSES = TableSpec("landing", "weather_responses")
STORED_SITE_WEATHER = TableSpec("silver", "site_weather", ENTRY_KEY, entry_year)
QUARANTINE = ("quarantine", "weather_responses")
_REJECTED = LatestRowsView(tables.REJECTED_RESPONSES.address, key=("response_id",))


class RequestsFailed(RuntimeError):
    """A fetch in strict mode ended with requests that never got an acceptable answer."""


def fetch_weather(
    requests: DataFrame,
    service: WeatherService,
    warehouse: Warehouse,
    max_attempts: int = MAX_ATTEMPTS,
    strict: bool = False,
) -> DataFrame:
    """Ask until each request succeeds or runs out of attempts, and return its last response.

    Each response comes with ``attempts``, ``succeeded`` and its number of ``entries``. Answers
    are stored as soon as they are fetched, so neither a later action nor a lost executor makes
    the service answer them again.
    """
    if max_attempts < 1:
        raise ValueError("at least one attempt is needed")
    landing = warehouse.table(FETCHED_RESPONSES)
    pending, stored = requests, []
    for attempt in range(1, max_attempts + 1):
        answers = parse_responses(service.answer(pending, attempt)).select(
            *RESPONSE_COLUMNS,
            lit(attempt).alias("attempts"),
            isnull("reason").alias("succeeded"),
            array_size("entries").alias("entries"),
        )
        stored.append(landing.append(answers))
        failed = stored[-1].filter("NOT succeeded")
        pending = requests.join(failed, list(REQUEST_KEY), "left_semi")
        if attempt < max_attempts and failed.isEmpty():
            break

    last = latest_by_key(union_by_name(stored), REQUEST_KEY, ["attempts"])
    if strict and (failures := last.filter("NOT succeeded").count()):
        raise RequestsFailed(
            f"{failures} weather requests failed; see {landing.folder}"
        )
    return last


def load_responses(
    responses: DataFrame,
    warehouse: Warehouse,
    clock: Clock,
    home_site: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Record failed responses, append the entries of the others to staging and return them.

    The entries go to ``site_weather``. With ``home_site``, only that site's responses are taken,
    and go to ``weather``. In strict mode any failure stops the load before it appends.
    """
    responses = responses.select(*RESPONSE_COLUMNS)
    if home_site is not None:
        responses = responses.filter(col("site") == home_site)
    with cached(
        parse_responses(ensure_min_partitions(responses, "response_id"))
    ) as parsed:
        quarantine(
            warehouse,
            QUARANTINE,
            _REJECTED,
            get_rejected_responses(parsed),
            clock,
            strict,
        )
        spec, entries = tables.STAGED_SITE_WEATHER, explode_weather_entries(parsed)
        if home_site is not None:
            spec, entries = tables.STAGED_WEATHER, entries.drop("site")
        appended = append_batch(warehouse.table(spec), entries, clock)
    publish_current(warehouse, spec)
    return appended


def store_site_weather(entries: DataFrame, warehouse: Warehouse) -> None:
    """Make current staged entries the table into which ``backfill_weather`` merges."""
    warehouse.table(STORED_SITE_WEATHER).replace(
        entries.select(*ENTRY_KEY, *WEATHER_MEASURES)
    )


def backfill_weather(
    responses: DataFrame, warehouse: Warehouse, clock: Clock, strict: bool = False
) -> DataFrame:
    """Merge fetched weather for any past dates into the stored weather of all sites.

    The last fetched entry of a key replaces the stored one whole, even with nulls. Returns the
    merged table with each row's ``outcome``: inserted, updated, unchanged, or kept if it was not
    fetched.
    """
    key = list(ENTRY_KEY)
    table = warehouse.table(STORED_SITE_WEATHER)
    before = table.read()
    entries = load_responses(responses, warehouse, clock, strict=strict)
    fetched = latest_by_key(entries, key, ["response_id", "entry_no"]).select(
        before.columns
    )
    table.upsert(fetched)

    old = before.select(*key, struct(*WEATHER_MEASURES).alias("old"))
    outcome = (
        when(isnull("old"), "inserted")
        .when(equal_null("old", struct(*WEATHER_MEASURES)), "unchanged")
        .otherwise("updated")
    )
    outcomes = fetched.join(old, key, "left").select(*key, outcome.alias("outcome"))
    return table.read().join(outcomes, key, "left").fillna({"outcome": "kept"})
