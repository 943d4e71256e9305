"""Deduplicate an append-only table to the latest version of each row."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from siteops.functions.columns import quoted
from siteops.functions.measures import nan_to_null
from siteops.operators.ranking import first_rows


def latest_by_key(
    df: DataFrame,
    keys: Sequence[str],
    version_cols: Sequence[str],
    break_ties: bool = False,
) -> DataFrame:
    """Return the latest row per key, ordered by ``version_cols`` descending.

    Values from different versions are never mixed, and null keys are treated like any other key.
    If rows that tie on ``version_cols`` can differ, set ``break_ties`` to use the remaining columns
    as tiebreakers, so the result doesn't depend on partitioning.

    Filter on other columns only after deduplicating: an earlier filter can drop a key's latest row
    and expose a superseded version.
    """
    tiebreak_cols = (
        [name for name in df.columns if name not in {*keys, *version_cols}]
        if break_ties
        else []
    )
    order_cols = [desc(quoted(name)) for name in [*version_cols, *tiebreak_cols]]
    return first_rows(df, [quoted(name) for name in keys], order_cols, 1, "_age").drop(
        "_age"
    )


def nans_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column so that aggregates skip it."""
    float_cols = [
        name for name, data_type in df.dtypes if data_type in ("float", "double")
    ]
    return df.withColumns({name: nan_to_null(quoted(name)) for name in float_cols})
