"""Top-N selection per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from siteops.functions.columns import ColumnOrName


def first_rows(
    df: DataFrame,
    group_cols: Sequence[ColumnOrName],
    order_cols: Sequence[ColumnOrName],
    limit: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies the limit within each input partition before the shuffle (for limits up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so even a very large group shuffles only a
    few rows to its final task.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(*order_cols)
    )
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)
