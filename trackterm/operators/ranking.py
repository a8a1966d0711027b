"""Top-N rows of a DataFrame or of each group, without a global sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def preview(df: DataFrame, n: int = 20, order_by: Sequence[str] = ()) -> DataFrame:
    """Return the first ``n`` rows by ``order_by`` (ascending, nulls last), or any ``n`` rows if no order is given."""
    if order_by:
        df = df.orderBy(*(F.asc_nulls_last(name) for name in order_by))
    return df.limit(n)


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group with a 1-based ``rank``.

    Spark limits each group to ``k`` rows per task before the shuffle, so a large group is never shuffled in full.
    """
    ranked = df.withColumn(
        "rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(F.col("rank") <= k)
