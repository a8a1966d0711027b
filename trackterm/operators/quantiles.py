"""Exact quantiles of groups that are too large for one task.

The first pass bounds the target rank with a quantile sketch, which has a guaranteed rank error. The second pass only
counts the values outside the bounds and sorts the distinct values within them, less than 0.1% of the group.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackterm.operators.joins import Lookup, join_null_safe

SKETCH_ACCURACY = 10_000
_QUANTILE_MARGIN = 3 / SKETCH_ACCURACY


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, *extra_aggs: Column
) -> DataFrame:
    """Compute the exact ``median`` of ``value_col`` per group, averaging the middle two values for an even count.

    Values must be finite and non-null. The result also includes ``rows`` (the group size) and ``extra_aggs``.
    """
    middle_ranks = [lambda n: F.floor((n + 1) / 2), lambda n: F.floor(n / 2) + 1]
    return _mean_at_ranks(
        df, keys, value_col, 0.5, middle_ranks, extra_aggs
    ).withColumnRenamed("_result", "median")


def exact_percentile(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percent: int,
    *extra_aggs: Column,
) -> DataFrame:
    """Like :func:`exact_median`, but compute ``percentile``: the value at rank ``ceil(rows * percent / 100)``."""
    nearest_rank = [lambda n: F.floor((n * percent + 99) / 100)]
    return _mean_at_ranks(
        df, keys, value_col, percent / 100, nearest_rank, extra_aggs
    ).withColumnRenamed("_result", "percentile")


def _mean_at_ranks(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantile: float,
    rank_fns: Sequence[Callable[[Column], Column]],
    extra_aggs: Sequence[Column],
) -> DataFrame:
    bounds = F.percentile_approx(
        value_col,
        [max(quantile - _QUANTILE_MARGIN, 0.0), min(quantile + _QUANTILE_MARGIN, 1.0)],
        SKETCH_ACCURACY,
    )
    summary = Lookup(
        df.groupBy(*keys).agg(
            F.count("*").alias("rows"),
            bounds[0].alias("_low"),
            bounds[1].alias("_high"),
            *extra_aggs,
        ),
        keys,
    )
    value = F.col(value_col)
    clamped = (
        F.when(value < F.col("_low"), -math.inf)
        .when(value > F.col("_high"), math.inf)
        .otherwise(value)
    )
    histogram = (
        summary.join(df.select(*keys, value_col))
        .groupBy(*keys, "rows", clamped.alias("_value"))
        .count()
    )
    cumulative_counts = histogram.withColumn(
        "_last_place", F.sum("count").over(Window.partitionBy(*keys).orderBy("_value"))
    )
    rank_values = [
        F.min(F.when(F.col("_last_place") >= rank_fn(F.col("rows")), F.col("_value")))
        for rank_fn in rank_fns
    ]
    mean = sum(rank_values[1:], rank_values[0]) / len(rank_values)
    validated_mean = F.when(F.abs(mean) < math.inf, mean).otherwise(
        F.raise_error(f"{value_col} must be finite and not null")
    )
    results = cumulative_counts.groupBy(*keys).agg(validated_mean.alias("_result"))
    return join_null_safe(results, summary.table.drop("_low", "_high"), keys)
