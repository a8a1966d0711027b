"""Order-dependent operations per key that never sort a key's full history in one task.

Rows must be unique per key and time. They are sorted within daily partitions, and a second, much smaller pass handles
the day boundaries, so task size is bounded by the length of a day rather than by a key's total row count.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackterm.functions.clock import seconds_between
from trackterm.functions.nulls import all_not_null

RowColumns = Mapping[str, Column]
PairExpression = Callable[[RowColumns, RowColumns], Column]


def with_previous(
    df: DataFrame,
    key: str,
    time_col: str,
    columns: Sequence[str],
    max_gap: int | None = None,
    and_next: bool = False,
) -> DataFrame:
    """Add a ``previous`` struct with ``time_col`` and ``columns`` of the key's preceding row, or null if there is none.

    Callers that ignore gaps longer than ``max_gap`` seconds can set it to save a pass; ``previous`` may then also be
    null after such a gap. ``and_next`` adds the following row as ``next``, and finds both rows regardless of the gap.
    """
    values = F.struct(time_col, *columns)
    if and_next:
        return _lag_and_lead_unbounded(df, key, time_col, values)
    if max_gap is None:
        return _lag_unbounded(df, key, time_col, values)
    return _lag_within_gap(df, key, time_col, values, max_gap)


def _lag_within_gap(
    df: DataFrame, key: str, time_col: str, values: Column, max_gap: int
) -> DataFrame:
    """Find predecessors within ``max_gap`` in one pass by replicating rows just before midnight into the next day."""
    row_day = F.unix_date(F.col(time_col).cast("date"))
    last_day = F.unix_date(
        (F.col(time_col) + F.lit(max_gap).cast("interval second")).cast("date")
    )
    replicated = df.withColumn("_day", F.explode(F.sequence(row_day, last_day)))
    lagged = replicated.withColumn(
        "previous",
        F.lag(values).over(Window.partitionBy(key, "_day").orderBy(time_col)),
    )
    return lagged.filter(F.col("_day") == row_day).drop("_day")


def _lag_unbounded(df: DataFrame, key: str, time_col: str, values: Column) -> DataFrame:
    """Lag within each day, then across days in a second pass over the first and last row of each day."""
    day_window = Window.partitionBy(key, F.col(time_col).cast("date")).orderBy(time_col)
    lagged = df.select(
        "*",
        F.lag(values).over(day_window).alias("previous"),
        F.lead(time_col).over(day_window).isNull().alias("_ends_day"),
    )
    is_day_start = F.col("previous").isNull()
    day_starts = (
        lagged.filter(is_day_start | F.col("_ends_day"))
        .withColumn(
            "_day_before", F.lag(values).over(Window.partitionBy(key).orderBy(time_col))
        )
        .filter(is_day_start)
        .select(*df.columns, F.col("_day_before").alias("previous"))
    )
    return lagged.filter(~is_day_start).drop("_ends_day").unionByName(day_starts)


def _lag_and_lead_unbounded(
    df: DataFrame, key: str, time_col: str, values: Column
) -> DataFrame:
    """Compute both lag and lead using the same two passes as :func:`_lag_unbounded`."""
    day_window = Window.partitionBy(key, "_day").orderBy(time_col)
    key_window = Window.partitionBy(key).orderBy(time_col)
    offset_exprs = {"previous": F.lag(values), "next": F.lead(values)}
    # Repartition first to avoid shuffling the values struct, which duplicates its columns.
    by_day = df.withColumn("_day", F.col(time_col).cast("date")).repartition(
        key, "_day"
    )
    windowed = by_day.withColumns(
        {name: expr.over(day_window) for name, expr in offset_exprs.items()}
    ).drop("_day")
    boundary_exprs = {
        name: F.coalesce(name, expr.over(key_window))
        for name, expr in offset_exprs.items()
    }
    return windowed.filter(all_not_null(*offset_exprs)).unionByName(
        windowed.filter(~all_not_null(*offset_exprs)).withColumns(boundary_exprs)
    )


def collapse_runs(
    df: DataFrame,
    key: str,
    time_col: str,
    continues: PairExpression,
    state: Sequence[str] = (),
    totals: Mapping[str, Column] | None = None,
    step_totals: Mapping[str, PairExpression] | None = None,
) -> DataFrame:
    """Return one row per maximal run of a key's consecutive rows satisfying ``continues(previous, current)``.

    ``previous`` and ``current`` expose ``time_col`` and the ``state`` columns. The result has the key, ``rows``,
    ``first_<c>`` and ``last_<c>`` for ``time_col`` and each state column, and ``next_start``, the start time of the
    next run. Each of ``totals`` is summed over the run's rows, and each of ``step_totals`` over its pairs of
    consecutive rows.
    """
    tracked_cols = [time_col, *state]
    totals = {"rows": F.lit(1), **(totals or {})}
    step_totals = step_totals or {}
    start_col = f"first_{time_col}"

    def merge_runs(runs: DataFrame, across_days: bool) -> DataFrame:
        window = Window.partitionBy(key, "_group").orderBy(start_col)
        with_neighbours = runs.withColumns(
            {
                **{
                    f"_before_{name}": F.lag(f"last_{name}").over(window)
                    for name in tracked_cols
                },
                "next_start": F.coalesce("next_start", F.lead(start_col).over(window)),
            }
        )
        previous = {name: F.col(f"_before_{name}") for name in tracked_cols}
        current = {name: F.col(f"first_{name}") for name in tracked_cols}
        is_same_run = continues(previous, current)
        if across_days:
            is_same_run &= previous[time_col].cast("date") != current[time_col].cast(
                "date"
            )
        is_same_run = F.coalesce(
            is_same_run & previous[time_col].isNotNull(), F.lit(False)
        )
        increments = {
            name: F.when(is_same_run, step_fn(previous, current)).otherwise(0)
            for name, step_fn in step_totals.items()
        }
        with_run_ids = with_neighbours.withColumns(
            {
                "_run": F.count_if(~is_same_run).over(
                    window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
                ),
                **{
                    name: F.col(name) + increment
                    for name, increment in increments.items()
                },
            }
        )
        return with_run_ids.groupBy(key, "_group", "_run").agg(
            *(
                F.min_by(f"first_{name}", start_col).alias(f"first_{name}")
                for name in tracked_cols
            ),
            *(
                F.max_by(f"last_{name}", start_col).alias(f"last_{name}")
                for name in tracked_cols
            ),
            *(F.sum(name).alias(name) for name in [*totals, *step_totals]),
            F.max_by("next_start", start_col).alias("next_start"),
        )

    # Repartition first to avoid shuffling the columns duplicated by the next step.
    by_day = df.withColumn("_group", F.col(time_col).cast("date")).repartition(
        key, "_group"
    )
    single_row_runs = by_day.select(
        key,
        "_group",
        *(
            F.col(name).alias(f"{prefix}_{name}")
            for prefix in ("first", "last")
            for name in tracked_cols
        ),
        *(value.alias(name) for name, value in totals.items()),
        *(F.lit(0.0).alias(name) for name in step_totals),
        F.lit(None).cast(df.schema[time_col].dataType).alias("next_start"),
    )
    daily_runs = merge_runs(single_row_runs, across_days=False)
    # Only the first and last run of a day can cross a day boundary. Regroup those into one partition per key; the
    # others stay in their daily partition and pass through unchanged.
    is_interior_run = (F.col("_run") > 1) & F.col("next_start").isNotNull()
    regrouped = daily_runs.withColumn(
        "_group", F.when(is_interior_run, F.col("_group"))
    )
    return merge_runs(regrouped, across_days=True).drop("_group", "_run")


def merge_intervals(
    intervals: DataFrame, keys: Sequence[str], max_gap: int, totals: Sequence[str]
) -> DataFrame:
    """Merge a key's intervals ``[first_time, last_time]`` that overlap or are at most ``max_gap`` seconds apart.

    The columns in ``totals`` are summed. All intervals of a key are processed in one task, so pre-aggregate them to a
    bounded number per day.
    """
    window = Window.partitionBy(*keys).orderBy("first_time", "last_time")
    max_previous_end = F.max("last_time").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_run = F.coalesce(
        seconds_between(max_previous_end, F.col("first_time")) > max_gap, F.lit(True)
    )
    with_run_ids = intervals.withColumn("_opens", is_new_run).withColumn(
        "_run", F.count_if("_opens").over(window)
    )
    merged = with_run_ids.groupBy(*keys, "_run").agg(
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        *(F.sum(name).alias(name) for name in totals),
    )
    return merged.drop("_run")
