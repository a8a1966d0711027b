"""Anomaly scores that measure how far each trip deviates from other vessel traffic in the same area.

Baseline traffic is learned per sea cell: vessel counts overall, by course sector and by speed band. The baseline counts
distinct vessels and excludes the one being scored, so a vessel cannot make its own behaviour look normal by repeating
it or by reporting frequently. Deviations are measured as surprisal, in bits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackterm.functions.geo import distance_km
from trackterm.functions.nulls import all_not_null
from trackterm.functions.reports import STEERAGE_SPEED, has_course, has_speed
from trackterm.operators.joins import lookup_join
from trackterm.operators.sequences import collapse_runs
from trackterm.operators.vessels.places import (
    CELL_KEYS,
    SEA_CELLS_PER_DEGREE,
    cell_columns,
)
from trackterm.operators.vessels.tracks import (
    COORDINATES,
    TRIP_GAP,
    is_jump,
    gap_seconds,
    position_fixes,
    run_span_columns,
)
from trackterm.workspace import materialize, materialize_and_measure

SECTORS = 8
# Upper bounds, in knots, of the stationary, working, slow and cruising bands. Higher speeds fall in the fast band.
SPEED_BANDS = (STEERAGE_SPEED, 6.0, 12.0, 20.0)
# A cell with no other vessels scores log2 of this value. The penalty decays over roughly this many other vessels.
FAMILIAR_VESSELS = 16
JUMP_BITS = 8.0
# Smooth each trip with this many pseudo-fixes of average surprisal, so a few outliers cannot put it at the top.
PRIOR_FIXES = 10

_SCORE_COMPONENTS = ["place_bits", "course_bits", "speed_bits"]


def _discretise_fixes(reports: DataFrame) -> DataFrame:
    speed = F.col("speedoverground")
    sector = F.pmod(
        F.round(F.col("courseoverground") * SECTORS / 360), F.lit(SECTORS)
    ).cast("int")
    band = sum((speed >= limit).cast("int") for limit in SPEED_BANDS)
    bin_cols = {
        "sector": F.when(has_course() & has_speed(STEERAGE_SPEED), sector),
        "band": F.when(has_speed(), band),
    }
    fixes = position_fixes(reports.withColumns(bin_cols), *bin_cols)
    return fixes.select("*", *cell_columns(SEA_CELLS_PER_DEGREE))


def _build_surprisal_table(fixes: DataFrame) -> DataFrame:
    """Compute the surprisal, in bits, of each observed (cell, sector, band). A null sector or band contributes 0."""
    visits = materialize(fixes.select(*CELL_KEYS, "sector", "band", "mmsi").distinct())

    def count_other_vessels(
        df: DataFrame, keys: list[str], output_col: str
    ) -> DataFrame:
        return df.groupBy(*keys).agg((F.count_distinct("mmsi") - 1).alias(output_col))

    def surprisal(count_col: str, total_col: str, num_bins: int) -> Column:
        return F.coalesce(
            -F.log2((F.col(count_col) + 1 / num_bins) / (F.col(total_col) + 1)),
            F.lit(0.0),
        )

    vessel_counts = (
        visits.select(*CELL_KEYS, "sector", "band")
        .distinct()
        .join(count_other_vessels(visits, CELL_KEYS, "in_cell"), CELL_KEYS)
        .join(
            count_other_vessels(
                visits.filter(all_not_null("sector")), CELL_KEYS, "under_way"
            ),
            CELL_KEYS,
            "left",
        )
        .join(
            count_other_vessels(visits, [*CELL_KEYS, "sector"], "in_sector"),
            [*CELL_KEYS, "sector"],
            "left",
        )
        .join(
            count_other_vessels(visits, [*CELL_KEYS, "band"], "in_band"),
            [*CELL_KEYS, "band"],
            "left",
        )
    )
    return vessel_counts.select(
        *CELL_KEYS,
        "sector",
        "band",
        F.log2((F.col("in_cell") + FAMILIAR_VESSELS) / (F.col("in_cell") + 1)).alias(
            "place_bits"
        ),
        surprisal("in_sector", "under_way", SECTORS).alias("course_bits"),
        surprisal("in_band", "in_cell", len(SPEED_BANDS) + 1).alias("speed_bits"),
    )


def score_trip_anomalies(reports: DataFrame) -> DataFrame:
    """Return each trip's ``score`` (mean surprisal per fix, shrunk towards the global mean) and its components.

    The components explain the score: ``place_bits`` for low-traffic areas, ``course_bits`` for an unusual course,
    ``speed_bits`` for an unusual speed, and ``jump_bits`` for physically impossible position jumps.
    """
    fixes = materialize(_discretise_fixes(reports))

    def jump_bits(prev, curr) -> Column:
        return F.when(
            is_jump(distance_km(prev, curr), gap_seconds(prev, curr)), JUMP_BITS
        ).otherwise(0.0)

    trips = collapse_runs(
        lookup_join(
            fixes, _build_surprisal_table(fixes), [*CELL_KEYS, "sector", "band"]
        ),
        "mmsi",
        "report_time",
        continues=lambda prev, curr: gap_seconds(prev, curr) <= TRIP_GAP,
        state=COORDINATES,
        totals={name: F.col(name) for name in _SCORE_COMPONENTS},
        step_totals={"jump_bits": jump_bits},
    )
    sum_exprs = {name: F.sum(name) for name in [*_SCORE_COMPONENTS, "jump_bits"]}
    trips, global_totals = materialize_and_measure(
        trips, rows=F.sum("rows"), **sum_exprs
    )
    priors = {
        name: PRIOR_FIXES * (global_totals[name] or 0.0) / (global_totals["rows"] or 1)
        for name in sum_exprs
    }
    means = {
        name: (F.col(name) + prior) / (F.col("rows") + PRIOR_FIXES)
        for name, prior in priors.items()
    }
    return trips.select(
        *run_span_columns(),
        sum(means.values()).alias("score"),
        *(mean.alias(n) for n, mean in means.items()),
    )
