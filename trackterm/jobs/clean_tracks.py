"""Clean vessel tracks by removing sentinel values and position spikes, and quarantine the rejected reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackterm.functions.geo import distance_km
from trackterm.functions.nulls import all_not_null
from trackterm.functions.reports import has_course, has_position, has_speed
from trackterm.operators.sequences import with_previous
from trackterm.operators.vessels.tracks import COORDINATES, is_jump, gap_seconds
from trackterm.sources.schemas import REPORT_COLUMNS
from trackterm.sources.sinks import write_table
from trackterm.workspace import materialize, scratch_scope

_KEY_COLUMNS = ["mmsi", "report_time"]
_POSITION_COLUMNS = ["report_time", *COORDINATES]


def _has_nonzero_position() -> Column:
    return F.coalesce(
        has_position() & ((F.col("longitude") != 0) | (F.col("latitude") != 0)),
        F.lit(False),
    )


def _deduplicate_fixes(reports: DataFrame) -> DataFrame:
    """Keep the smallest position per vessel and timestamp, with its minimum valid field values and reception count.

    ``has_rivals`` is true if conflicting positions were reported for the same vessel and timestamp.
    """
    validity_checks = {
        "speedoverground": has_speed(),
        "courseoverground": has_course(),
        "heading": F.col("heading").between(0, 359),
        "status": F.lit(True),
    }
    min_values = (
        F.min(F.when(is_valid, F.col(name))).alias(name)
        for name, is_valid in validity_checks.items()
    )
    positions = reports.filter(
        all_not_null(*_KEY_COLUMNS) & _has_nonzero_position()
    ).groupBy(*_KEY_COLUMNS, *COORDINATES)
    positions = positions.agg(*min_values, F.count("*").alias("receptions"))
    fix = F.min(F.struct(*COORDINATES, *validity_checks, "receptions")).alias("fix")
    has_conflicts = (F.count("*") > 1).alias("has_rivals")
    return (
        positions.groupBy(*_KEY_COLUMNS)
        .agg(fix, has_conflicts)
        .select(*_KEY_COLUMNS, "fix.*", "has_rivals")
    )


def _flag_spikes(fixes: DataFrame) -> DataFrame:
    """Add ``is_spike``, true if a fix is an implausible jump from both neighbours while they are mutually consistent."""

    def is_jump_between(earlier, later) -> Column:
        return is_jump(distance_km(earlier, later), gap_seconds(earlier, later))

    with_neighbours = with_previous(
        fixes, "mmsi", "report_time", COORDINATES, and_next=True
    )
    prev_fix = F.col("previous")
    curr_fix = {name: F.col(name) for name in _POSITION_COLUMNS}
    next_fix = F.col("next")
    is_spike = (
        is_jump_between(prev_fix, curr_fix)
        & is_jump_between(curr_fix, next_fix)
        & ~is_jump_between(prev_fix, next_fix)
    )
    return with_neighbours.select(
        *fixes.columns, F.coalesce(is_spike, F.lit(False)).alias("is_spike")
    )


def clean_tracks(
    reports: DataFrame, output_path: str, quarantine_path: str
) -> DataFrame:
    """Overwrite ``output_path`` with clean fixes and ``quarantine_path`` with rejected reports, and return the fixes.

    Every report is either counted in a fix's ``receptions`` or quarantined unchanged with a single ``reason``:
    ``unidentified``, ``no_position``, ``other_position`` (conflicts with the fix for that timestamp), or ``spike``.
    """
    with scratch_scope(reports.sparkSession):
        fixes = materialize(_flag_spikes(_deduplicate_fixes(reports)))

        # Only join spikes and conflicts: other fixes already count every report with a valid position for their key.
        flagged = fixes.filter(F.col("is_spike") | F.col("has_rivals"))
        fix_lookup = flagged.select(
            *_KEY_COLUMNS,
            *(F.col(axis).alias(f"fix_{axis}") for axis in COORDINATES),
            "is_spike",
        )
        position_differs = (F.col("longitude") != F.col("fix_longitude")) | (
            F.col("latitude") != F.col("fix_latitude")
        )
        reason = (
            F.when(~all_not_null(*_KEY_COLUMNS), "unidentified")
            .when(~_has_nonzero_position(), "no_position")
            .when(position_differs, "other_position")
            .when(F.col("is_spike"), "spike")
        )
        classified = reports.join(materialize(fix_lookup), _KEY_COLUMNS, "left").select(
            *REPORT_COLUMNS, reason.alias("reason")
        )
        write_table(classified.filter(all_not_null("reason")), quarantine_path)
        return write_table(
            fixes.filter(~F.col("is_spike")).drop("is_spike", "has_rivals"), output_path
        )
