"""Report the missing and unparsable values in position logs that lenient parsing silently converts to null."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackterm.functions.parsing import parse_leading_date
from trackterm.sources.position_logs import (
    LOG_FIELDS,
    parse_field,
    filter_report_lines,
    with_log_fields,
)
from trackterm.sources.sinks import write_table
from trackterm.workspace import materialize, release_materialized

# Labels for the nine fields in the validation results, in log file order.
FIELD_LABELS = [
    "time",
    "station",
    "mmsi",
    "longitude",
    "latitude",
    "speed",
    "course",
    "heading",
    "status",
]

_MISSING, _UNPARSABLE = 1, 2


def _classify_field_error(text: Column, data_type: str) -> Column:
    """Return ``_MISSING``, ``_UNPARSABLE``, or null if the value is valid."""
    value = (
        parse_leading_date(text)
        if data_type == "timestamp_ntz"
        else parse_field(text, data_type)
    )
    return F.when(text.isNull(), _MISSING).when(value.isNull(), _UNPARSABLE)


def validate_position_logs(lines: DataFrame, quarantine_path: str) -> DataFrame:
    """Count total ``reports`` and ``missing`` and ``unparsable`` values for each file and field in ``lines``.

    Overwrites ``quarantine_path`` with a table of the lines that have unparsable fields, including the source file,
    line number and names of those fields. The logs are parsed once, and only invalid lines are materialized.
    """
    errors = (
        _classify_field_error(F.col(label), dtype).alias(label)
        for label, dtype in zip(FIELD_LABELS, LOG_FIELDS.values())
    )
    validated = with_log_fields(filter_report_lines(lines), FIELD_LABELS).select(
        "src_file", "line_no", "line", *errors
    )
    invalid_lines = materialize(validated.filter(F.coalesce(*FIELD_LABELS).isNotNull()))

    unparsable_fields = F.array_compact(
        F.array(*(F.when(F.col(label) == _UNPARSABLE, label) for label in FIELD_LABELS))
    )
    rejected = invalid_lines.filter(F.greatest(*FIELD_LABELS) == _UNPARSABLE)
    write_table(
        rejected.select(
            "src_file", "line_no", "line", unparsable_fields.alias("unparsable")
        ),
        quarantine_path,
    )

    error_counts = (
        invalid_lines.unpivot("src_file", FIELD_LABELS, "field", "flaw")
        .groupBy("src_file", "field")
        .agg(
            F.count_if(F.col("flaw") == _MISSING).alias("missing"),
            F.count_if(F.col("flaw") == _UNPARSABLE).alias("unparsable"),
        )
    )
    report_counts = (
        filter_report_lines(lines)
        .groupBy("src_file")
        .agg(F.count("*").alias("reports"))
    )
    file_fields = report_counts.select(
        "src_file", F.explode(F.lit(FIELD_LABELS)).alias("field"), "reports"
    )
    summary = materialize(
        file_fields.join(error_counts, ["src_file", "field"], "left").fillna(
            0, ["missing", "unparsable"]
        )
    )
    release_materialized(invalid_lines)
    return summary
