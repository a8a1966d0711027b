"""Readers for position logs: CSV files with a header line and nine fields, mapped by position.

Every nonblank line after the header is one report. Line feed is the only line separator, and a line containing only
spaces and control characters is blank. A missing or unparsable field becomes null without affecting the other fields;
extra fields are ignored. Files, streams and line tables go through the same parser.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackterm.functions.parsing import (
    parse_leading_date,
    parse_leading_timestamp,
    parse_decimal,
    parse_integer,
)
from trackterm.sources.schemas import POSITION_COLUMNS, REPORT_FIELDS
from trackterm.sources.text_files import Paths, batch_options, to_path_list

LOG_FIELDS = {"timestamp": "timestamp_ntz", **REPORT_FIELDS}
LOG_HEADER = ",".join(LOG_FIELDS)

# Use the CSV reader only to split lines and skip each file's header. Its field parser fails on very wide lines and
# overruns on unclosed quotes, so sep, quote and escape are set to Unicode noncharacters to keep each line intact.
_WHOLE_LINE_CSV_OPTIONS = {
    "header": "true",
    "recursiveFileLookup": "true",
    "lineSep": "\n",
    "sep": "\ufffe\ufdd0\ufffe",
    "quote": "\ufdd1",
    "escape": "\ufdd1",
}
_QUOTED_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"(?=,|\z)'


def _split_fields(line: Column) -> Column:
    """Split a line into fields and strip enclosing quotes. Lines without quotes skip the regex extraction."""
    line = F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",({_QUOTED_FIELD_PATTERN}|[^,]*+)"), 1
    )
    unquoted = F.transform(
        F.slice(raw_fields, 1, len(LOG_FIELDS)),
        lambda field: F.regexp_replace(field, '^"(.*)"$', "$1"),
    )
    return F.when(line.contains('"'), unquoted).otherwise(
        F.split(line, ",", len(LOG_FIELDS) + 1)
    )


def with_log_fields(
    lines: DataFrame, column_names: Sequence[str] = tuple(LOG_FIELDS)
) -> DataFrame:
    """Add the nine fields of ``line`` as string columns named ``column_names``. Empty or missing fields are null."""
    # Wrapping the split in a generator evaluates it once per line, however many fields are referenced downstream.
    split_df = lines.withColumn(
        "fields", F.explode(F.array(_split_fields(F.col("line"))))
    )
    field_columns = {
        name: F.nullif(F.get("fields", index), F.lit(""))
        for index, name in enumerate(column_names)
    }
    return split_df.withColumns(field_columns).drop("fields")


def parse_field(text: Column, data_type: str) -> Column:
    return (
        parse_decimal(text) if data_type == "double" else parse_integer(text, data_type)
    )


def _parse_reports(lines: DataFrame) -> DataFrame:
    return with_log_fields(lines).select(
        "src_file",
        parse_leading_timestamp(F.col("timestamp")).alias("report_time"),
        parse_leading_date(F.col("timestamp")).alias("day"),
        *(
            parse_field(F.col(name), data_type).alias(name)
            for name, data_type in REPORT_FIELDS.items()
        ),
    )


def _parse_file_reports(lines: DataFrame) -> DataFrame:
    return _parse_reports(
        lines.select(F.col("_metadata.file_path").alias("src_file"), "line")
    )


def read_logs(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read log files into reports with ``src_file``, ``report_time``, ``day`` and the eight other fields.

    ``day`` requires only a valid date, so it can be populated even when ``report_time`` is null.
    """
    return _parse_file_reports(
        spark.read.schema("line string")
        .options(**_WHOLE_LINE_CSV_OPTIONS)
        .csv(to_path_list(paths))
    )


def read_positions(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read log files with the timestamp truncated to ``day``, which is all the traffic report needs."""
    return read_logs(spark, paths).select(*POSITION_COLUMNS)


def stream_logs(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the log files arriving in ``folder``, with the same schema as :func:`read_logs`."""
    reader = spark.readStream.schema("line string").options(
        **_WHOLE_LINE_CSV_OPTIONS, **batch_options(files_per_batch)
    )
    return _parse_file_reports(reader.csv(os.fspath(folder)))


def filter_report_lines(lines: DataFrame) -> DataFrame:
    """Filter out headers and blank lines from a line table."""
    return lines.filter((F.col("line_no") > 1) & F.col("line").rlike(r"[^\x00-\x20]"))


def parse_log_lines(lines: DataFrame) -> DataFrame:
    """Parse logs archived as a line table into the same schema as :func:`read_logs`."""
    return _parse_reports(filter_report_lines(lines))
