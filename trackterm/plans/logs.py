"""Queries over the raw position logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackterm.jobs.archive import ReportArchive
from trackterm.jobs.daily_counts import DailyCounts
from trackterm.jobs.ingest import ingest_position_logs
from trackterm.jobs.log_validation import validate_position_logs
from trackterm.jobs.vessel_report import run_vessel_report, union_answers
from trackterm.plans.inputs import (
    LOGS_SQL,
    POSITIONS_SQL,
    unpack_log_files,
    load_positions,
    reports,
)
from trackterm.sources.position_logs import parse_log_lines, read_positions
from trackterm.sources.sinks import write_csv
from trackterm.sources.tables import load_table
from trackterm.workspace import new_scratch_path

UPSERT_BATCHES = 3

LOGGED_POSITIONS_SQL = (
    f"WITH {LOGS_SQL} SELECT * EXCLUDE (src_file, f, report_time) FROM logs"
)


def logged_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all log files into typed reports, with timestamps truncated to the day."""
    return read_positions(spark, unpack_log_files(spark, data_dir))


def ais_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all log files into a table partitioned by day."""
    return ingest_position_logs(
        spark, unpack_log_files(spark, data_dir), new_scratch_path(spark, "positions")
    )


CLEANED_LOGS_SQL = f"WITH {LOGS_SQL} SELECT * EXCLUDE (f) FROM logs"


def cleaned_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the logs as normalized headerless CSV, writing invalid values as empty fields."""
    parsed_df = parse_log_lines(load_table(spark, data_dir, "ais_log_lines"))
    return write_csv(parsed_df, new_scratch_path(spark, "cleaned_logs"))


VESSEL_REPORT_SQL = f"""WITH {LOGS_SQL},
vessel_days AS (
    SELECT mmsi, day FROM logs WHERE station IN (8006, 10003) GROUP BY ALL HAVING count(DISTINCT station) = 2),
answers AS (
    (SELECT 1 AS question, day, station, count(*)::DOUBLE AS result FROM logs GROUP BY ALL)
    UNION ALL BY NAME
    (SELECT 2 AS question, mmsi, count(day) AS result FROM logs GROUP BY ALL
     ORDER BY result DESC, mmsi NULLS LAST LIMIT 1)
    UNION ALL BY NAME
    (SELECT 3 AS question, avg(speedoverground) AS result FROM logs JOIN vessel_days USING (mmsi, day))
    UNION ALL BY NAME
    (SELECT 4 AS question, station, avg(abs(heading - courseoverground)) AS result FROM logs GROUP BY ALL)
    UNION ALL BY NAME
    (SELECT 5 AS question, status, count(status) AS result FROM logs GROUP BY ALL
     ORDER BY result DESC, status NULLS LAST LIMIT 3))
SELECT question, day, station, mmsi, status, result FROM answers"""


def vessel_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the five-question traffic report on the log files, write the results as CSV and return their union."""
    return union_answers(
        run_vessel_report(
            spark,
            unpack_log_files(spark, data_dir),
            new_scratch_path(spark, "vessel_report"),
        )
    )


LOG_VALIDATION_SQL = f"""WITH {LOGS_SQL},
fields AS (
    SELECT src_file,
           unnest(['time', 'station', 'mmsi', 'longitude', 'latitude', 'speed', 'course', 'heading', 'status'])
               AS field,
           unnest(f[:9]) AS text,
           unnest([day IS NULL, station IS NULL, mmsi IS NULL, longitude IS NULL, latitude IS NULL,
                   speedoverground IS NULL, courseoverground IS NULL, heading IS NULL, status IS NULL]) AS lost
    FROM logs)
SELECT src_file, field, count(*) AS reports, count(*) FILTER (text IS NULL) AS missing,
       count(*) FILTER (text IS NOT NULL AND lost) AS unparsable
FROM fields GROUP BY ALL"""


def ais_log_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and unparsable values per log file and field, and quarantine lines with unparsable values."""
    return validate_position_logs(
        load_table(spark, data_dir, "ais_log_lines"),
        new_scratch_path(spark, "quarantine"),
    )


UPSERTED_DAILY_COUNTS_SQL = f"""WITH {LOGS_SQL}, {POSITIONS_SQL}
SELECT day, station, count(*) AS count
FROM (SELECT day, station FROM positions UNION ALL SELECT day, station FROM logs) GROUP BY ALL"""


def station_daily_counts_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a daily counts table from the archive, then upsert the counts from the log files in batches."""
    table = DailyCounts(spark, new_scratch_path(spark, "daily_counts"))
    table.seed(load_positions(spark, data_dir))
    table.apply(
        parse_log_lines(load_table(spark, data_dir, "ais_log_lines")), UPSERT_BATCHES
    )
    return table.counts()


ARCHIVE_MERGE_SQL = f"""WITH {LOGS_SQL},
kept AS (SELECT DISTINCT * FROM ais_reports),
added AS (SELECT * EXCLUDE (src_file, f, day) FROM logs EXCEPT SELECT * FROM kept)
SELECT report_time::DATE AS day, count(*) FILTER (NOT is_new) AS kept, count(*) FILTER (is_new) AS added
FROM (SELECT report_time, false AS is_new FROM kept UNION ALL SELECT report_time, true FROM added) GROUP BY ALL"""


def ais_archive_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the logs into the archive and count the distinct existing and inserted reports per day."""
    archive = ReportArchive(spark, new_scratch_path(spark, "archive"))
    archive.merge(reports(spark, data_dir))
    return archive.merge(parse_log_lines(load_table(spark, data_dir, "ais_log_lines")))
