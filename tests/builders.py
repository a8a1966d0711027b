"""Builders for small test inputs. All vessels, positions and documents are synthetic."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from trackterm.sources import schemas
from trackterm.sources.tables import TABLE_SCHEMAS, table_path

# Daylight saving time starts early the next day in the test session's time zone.
START = datetime(2024, 3, 9)

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<int>": pa.list_(pa.int32()),
    "array<string>": pa.list_(pa.string()),
}


def make_timestamp(minutes: float = 0, days: int = 0) -> datetime:
    return START + timedelta(days=days, minutes=minutes)


def make_report(
    time: datetime | None,
    mmsi: int | None = 1,
    lon: float | None = 24.0,
    lat: float | None = 37.0,
    speed: float | None = 10.0,
    course: float | None = 90.0,
    heading: int | None = 90,
    status: int | None = 0,
    station: int | None = 8006,
) -> tuple:
    return time, station, mmsi, lon, lat, speed, course, heading, status


def make_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    fields = [
        (name, _ARROW_TYPES[data_type])
        for name, data_type in map(str.split, schema.split(","))
    ]
    return pa.Table.from_pylist(
        [dict(zip(dict(fields), row, strict=True)) for row in rows], pa.schema(fields)
    )


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_reports_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, rows, schemas.REPORTS_SCHEMA)


def make_assignments_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, rows, schemas.ASSIGNMENTS_SCHEMA)


def make_postings_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build postings from ``(doc_id, term_id)`` or ``(doc_id, term_id, weight)`` rows. Weight defaults to 1.0."""
    return make_df(spark, [(*row, 1.0)[:3] for row in rows], schemas.POSTINGS_SCHEMA)


def make_line_rows(files: Mapping[str, list[str]]) -> list[tuple]:
    return [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]


def make_lines_df(
    spark: SparkSession, lines: list[str], file_name: str = "file"
) -> DataFrame:
    return make_df(spark, make_line_rows({file_name: lines}), schemas.LINES_SCHEMA)


def write_lines(path: Path, lines: Iterable[str], line_end: str = "\n") -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + line_end for line in lines).encode())
    return str(path)


def read_part_lines(output_dir: Path) -> list[str]:
    """Return the sorted lines of all part files in an output directory."""
    return sorted(
        line
        for part in output_dir.glob("part-*")
        for line in part.read_text().splitlines()
    )


def write_data_dir(data_dir: Path, tables: Mapping[str, list[tuple]]) -> str:
    """Write every table to ``data_dir`` as Parquet and return its path. Tables not in ``tables`` are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            table_path(str(data_dir), name),
        )
    return str(data_dir)


def haversine_km(lon_a: float, lat_a: float, lon_b: float, lat_b: float) -> float:
    lon_a, lat_a, lon_b, lat_b = map(math.radians, (lon_a, lat_a, lon_b, lat_b))
    haversine = (
        math.sin((lat_b - lat_a) / 2) ** 2
        + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    )
    return 2 * 6371 * math.asin(min(1.0, math.sqrt(haversine)))
