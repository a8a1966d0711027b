"""Tests for readers, writers and ingest jobs. The malformed lines are synthetic."""

from __future__ import annotations

import gzip
from datetime import date, datetime

import pytest

from tests.builders import (
    make_df,
    make_line_rows,
    make_lines_df,
    read_part_lines,
    write_lines,
)
from tests.comparison import assert_rows
from trackterm.jobs import ingest
from trackterm.jobs.log_validation import validate_position_logs
from trackterm.sources import corpus_files, schemas, text_files
from trackterm.sources.position_logs import (
    LOG_HEADER,
    parse_log_lines,
    read_logs,
    stream_logs,
)
from trackterm.sources.sinks import write_csv, write_tuple_text

DAY = date(2024, 3, 1)
NOON = datetime(2024, 3, 1, 12)
NULLS = (None,) * 10
LOG_CASES = {
    "2024-03-01 12:00:00,1,2,3.5,-4.5,5,6e0,7,8": (
        NOON,
        DAY,
        1,
        2,
        3.5,
        -4.5,
        5.0,
        6.0,
        7,
        8,
    ),
    '"2024-03-01T12:00:00.9+09:00","007",2,"3,5",,,,,8,"x, y",z': (
        NOON,
        DAY,
        7,
        2,
        *NULLS[:5],
        8,
    ),
    "2024-03-01,4294967296,4294967296,NaN,Infinity,1f,0x10,45.0,1O": (
        None,
        DAY,
        None,
        4294967296,
        *NULLS[:6],
    ),
    "2024-03-01 24:00:00,1": (None, DAY, 1, *NULLS[:7]),
    "2024-02-30 12:00:00,1": (None, None, 1, *NULLS[:7]),
    "2024-03-01,1" + "," * 120_000: (None, DAY, 1, *NULLS[:7]),
    "2024-03-01,1\r2,3": (None, DAY, None, 3, *NULLS[:6]),
    '2024-03-01,８００６,"2,3.5': (None, DAY, None, None, 3.5, *NULLS[:5]),
    "reconnecting": NULLS,
    LOG_HEADER: NULLS,
}


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_malformed_log_field_does_not_affect_other_fields(spark, tmp_path, line_end):
    log_path = write_lines(
        tmp_path / "log.csv", [LOG_HEADER, "", *LOG_CASES, " \t", "\x1a"], line_end
    )
    assert_rows(read_logs(spark, log_path).drop("src_file"), LOG_CASES.values())


def test_line_table_parsing_matches_file_parsing(spark):
    lines_df = make_lines_df(spark, [LOG_HEADER, "", *LOG_CASES, " \t", "\x1a"])
    assert_rows(parse_log_lines(lines_df).drop("src_file"), LOG_CASES.values())


def test_stream_and_line_table_readers_match_file_parsing(spark, tmp_path):
    log_path = write_lines(
        tmp_path / "logs" / "log.csv", [LOG_HEADER, "", *LOG_CASES, "\x1a"], "\r\n"
    )
    assert_rows(
        parse_log_lines(text_files.read_line_table(spark, log_path)).drop("src_file"),
        LOG_CASES.values(),
    )
    writer = (
        stream_logs(spark, tmp_path / "logs")
        .drop("src_file")
        .writeStream.trigger(availableNow=True)
    )
    writer.start(
        str(tmp_path / "out"), "parquet", checkpointLocation=str(tmp_path / "progress")
    ).awaitTermination()
    assert_rows(spark.read.parquet(str(tmp_path / "out")), LOG_CASES.values())


def test_log_ingest_partitions_by_day_and_rerun_overwrites_all_partitions(
    spark, tmp_path
):
    table = tmp_path / "table"
    ingest.ingest_position_logs(
        spark,
        write_lines(tmp_path / "old.csv", [LOG_HEADER, "2020-01-01,1"]),
        str(table),
    )
    loaded = ingest.ingest_position_logs(
        spark, write_lines(tmp_path / "new.csv", [LOG_HEADER, *LOG_CASES]), str(table)
    )
    assert_rows(loaded, [row[1:] for row in LOG_CASES.values()])
    assert sorted(path.name for path in table.glob("day=*")) == [
        "day=2024-03-01",
        "day=__HIVE_DEFAULT_PARTITION__",
    ]


def test_validation_quarantines_unparsable_lines_but_not_incomplete_ones(
    spark, tmp_path
):
    lines = [
        LOG_HEADER,
        "2024-03-01,1,2,3,4,5,6,7,8",
        "",
        "2024-03-01,1",
        "never,1,2,3,4,fast,6,7,8",
    ]
    findings = validate_position_logs(
        make_lines_df(spark, lines, "log"), str(tmp_path / "quarantine")
    )
    by_field = {
        row.field: (row.reports, row.missing, row.unparsable)
        for row in findings.collect()
    }
    assert len(by_field) == 9
    assert (by_field["time"], by_field["station"], by_field["speed"]) == (
        (3, 0, 1),
        (3, 0, 0),
        (3, 1, 1),
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "quarantine")),
        [("log", 5, lines[4], ["time", "speed"])],
    )


def test_assignment_lines_split_on_any_ascii_whitespace(spark):
    lines_df = make_lines_df(
        spark, ["A 1 1", "\t a  007\r", "A 1", "", "  ", "lonely", "B 2", "C 3 x y"]
    )
    assert_rows(
        corpus_files.parse_assignments(lines_df),
        [("1", "A"), ("007", "a"), ("1", "A"), ("3", "C")],
    )
    assert_rows(
        corpus_files.one_field_lines(lines_df).select("line"), [("lonely",), ("B 2",)]
    )


def test_vector_entries_become_postings_regardless_of_weight(spark):
    lines_df = make_lines_df(
        spark, [" 1  10:0.5 010:0 11 12: 13:n/a 14:2e-1:9 10:0.5 ", "", "2"]
    )
    weights = [
        ("10", 0.5),
        ("010", 0.0),
        ("11", None),
        ("12", None),
        ("13", None),
        ("14", 0.2),
        ("10", 0.5),
    ]
    assert_rows(
        corpus_files.explode_postings(lines_df),
        [("1", term, weight) for term, weight in weights],
    )
    assert_rows(corpus_files.vector_documents(lines_df), [("1",), ("2",)])


def test_dictionary_ingest_flags_ambiguous_entries(spark, tmp_path):
    dictionary = write_lines(
        tmp_path / "stems.txt", ["a 1", "a 1 x", "b 2", "B 2", "c 3", "c 4", "lonely"]
    )
    entries = ingest.ingest_stem_dictionary(
        spark, dictionary, str(tmp_path / "table"), str(tmp_path / "rejected")
    )
    ambiguous = [
        ("2", "b", 1, True),
        ("2", "B", 1, True),
        ("3", "c", 1, True),
        ("4", "c", 1, True),
    ]
    assert_rows(entries, [("1", "a", 2, False), *ambiguous])
    assert read_part_lines(tmp_path / "rejected") == ["lonely"]


def test_union_shards_reads_files_directories_globs_and_gzip(spark, tmp_path):
    write_lines(tmp_path / "deep" / "er" / "a.dat", ["a", "a"])
    write_lines(tmp_path / "b1.dat", ["b"])
    (tmp_path / "c.gz").write_bytes(gzip.compress(b"c\n"))
    shards = text_files.union_shards(
        spark, [tmp_path / "deep", f"{tmp_path}/b*.dat", tmp_path / "c.gz"]
    )
    assert_rows(shards, [("a",), ("a",), ("b",), ("c",)])
    with pytest.raises(ValueError, match="at least one path"):
        text_files.union_shards(spark, [])


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    files = {
        name: [f"{name} {n}" * (n % 7) for n in range(length)]
        for name, length in [("a", 900), ("b", 3)]
    }
    for name, lines in files.items():
        write_lines(tmp_path / name, lines)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        rows = text_files.read_line_table(spark, tmp_path).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert_rows(
        [(row.src_file[-1], row.line_no, row.line) for row in rows],
        make_line_rows(files),
    )


def test_unpacked_log_has_header_in_every_part_file(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(text_files, "LINES_PER_FILE", 4)
    lines = [LOG_HEADER, *(f"2024-03-01,{number}" for number in range(10))]
    lines_df = make_df(
        spark, reversed(make_line_rows({"log": lines})), schemas.LINES_SCHEMA
    )
    text_files.unpack_files(lines_df, str(tmp_path / "logs"), LOG_HEADER)
    parts = [
        part.read_text().splitlines()
        for part in sorted((tmp_path / "logs").rglob("part-*"))
    ]
    assert [part[0] for part in parts] == [LOG_HEADER] * 3
    assert [line for part in parts for line in part[1:]] == lines[1:]


def test_csv_round_trip_preserves_edge_case_values(spark, tmp_path):
    rows = [
        ('a, "b"', 0.1, DAY),
        (" padded ", 1e-7, None),
        ("", float("inf"), DAY),
        (None, None, None),
    ]
    assert_rows(
        write_csv(
            make_df(spark, rows, "text string, number double, day date"),
            tmp_path / "csv",
        ),
        rows,
    )


def test_tuple_text_uses_jvm_double_formatting(spark, tmp_path):
    df = make_df(
        spark,
        [("a", 0.0001), ("b,c", float("inf")), (None, -3.0)],
        "name string, score double",
    )
    write_tuple_text(df, tmp_path / "text")
    assert read_part_lines(tmp_path / "text") == [
        "(a,1.0E-4)",
        "(b,c,Infinity)",
        "(null,-3.0)",
    ]
