"""Test each CLI subcommand end to end, from argument parsing to output files."""

from __future__ import annotations

import pytest

from tests.builders import make_timestamp, read_part_lines, write_lines
from tests.comparison import assert_rows
from trackterm import cli
from trackterm.jobs.archive import ReportArchive
from trackterm.jobs.daily_counts import DailyCounts
from trackterm.jobs.delivery import StoredCorpus
from trackterm.sources.position_logs import LOG_HEADER
from trackterm.streaming.corpus import LiveAssociation

DAY = make_timestamp().date()


@pytest.fixture
def run(spark, tmp_path):
    """Return a command runner that expands ``@`` to a directory of small synthetic input files."""
    log_lines = [
        LOG_HEADER,
        f"{make_timestamp(1)},1,7,24,37,4.0,10,20,0",
        f"{make_timestamp(2)},2,7,24,37,8.0,10,20,?",
    ]
    write_lines(tmp_path / "logs" / "a.csv", log_lines)
    write_lines(tmp_path / "topics" / "a.txt", ["A 1", "A 2", "lonely"])
    write_lines(tmp_path / "vectors" / "a.dat", ["1 10:1"])
    write_lines(tmp_path / "stems" / "a.txt", ["ship 10"])

    def run_command(command: str) -> None:
        args = cli.build_parser().parse_args(
            [arg.replace("@", str(tmp_path)) for arg in command.split()]
        )
        args.run(spark, args)

    return run_command


def test_vessel_report(run, tmp_path, capsys):
    run("vessel-report --logs @/logs --output @/out --stations 1 2")
    assert read_part_lines(tmp_path / "out" / "question3") == ["6.0"]
    assert "Question 5" in capsys.readouterr().out


def test_associate(run, tmp_path):
    run(
        "associate --assignments @/topics --vectors @/vectors --dictionary @/stems --output @/out"
    )
    assert read_part_lines(tmp_path / "out") == ["(A,ship,0.5)"]


@pytest.mark.parametrize(
    ("kind", "folder", "rows"),
    [
        ("logs", "logs", 2),
        ("assignments", "topics", 2),
        ("vectors", "vectors", 1),
        ("dictionary", "stems", 1),
        ("lines", "logs", 3),
    ],
)
def test_load(run, spark, tmp_path, kind, folder, rows):
    run(f"load {kind} --files @/{folder} --table @/out")
    assert spark.read.parquet(str(tmp_path / "out")).count() == rows


def test_validate_logs(run, spark, tmp_path):
    run("validate-logs --logs @/logs --output @/out")
    quarantine_df = spark.read.parquet(str(tmp_path / "out" / "quarantine"))
    assert_rows(quarantine_df.select("line_no", "unparsable"), [(3, ["status"])])


def test_count_and_archive_logs(run, spark, tmp_path):
    for _ in range(2):
        run("count-logs --logs @/logs --store @/counts")
        run("archive-logs --logs @/logs --store @/archive")
    assert_rows(
        DailyCounts(spark, str(tmp_path / "counts")).counts(),
        [(DAY, 1, 1), (DAY, 2, 1)],
    )
    assert ReportArchive(spark, str(tmp_path / "archive")).reports().count() == 2


def test_deliver_and_follow_corpus(run, spark, tmp_path):
    run("deliver --assignments @/topics --vectors @/vectors --store @/stored")
    run("follow-corpus --assignments @/topics --vectors @/vectors --store @/live")
    assert_rows(
        StoredCorpus(spark, str(tmp_path / "stored")).scores(), [("A", "10", 0.5)]
    )
    assert_rows(
        LiveAssociation(spark, str(tmp_path / "live")).result(), [("A", "10", 0.5)]
    )


def test_follow_logs(run, spark, tmp_path):
    run("follow-logs vessel-state --folder @/logs --store @/live")
    assert_rows(
        cli.LIVE_TABLES["vessel-state"](spark, str(tmp_path / "live")).result(),
        [(7, 2, make_timestamp(2), 24.0, 37.0)],
    )


def test_query(run, spark, tmp_path, data_root):
    run(f"query top_statuses --data-dir {data_root}/sf0.001 --output @/out")
    assert spark.read.parquet(str(tmp_path / "out")).count() == 3
