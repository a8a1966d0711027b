"""The command line: one subcommand for each job, and one that runs any ready-made query."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from trackterm.jobs import ingest
from trackterm.jobs.archive import ReportArchive
from trackterm.jobs.association import run_association
from trackterm.jobs.daily_counts import DailyCounts
from trackterm.jobs.delivery import StoredCorpus
from trackterm.jobs.log_validation import validate_position_logs
from trackterm.jobs.vessel_report import run_vessel_report
from trackterm.operators.vessels.shared_days import DEFAULT_STATIONS
from trackterm.operators.vessels.traffic import with_day
from trackterm.plans.catalog import available_queries
from trackterm.session import build_session
from trackterm.sources.position_logs import read_logs, stream_logs
from trackterm.sources.sinks import write_table
from trackterm.sources.text_files import read_line_table, stream_lines, union_shards
from trackterm.streaming import vessels as live
from trackterm.streaming.corpus import LiveAssociation, corpus_stream
from trackterm.streaming.live_table import LiveTable
from trackterm.streaming.silences import LiveSilenceAlerts
from trackterm.workspace import scratch_scope

MAX_DISPLAY_ROWS = 20
LIVE_TABLES: dict[str, type[LiveTable]] = {
    "daily-counts": live.LiveDailyCounts,
    "distinct-reports": live.LiveDistinctReports,
    "vessel-state": live.LiveVesselState,
    "shared-day-speed": live.LiveSharedDaySpeed,
    "heading-gap": live.LiveHeadingGap,
    "station-contacts": live.LiveStationContacts,
    "silence-alerts": LiveSilenceAlerts,
}


def vessel_report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Answer the five traffic questions about position logs, each in its own CSV folder."""
    for number, answer in run_vessel_report(
        spark, args.logs, args.output, args.stations
    ).items():
        print(f"Question {number}")
        answer.show(MAX_DISPLAY_ROWS, truncate=False)


def associate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score categories against terms, or against stems, and write the scores as text."""
    run_association(
        spark,
        args.assignments,
        args.vectors,
        args.output,
        args.dictionary,
        args.distinct,
        args.quarantine,
    )


def load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load raw files into a Parquet table, replacing it. "lines" keeps them as they are, in a line table."""
    quarantine = args.quarantine or ingest.default_quarantine_path(args.table)
    if args.kind == "logs":
        ingest.ingest_position_logs(spark, args.files, args.table)
    elif args.kind == "assignments":
        ingest.ingest_assignments(spark, args.files, args.table, quarantine)
    elif args.kind == "vectors":
        ingest.ingest_term_vectors(spark, args.files, args.table)
    elif args.kind == "dictionary":
        ingest.ingest_stem_dictionary(spark, args.files, args.table, quarantine)
    else:
        write_table(read_line_table(spark, args.files), args.table)


def validate_logs(spark: SparkSession, args: argparse.Namespace) -> None:
    """Count missing and unparsable values per log file and field, and quarantine the unparsable lines."""
    findings = validate_position_logs(
        read_line_table(spark, args.logs), f"{args.output}/quarantine"
    )
    write_table(findings, f"{args.output}/findings")


def count_logs(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add log files to a stored table of daily station counts; files that it already has are skipped."""
    table = DailyCounts(spark, args.store)
    if args.seed:
        table.seed(with_day(spark.read.parquet(args.seed)))
    table.apply(read_logs(spark, args.logs), args.batches)


def archive_logs(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add the distinct reports of log files to an archive that holds each report once."""
    ReportArchive(spark, args.store).merge(read_logs(spark, args.logs)).orderBy(
        "day"
    ).show(MAX_DISPLAY_ROWS)


def deliver(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply a delivery of new and corrected stories to a stored corpus and refresh its scores."""
    StoredCorpus(spark, args.store).apply(
        union_shards(spark, args.assignments), union_shards(spark, args.vectors)
    )


def follow_logs(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a live table current from the log files that arrive in a folder."""
    LIVE_TABLES[args.table](spark, args.store).start(
        stream_logs(spark, args.folder), args.every
    ).awaitTermination()


def follow_corpus(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep category scores current from the assignment and vector files that arrive in two folders."""
    arriving = corpus_stream(
        stream_lines(spark, args.assignments), stream_lines(spark, args.vectors)
    )
    LiveAssociation(spark, args.store).start(arriving, args.every).awaitTermination()


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query on a data folder, and show its first rows or write it as a Parquet table."""
    result = available_queries()[args.name](spark, args.data_dir)
    if args.output:
        write_table(result, args.output)
    else:
        result.show(MAX_DISPLAY_ROWS)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="trackterm", description="Spark jobs for ship reports and news corpora."
    )
    parser.add_argument(
        "--master",
        help="Spark master, such as local[*]; leave it out under spark-submit",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable, **options: object) -> argparse.ArgumentParser:
        name = run.__name__.replace("_", "-")
        subparser = commands.add_parser(
            name, help=run.__doc__, description=run.__doc__, **options
        )
        subparser.set_defaults(run=run)
        return subparser

    paths = {
        "nargs": "+",
        "required": True,
        "metavar": "PATH",
        "help": "files, folders or globs",
    }
    store = {
        "required": True,
        "help": "folder of the stored tables; created on first use",
    }
    output = {"required": True, "help": "folder to replace with the result"}
    quarantine = {
        "help": "folder for one-field lines (default: the output's name with _rejected)"
    }
    every = {
        "metavar": "INTERVAL",
        "help": 'keep running, e.g. "5 minutes" (default: catch up and stop)',
    }

    sub = command(vessel_report)
    sub.add_argument("--logs", **paths)
    sub.add_argument("--output", **output)
    sub.add_argument(
        "--stations",
        nargs="+",
        type=int,
        default=DEFAULT_STATIONS,
        help="stations of question 3",
    )

    sub = command(associate)
    sub.add_argument("--assignments", **paths)
    sub.add_argument("--vectors", **paths)
    sub.add_argument("--dictionary", **{**paths, "required": False})
    sub.add_argument("--output", **output)
    sub.add_argument("--quarantine", **quarantine)
    sub.add_argument("--distinct", action="store_true", help="count repeated rows once")

    sub = command(load)
    sub.add_argument(
        "kind", choices=["logs", "assignments", "vectors", "dictionary", "lines"]
    )
    sub.add_argument("--files", **paths)
    sub.add_argument("--table", **output)
    sub.add_argument("--quarantine", **quarantine)

    sub = command(validate_logs)
    sub.add_argument("--logs", **paths)
    sub.add_argument("--output", **output)

    sub = command(count_logs)
    sub.add_argument("--logs", **paths)
    sub.add_argument("--store", **store)
    sub.add_argument(
        "--seed",
        metavar="PATH",
        help="Parquet table of reports that a new store starts from",
    )
    sub.add_argument(
        "--batches",
        type=int,
        default=1,
        help="number of commits to spread the files over",
    )

    sub = command(archive_logs)
    sub.add_argument("--logs", **paths)
    sub.add_argument("--store", **store)

    sub = command(deliver)
    sub.add_argument("--assignments", **paths)
    sub.add_argument("--vectors", **paths)
    sub.add_argument("--store", **store)

    sub = command(follow_logs)
    sub.add_argument("table", choices=LIVE_TABLES)
    sub.add_argument("--folder", required=True, help="folder in which log files arrive")
    sub.add_argument("--store", **store)
    sub.add_argument("--every", **every)

    sub = command(follow_corpus)
    sub.add_argument(
        "--assignments", required=True, help="folder in which assignment files arrive"
    )
    sub.add_argument(
        "--vectors", required=True, help="folder in which vector files arrive"
    )
    sub.add_argument("--store", **store)
    sub.add_argument("--every", **every)

    listing = "\n".join(
        f"  {name}\n      {plan.__doc__.splitlines()[0]}"
        for name, plan in available_queries().items()
    )
    sub = command(
        query,
        epilog=f"queries:\n{listing}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    sub.add_argument("name", choices=available_queries(), metavar="name")
    sub.add_argument("--data-dir", required=True, help="folder with the Parquet tables")
    sub.add_argument("--output", **{**output, "required": False})
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    spark = build_session(args.master)
    with scratch_scope(spark):
        args.run(spark, args)
