"""Generate the vessel traffic report, which answers five questions about a set of position logs."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackterm.operators.joins import union_all
from trackterm.operators.vessels.shared_days import DEFAULT_STATIONS
from trackterm.operators.vessels.summary import TrafficSummary
from trackterm.sources.position_logs import read_positions
from trackterm.sources.sinks import write_csv
from trackterm.sources.text_files import Paths
from trackterm.workspace import scratch_scope


def run_vessel_report(
    spark: SparkSession,
    log_paths: Paths,
    output_path: str,
    stations: Collection[int] = DEFAULT_STATIONS,
) -> dict[int, DataFrame]:
    """Write each answer as headerless CSV to ``<output_path>/question<n>`` and return them keyed by question number.

    1. Report counts per day and station.
    2. The vessel with the most tracked positions.
    3. The mean speed of vessels on days when all ``stations`` received their reports.
    4. The mean difference between heading and course per station.
    5. The three most frequent statuses.

    The logs are parsed and pre-aggregated in a single pass, and all answers are computed from those aggregates.
    """
    with scratch_scope(spark):
        summary = TrafficSummary.of(read_positions(spark, log_paths))
        answers = {
            1: summary.station_daily_counts(),
            2: summary.top_vessels(),
            3: summary.avg_speed_at_all_stations(stations),
            4: summary.station_heading_gap(),
            5: summary.top_statuses(),
        }
        return {
            question: write_csv(answer, f"{output_path}/question{question}")
            for question, answer in answers.items()
        }


def union_answers(answers: Mapping[int, DataFrame]) -> DataFrame:
    """Union all answers into one DataFrame with ``question``, the grouping keys, and the metric value as ``result``."""
    answer_dfs = (
        answer.select(
            F.lit(question).alias("question"),
            *answer.columns[:-1],
            answer[-1].cast("double").alias("result"),
        )
        for question, answer in answers.items()
    )
    return union_all(*answer_dfs).select(
        "question", "day", "station", "mmsi", "status", "result"
    )
