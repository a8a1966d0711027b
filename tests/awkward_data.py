"""A small synthetic dataset of edge cases: ties, nulls, duplicates, day boundaries, poles and malformed lines.

The corrupted log and corpus lines are synthetic test data.
"""

from __future__ import annotations

import math
import random
from datetime import timedelta

from tests.builders import make_timestamp, make_line_rows, make_report
from trackterm.sources.position_logs import LOG_HEADER

STATION_IDS = [8006, 8006, 10003, 10003, 18006, 1000, 80060, -5, 0]
# Minutes between reports, covering each track query threshold both exactly and one second past it.
REPORT_GAPS_MINUTES = [
    0,
    0,
    1 / 60,
    0.5 / 60,
    1,
    1,
    5,
    10,
    10,
    20,
    30,
    30 + 1 / 60,
    60,
    60 + 1 / 60,
    600,
    3000,
]
PORT_COORDINATES = [
    (24.0, 37.0),
    (-0.005, -0.005),
    (179.999, 10.0),
    (-179.999, 10.0),
    (50.0, 89.999),
    (-130.0, 89.999),
]

MALFORMED_LOG_LINES = [
    "",
    " \t ",
    LOG_HEADER,
    "link lost",
    "#comment,8006",
    ",,,,,,,,",
    '"",""',
    "2024-03-09",
    "2024-03-09 25:00:00,8006,1",
    "2024-03-09 23:59:60,8006,1",
    "2024-02-30 10:00:00,8006,1,24.0,37.0,1.0,2.0,3,0",
    "2024-3-9 10:00:00,8006,1,24.0,37.0,1.0,2.0,3,0",
    "2024,8006,1",
    "2024-03-09T23:30:00-05:00,008006,+1,24.,.5,1e1,-0.5,045,0",
    "2024-03-09T23:30:00.750Z,10003,1,24.0,37.0,NaN,Infinity,45.0,1f",
    "2024-03-09 10:00:00,4294967296,9223372036854775808,0x10,1d, 7,1 ,2147483647,-2147483648",
    '"2024-03-09 10:00:00","10003","2","24.5","37,5","3.0","4.0","5","1","extra, quoted",more',
    "2024-03-10 02:30:00,8006,2,24.0,37.0,12°,N/A,?,null," + "x" * 9000,
]


def _generate_reports(rng: random.Random) -> list[tuple]:
    rows = []
    for mmsi in [1, 2, 3, 4, 5, 10, 15, -7, 2**40, None]:
        time = make_timestamp(23 * 60)
        status = 0
        is_stationary = False
        lon, lat = PORT_COORDINATES[0]
        for _ in range(120):
            time += timedelta(minutes=rng.choice(REPORT_GAPS_MINUTES))
            if rng.random() < 0.15:
                (lon, lat), is_stationary = (
                    rng.choice(PORT_COORDINATES),
                    rng.random() < 0.6,
                )
            if rng.random() < 0.2:
                status = rng.choice([0, 1, 5, 7, 8, 15])
            drift = 0.01 if is_stationary else 0.06
            row = make_report(
                time,
                mmsi,
                lon=rng.choice(
                    [lon, lon, lon + drift, lon - drift, lon, lon, lon, 181.0, math.nan]
                ),
                lat=rng.choice([lat, lat, lat - drift, lat, lat, lat, lat, lat, 91.0]),
                speed=rng.choice(
                    [0.0, 0.0, 0.4, 0.5, 0.9]
                    if is_stationary
                    else [1.0, 2.0, 3.0, 12.5, 102.2, 102.3, -1.0]
                ),
                course=rng.choice([0.0, 10.0, 12.5, 350.0, 359.9, 360.0]),
                heading=rng.choice([0, 10, 20, 185, 359, 511]),
                status=status,
                station=rng.choice(STATION_IDS),
            )
            receptions = [row] + [
                (row[0], rng.choice(STATION_IDS), *row[2:])
                for _ in range(rng.choice([0, 0, 1, 2]))
            ]
            rows += [
                tuple(None if rng.random() < 0.03 else value for value in reception)
                for reception in receptions
            ]
    # Vessel encounters that span midnight, the antimeridian and the pole.
    for port_index, (lon, lat) in enumerate(PORT_COORDINATES):
        rows += [
            make_report(
                make_timestamp(-0.5 + step / 2, days=1),
                20 + 2 * port_index + step % 2,
                lon,
                lat,
            )
            for step in range(4)
        ]
    rows += [make_report(None, None, None, None, None, None, None, None, None)] * 2
    rows += rng.sample(rows, 150)
    rng.shuffle(rows)
    return rows


def _generate_log_files(
    rng: random.Random, reports: list[tuple]
) -> dict[str, list[str]]:
    def to_csv_line(row: tuple) -> str:
        return ",".join("" if value is None else str(value) for value in row)

    files = {
        "header only.csv": [LOG_HEADER],
        "no header.csv": ["", to_csv_line(reports[0])],
    }
    for name in ["a.csv", "_b.csv", "feed=1/c%20.csv", "d.csv"]:
        new_reports = [
            make_report(
                make_timestamp(rng.randrange(4000), days=20),
                rng.randrange(4),
                station=rng.choice(STATION_IDS),
            )
            for _ in range(60)
        ]
        lines = [
            to_csv_line(row) for row in rng.sample(reports, 80) + new_reports
        ] + MALFORMED_LOG_LINES
        rng.shuffle(lines)
        files[name] = [LOG_HEADER, *lines]
    return files


def _generate_stories(
    rng: random.Random, doc_ids: list[str]
) -> tuple[list[tuple], list[tuple]]:
    # The last two names sort differently by code point and by UTF-16 code unit.
    category_paths = [
        ["A"],
        ["A", "A1"],
        ["A", "A1", "A11"],
        ["A", "A2"],
        ["B", "é,1"],
        ["B", "b"],
        ["10"],
        ["😀", "ｚ"],
    ]
    assignments, postings = [], []
    for doc_id in doc_ids:
        path_index = rng.randrange(len(category_paths))
        if rng.random() < 0.9:
            assignments += [
                (doc_id, category)
                for category in category_paths[path_index]
                for _ in range(rng.choice([1] * 9 + [2]))
            ]
        if rng.random() < 0.9:
            common_terms = [
                str(rng.randrange(60)) for _ in range(rng.choice([2, 5, 5, 8, 90]))
            ]
            terms = common_terms + [
                term
                for term in (f"0{path_index}", f"{path_index}0", "10")
                if rng.random() < 0.8
            ]
            postings += [
                (doc_id, term, rng.choice([0.5, 0.25, 0.1, 0.0, None]))
                for term in terms
            ]
    return assignments, postings


def generate_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    reports = _generate_reports(rng)
    assignments, postings = _generate_stories(
        rng, [str(number) for number in range(120)] + ["007"]
    )
    # A document assigned to a category but not to its parent category.
    assignments += [("orphan", "A2")]
    # Duplicates that make the raw score 2, infinite and negative.
    assignments += [("x1", "X1"), ("x1", "X1"), ("x2", "X2"), ("x3", "X3")]
    postings += [("x1", "t1", 1.0)] + [("x2", "t2", 1.0)] * 2 + [("x3", "t3", 1.0)] * 3

    incoming_doc_ids = [str(number) for number in range(100, 200)]
    new_assignments, new_postings = _generate_stories(rng, incoming_doc_ids)
    topic_lines = [
        f"{category}{rng.choice([' ', chr(9), '  '])}{doc_id} 1"
        for doc_id, category in new_assignments
    ]
    topic_lines += [
        "",
        "  ",
        "LONELY",
        " LONELY\t",
        "  A 150",
        "B\x0b151\x0cextra tail",
        "X2 x1\r",
        "A B 152",
    ]
    vector_files = {
        name: []
        for name in ["v_train.dat", "w_train.dat", "v_test0.dat", "train.dat.bak"]
    }
    for doc_id in incoming_doc_ids:
        entries = " ".join(
            f"{term}:{weight}" for doc, term, weight in new_postings if doc == doc_id
        )
        for name in rng.sample(sorted(vector_files), rng.choice([1, 1, 1, 2])):
            vector_files[name].append(f"{doc_id}  {entries}")
    vector_files["v_test0.dat"] += [
        "",
        " \t",
        "5",
        "x3 ",
        "\t150 7 8: 9:n/a 11:0.5:1 12:2.5e-05 :0.3 13:NaN 7:1 ",
    ]

    stem_lines = [f"stem{number} {number} 1.5" for number in range(50)]
    stem_lines += ["", "alone", "stem1 1 2.0", "Stem1 1", "stem2 3", "a,b 30", "t t2"]
    stem_lines += [" é 10\t", "e\u0301 20", "ｚ 01", "😀 01"]
    return {
        "ais_reports": reports,
        "ais_log_lines": make_line_rows(_generate_log_files(rng, reports)),
        "story_topics": assignments,
        "story_terms": postings,
        "topic_lines": make_line_rows(
            {"topics.txt": topic_lines[::2], "more topics.txt": topic_lines[1::2]}
        ),
        "vector_lines": make_line_rows(vector_files),
        "stem_lines": make_line_rows({"stems.txt": stem_lines}),
    }
