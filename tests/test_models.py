"""Test models for held-out performance, recovery of synthetic patterns and absence of data leakage."""

from __future__ import annotations

import math
import random
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.awkward_data import generate_edge_case_tables
from tests.builders import (
    make_assignments_df,
    make_timestamp,
    make_df,
    haversine_km,
    make_postings_df,
    make_report,
    make_reports_df,
)
from tests.comparison import assert_rows, connect_duckdb, rows_of
from trackterm.models.anomalies import score_trip_anomalies
from trackterm.models.categories import CategoryClassifier, evaluate_predictions
from trackterm.models.clusters import cluster_documents
from trackterm.models.forecast import PositionForecaster
from trackterm.models.routes import passage_routes, route_patterns
from trackterm.models.status import STATUS_CODES, StatusClassifier
from trackterm.models.topics import describe_topics, story_topics
from trackterm.models.vectors import (
    MAX_MODEL_BYTES,
    model_vectors,
    sparse_vectors,
    unit_vectors,
)
from trackterm.operators.vessels.tracks import vessel_trips
from trackterm.plans import inputs, learning


@pytest.fixture(scope="module")
def large(data_root):
    return f"{data_root}/sf0.1"


def fetch_rows(data_dir: str, sql: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def make_route_reports(
    mmsi: int,
    waypoints: list[tuple[float, float]],
    start: float = 0,
    speed: float = 12.0,
) -> list[tuple]:
    """Generate reports at five-minute intervals along straight legs between the waypoints."""
    rows, minute = [], start
    for (lon_a, lat_a), (lon_b, lat_b) in zip(waypoints, waypoints[1:]):
        steps = round(haversine_km(lon_a, lat_a, lon_b, lat_b) / (speed * 1.852 / 12))
        course = (
            math.degrees(
                math.atan2(
                    (lon_b - lon_a) * math.cos(math.radians(lat_a)), lat_b - lat_a
                )
            )
            % 360
        )
        for step in range(steps):
            lon = lon_a + (lon_b - lon_a) * step / steps
            lat = lat_a + (lat_b - lat_a) * step / steps
            rows.append(
                make_report(make_timestamp(minute), mmsi, lon, lat, speed, course)
            )
            minute += 5
    return rows


def make_topic_postings(num_docs: int) -> list[tuple]:
    """Generate postings where document n samples terms from topic n % 3 and a shared vocabulary."""
    rng = random.Random(9)
    return [
        (
            str(n),
            f"{'abc'[n % 3] if rng.random() < 0.8 else 'any'}{rng.randrange(120)}",
            rng.uniform(0.1, 1),
        )
        for n in range(num_docs)
        for _ in range(25)
    ]


def test_status_classifier_beats_majority_baseline_on_held_out_vessels(spark, large):
    labels = fetch_rows(
        large,
        f"""SELECT mmsi, report_time, min(status) FILTER (status IN {STATUS_CODES}) FROM ais_reports
            WHERE mmsi IS NOT NULL AND report_time IS NOT NULL GROUP BY ALL""",
    )
    majority_label = Counter(
        label for mmsi, _, label in labels if mmsi % 5 and label is not None
    ).most_common(1)[0][0]
    true_labels = {(mmsi, time): label for mmsi, time, label in labels if mmsi % 5 == 0}
    predictions = rows_of(learning.status_classifier(spark, large))

    assert Counter(row[:2] for row in predictions) == Counter(true_labels.keys())
    label_pairs = [
        (true_labels[mmsi, time], status)
        for mmsi, time, status in predictions
        if true_labels[mmsi, time] is not None
    ]
    accuracy = statistics.mean(label == status for label, status in label_pairs)
    assert (
        accuracy
        >= statistics.mean(label == majority_label for label, _ in label_pairs) + 0.25
    )


@pytest.mark.parametrize(
    "statuses", [[], [15, None], [7]], ids=["no reports", "no labels", "one label"]
)
def test_status_classifier_handles_degenerate_training_data(spark, statuses):
    model = StatusClassifier.fit(
        make_reports_df(
            spark,
            [make_report(make_timestamp(n), status=s) for n, s in enumerate(statuses)],
        )
    )
    null_features_df = make_reports_df(
        spark,
        [make_report(make_timestamp(), 5, None, None, None, None, None, None, None)] * 2
        + [make_report(None)],
    )
    assert_rows(
        model.predict(null_features_df),
        [(5, make_timestamp(), 7 if statuses == [7] else 0)],
    )


def test_forecaster_beats_last_position_baseline_on_held_out_vessels(spark, large):
    steps = fetch_rows(
        large,
        f"""WITH fixes AS (
                FROM ais_reports WHERE mmsi % 5 = 0 AND report_time IS NOT NULL
                AND {inputs.VALID_POSITION_SQL} AND {inputs.VALID_SPEED_SQL}
                QUALIFY row_number() OVER (
                    PARTITION BY mmsi, report_time ORDER BY speedoverground, longitude, latitude) = 1)
            SELECT mmsi, report_time, longitude, latitude, lag(longitude) OVER track, lag(latitude) OVER track
            FROM fixes WINDOW track AS (PARTITION BY mmsi ORDER BY report_time)
            QUALIFY epoch(report_time - lag(report_time) OVER track) <= 1800
                AND lag(speedoverground) OVER track >= 3""",
    )
    forecasts = rows_of(learning.position_forecast(spark, large))

    assert Counter(row[:2] for row in forecasts) == Counter(step[:2] for step in steps)
    actual = {step[:2]: step[2:4] for step in steps}
    error = statistics.median(
        haversine_km(*row[2:], *actual[row[:2]]) for row in forecasts
    )
    assert error <= 0.1 * statistics.median(haversine_km(*step[2:]) for step in steps)


def test_forecaster_learns_ocean_current_without_target_leakage(spark):
    def make_drifting_track(mmsi: int) -> list[tuple]:
        """Build a track that reports a northward course at ten knots while drifting east with a current."""
        return [
            make_report(
                make_timestamp(6 * n),
                mmsi,
                24 + 0.005 * n,
                10 + 1.852 / 111.195 * n,
                10.0,
                0.0,
            )
            for n in range(30)
        ]

    model = PositionForecaster.fit(
        make_reports_df(
            spark, [row for mmsi in (1, 2, 3) for row in make_drifting_track(mmsi)]
        )
    )
    track = make_drifting_track(5)
    forecast = rows_of(model.predict(make_reports_df(spark, track[:2])))
    assert haversine_km(*forecast[0][2:], *track[1][3:5]) < 0.02
    assert_rows(
        model.predict(
            make_reports_df(
                spark, [track[0], make_report(track[1][0], 5, -100.0, -50.0, 0.0)]
            )
        ),
        forecast,
    )

    edge_case_forecasts = rows_of(
        model.predict(
            make_reports_df(spark, generate_edge_case_tables()["ais_reports"])
        )
    )
    assert edge_case_forecasts and all(
        -180 <= lon <= 180 and -90 <= lat <= 90
        for _, _, lon, lat in edge_case_forecasts
    )


def test_routes_are_separated_by_direction_and_path(spark):
    rng = random.Random(10)
    west, east = (24.0, 37.0), (25.0, 37.0)
    lanes = {
        "north": [west, (24.5, 37.3), east],
        "south": [west, (24.5, 36.7), east],
        "back": [east, west],
    }
    reports = (
        make_route_reports(99, [(20.0, 30.0), (21.0, 30.0)])
        + generate_edge_case_tables()["ais_reports"]
    )
    for lane_id, waypoints in enumerate(lanes.values(), start=1):
        for vessel in range(4 + lane_id):
            jittered = [
                (lon + rng.uniform(-0.02, 0.02), lat + rng.uniform(-0.02, 0.02))
                for lon, lat in waypoints
            ]
            reports += make_route_reports(
                100 * lane_id + vessel, jittered, start=rng.randrange(1200, 1500)
            )
    routes = {
        route.passages: route
        for route in route_patterns(make_reports_df(spark, reports)).collect()
    }

    assert sorted(routes) == [5, 6, 7]
    assert max(routes[5].track_lat) > 37.2 and min(routes[6].track_lat) < 36.8
    assert routes[7].track_lon == sorted(routes[7].track_lon, reverse=True)
    assert all(
        route.vessels == route.passages and route.example_mmsi // 100 == n - 4
        for n, route in routes.items()
    )


def test_anomalous_trips_outscore_normal_trips_with_expected_top_component(spark):
    lane = [(24.0, 37.05), (25.0, 37.05)]
    reports = [
        row
        for mmsi in range(1, 21)
        for row in make_route_reports(mmsi, lane, start=60 * mmsi, speed=14.0)
    ]
    reports += make_route_reports(
        101, [(24.0, 38.05), (25.0, 38.05)]
    ) + make_route_reports(101, [(24.0, 38.05), (25.0, 38.05)], start=2000)
    reports += make_route_reports(102, lane[::-1], speed=14.0) + make_route_reports(
        103, lane, speed=4.0
    )
    reports += [
        make_report(make_timestamp(n), 104, 24.05 + 0.5 * (n % 2), 37.05, 14.0)
        for n in range(20)
    ]
    trips = {
        trip.mmsi: trip
        for trip in score_trip_anomalies(make_reports_df(spark, reports)).collect()
    }

    max_normal_score = max(trips[mmsi].score for mmsi in range(1, 21))
    for mmsi, component in {
        101: "place_bits",
        102: "course_bits",
        103: "speed_bits",
        104: "jump_bits",
    }.items():
        assert trips[mmsi].score > 3 * max_normal_score
        assert (
            max(
                ["place_bits", "course_bits", "speed_bits", "jump_bits"],
                key=trips[mmsi].__getitem__,
            )
            == component
        )


def test_long_anomalous_trip_outscores_single_fix_outliers(spark):
    lane = [(24.0, 37.05), (25.0, 37.05)]
    reports = [
        row
        for mmsi in range(1, 21)
        for row in make_route_reports(mmsi, lane, start=60 * mmsi, speed=14.0)
    ]
    outliers = [
        make_report(
            make_timestamp(), 200 + n, 24.05 + n / 5, 37.05, speed=30.0, course=0.0
        )
        for n in range(4)
    ]
    trips = score_trip_anomalies(
        make_reports_df(
            spark, reports + outliers + make_route_reports(101, lane[::-1], speed=14.0)
        )
    )
    assert trips.orderBy(F.desc("score")).first().mmsi == 101


def test_every_passage_is_assigned_to_its_route(spark):
    lanes = [[(24.0, 37.0), (25.0, 37.0)], [(25.0, 37.0), (24.0, 37.0)]]
    reports = make_reports_df(
        spark,
        [row for mmsi in range(6) for row in make_route_reports(mmsi, lanes[mmsi % 2])],
    )
    vessels = (
        passage_routes(reports)
        .groupBy("route")
        .agg(F.sort_array(F.collect_list("mmsi")))
    )
    assert sorted(members for _, members in rows_of(vessels)) == [[0, 2, 4], [1, 3, 5]]


def test_vectors_have_one_dimension_per_term_and_preserve_extreme_weight_ratios(spark):
    postings = [("1", str(term), 1e300) for term in range(40_000)] + [
        ("2", "0", 3e-200),
        ("2", "1", 4e-200),
    ]
    vectors, dimensions = sparse_vectors(
        unit_vectors(make_postings_df(spark, postings))
    )
    first, second = sorted(rows_of(vectors))
    assert first[1] == list(range(dimensions)) == list(range(40_000))
    assert sorted(second[2]) == pytest.approx([0.6, 0.8])


def test_single_document_terms_affect_vector_norm_but_not_model_size(spark):
    rows = [
        ("1", "shared", 3.0),
        ("1", "own", 4.0),
        ("2", "shared", 1.0),
        *(("3", str(n), 1.0) for n in range(99)),
    ]
    postings = unit_vectors(make_postings_df(spark, rows))
    vectors, dimensions = model_vectors(postings, 20)
    assert dimensions == 1 and sorted(rows_of(vectors)) == [
        ("1", [0], [0.6]),
        ("2", [0], [1.0]),
    ]
    with pytest.raises(ValueError, match="min_stories"):
        model_vectors(postings, MAX_MODEL_BYTES)


def test_duplicate_documents_form_one_cluster_without_collapsing_others(spark):
    duplicates = [(f"copy {n}", term) for n in range(150) for term in ("p", "q")]
    clustered = rows_of(
        cluster_documents(
            make_postings_df(spark, make_topic_postings(300) + duplicates), k=4
        )
    )
    cluster_sizes = Counter(cluster for _, cluster, _ in clustered)
    (duplicate_cluster,) = {
        cluster for doc_id, cluster, _ in clustered if doc_id.startswith("copy")
    }
    assert len(cluster_sizes) == 4 and cluster_sizes[duplicate_cluster] == 150


def test_every_trip_gets_a_finite_score(spark):
    reports = make_reports_df(spark, generate_edge_case_tables()["ais_reports"])
    scored = rows_of(score_trip_anomalies(reports))
    assert_rows(
        [trip[:4] for trip in scored],
        [trip[:4] for trip in rows_of(vessel_trips(reports))],
    )
    assert all(
        0 <= trip[4] < math.inf and math.isclose(trip[4], sum(trip[5:]))
        for trip in scored
    )


def test_category_classifier_beats_top_three_baseline_on_test_documents(spark, large):
    def aggregate_by_doc(aggregate: str, table: str) -> dict:
        return dict(
            fetch_rows(
                large,
                f"WITH {inputs.DELIVERY_SQL} SELECT doc_id, {aggregate} FROM {table} GROUP BY ALL",
            )
        )

    true_labels = aggregate_by_doc("list(DISTINCT category)", "delivered_topics")
    in_training = aggregate_by_doc("bool_or(src_file LIKE '%train.dat')", "vectors")
    category_counts = Counter(
        category
        for doc_id, is_train in in_training.items()
        if is_train
        for category in true_labels.get(doc_id, [])
    )
    predictions = rows_of(learning.category_classifier(spark, large))

    assert sorted(row[0] for row in predictions) == sorted(
        doc_id for doc_id, is_train in in_training.items() if not is_train
    )
    assert all(
        predicted == sorted(set(predicted) & set(category_counts))
        for _, predicted in predictions
    )

    def micro_f1(prediction_rows: list[tuple]) -> float:
        label_pairs = [
            (set(predicted), set(true_labels[doc_id]))
            for doc_id, predicted in prediction_rows
            if doc_id in true_labels
        ]
        return (
            2
            * sum(len(predicted & expected) for predicted, expected in label_pairs)
            / sum(len(a) + len(b) for a, b in label_pairs)
        )

    top_categories = [category for category, _ in category_counts.most_common(3)]
    assert (
        micro_f1(predictions)
        >= micro_f1([(doc_id, top_categories) for doc_id, _ in predictions]) + 0.35
    )


def test_category_classifier_ignores_labels_outside_training_set(spark):
    postings = make_topic_postings(120)
    train_df = make_postings_df(spark, [row for row in postings if int(row[0]) < 90])
    labels = [(str(n), "ABC"[n % 3]) for n in range(90)] + [
        (str(n), "WRONG") for n in range(90, 120)
    ]
    model = CategoryClassifier.fit(make_assignments_df(spark, labels), train_df)
    test_docs_df = make_df(spark, [(str(n),) for n in range(90, 121)], "doc_id string")
    predictions = dict(
        rows_of(model.predict(test_docs_df, make_postings_df(spark, postings)))
    )

    assert predictions.pop("120") == []
    assert all(
        predicted in ([], ["ABC"[int(doc_id) % 3]])
        for doc_id, predicted in predictions.items()
    )
    assert sum(map(len, predictions.values())) >= 20


def test_predictions_are_evaluated_only_on_labelled_documents(spark):
    predictions = [
        ("1", ["A", "B"]),
        ("2", []),
        ("3", ["A"]),
        ("unlabelled", ["A", "D"]),
    ]
    labels = make_assignments_df(
        spark, [("1", "A"), ("1", "A"), ("2", "A"), ("3", "C"), ("training", "E")]
    )
    metrics_df = evaluate_predictions(
        make_df(spark, predictions, "doc_id string, categories array<string>"), labels
    )
    expected = [
        ("A", 2, 2, 1, 0.5, 0.5, 0.5),
        ("B", 0, 1, 0, 0.0, None, 0.0),
        ("C", 1, 0, 0, None, 0.0, 0.0),
    ]
    assert_rows(metrics_df, expected)


def exact_similarities(
    postings: list[tuple], cluster_by_doc: dict[str, int]
) -> dict[str, float]:
    vectors = defaultdict(dict)
    for doc_id, term, weight in postings:
        if weight is not None and weight > 0:
            vectors[doc_id][term] = max(weight, vectors[doc_id].get(term, 0))
    centroids = defaultdict(Counter)
    for doc_id, vector in vectors.items():
        norm = math.hypot(*vector.values())
        vectors[doc_id] = {term: weight / norm for term, weight in vector.items()}
        centroids[cluster_by_doc[doc_id]].update(vectors[doc_id])
    centroid_norms = {
        cluster: math.hypot(*centroid.values())
        for cluster, centroid in centroids.items()
    }
    return {
        doc_id: sum(
            weight * centroids[cluster_by_doc[doc_id]][term]
            for term, weight in vector.items()
        )
        / centroid_norms[cluster_by_doc[doc_id]]
        for doc_id, vector in vectors.items()
    }


def test_cluster_cohesion_beats_single_cluster_baseline(spark, large):
    postings = rows_of(inputs.postings(spark, large))
    clustered = rows_of(learning.story_clusters(spark, large))
    cluster_by_doc = {doc_id: cluster for doc_id, cluster, _ in clustered}

    expected = exact_similarities(postings, cluster_by_doc)
    assert_rows(
        [(doc_id, similarity) for doc_id, _, similarity in clustered], expected.items()
    )
    assert len(set(cluster_by_doc.values())) >= 15 and set(
        cluster_by_doc.values()
    ) <= set(range(20))
    baseline_similarity = statistics.mean(
        exact_similarities(postings, defaultdict(int)).values()
    )
    assert (
        statistics.mean(similarity for *_, similarity in clustered)
        >= 1.7 * baseline_similarity
    )


def test_clustering_handles_invalid_weights_and_fewer_documents_than_clusters(spark):
    postings = [
        ("1", "a", 3.0),
        ("1", "a", 1.0),
        ("1", "b", 4.0),
        ("01", "a", 1e-3),
        ("2", "a", 0.0),
        ("3", "b", None),
    ]
    clustered = rows_of(
        cluster_documents(make_postings_df(spark, postings + [("4", "c", -1.0)]))
    )
    expected = exact_similarities(
        postings, {doc_id: cluster for doc_id, cluster, _ in clustered}
    )
    assert_rows(
        [(doc_id, similarity) for doc_id, _, similarity in clustered], expected.items()
    )


@pytest.mark.parametrize("seed", [0, 1, 2])
def test_topic_model_recovers_synthetic_topics(spark, seed):
    postings = make_postings_df(spark, make_topic_postings(600))
    labels = make_assignments_df(
        spark, [(str(n), "ABC"[n % 3]) for n in range(590)] * 2
    )
    stems = (
        postings.filter(F.col("term_id") != "a1")
        .select("term_id", F.upper("term_id").alias("stem"))
        .distinct()
    )
    topics = describe_topics(
        story_topics(postings, k=3, seed=seed), labels, postings, stems
    ).collect()

    assert sorted(topic.categories[0] for topic in topics) == ["A", "B", "C"]
    assert sum(topic.stories for topic in topics) == 600
    for topic in topics:
        assert topic.jaccards[0] > 0.9
        assert (
            sum(
                stem.upper().rstrip("0123456789") == topic.categories[0]
                for stem in topic.stems
            )
            >= 8
        )
