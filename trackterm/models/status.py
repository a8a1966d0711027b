"""Infer a vessel's navigational status from its movement, for reports whose status is missing or undefined."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackterm.functions.geo import wrap_degrees
from trackterm.functions.nulls import all_not_null
from trackterm.functions.reports import (
    STEERAGE_SPEED,
    has_course,
    has_heading,
    has_speed,
)
from trackterm.operators.joins import lookup_join
from trackterm.workspace import materialize_and_measure

# Under way using engine, at anchor, moored, fishing, sailing.
STATUS_CODES = (0, 1, 5, 7, 8)
FEATURES = ["speed", "heading_gap", "cruise_speed", "cruise_spread"]
TREE_DEPTH = 8
_UNKNOWN = -1.0


def _bin_value(value: Column, width: float) -> Column:
    return F.coalesce(F.floor(value / width).cast("double"), F.lit(_UNKNOWN))


def _extract_features(reports: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one row per vessel and report time, with binned observation-level and vessel-level features."""
    valid_reports = reports.filter(all_not_null("mmsi", "report_time"))
    speed = F.when(has_speed(), F.col("speedoverground"))
    gap = F.when(
        has_heading() & has_course(),
        F.abs(wrap_degrees(F.col("heading") - F.col("courseoverground"))),
    )
    # The square root preserves 0.1-knot resolution near zero, which distinguishes anchored from moored vessels.
    observations = valid_reports.groupBy("mmsi", "report_time").agg(
        _bin_value(F.sqrt(F.min(speed)), 0.1).alias("speed"),
        _bin_value(F.min(gap), 15).alias("heading_gap"),
        *extra_aggs,
    )
    cruise_speed = F.when(has_speed(STEERAGE_SPEED), F.col("speedoverground"))
    vessel_features = valid_reports.groupBy("mmsi").agg(
        _bin_value(F.avg(cruise_speed), 0.5).alias("cruise_speed"),
        _bin_value(F.stddev_pop(cruise_speed), 0.5).alias("cruise_spread"),
    )
    return lookup_join(observations, vessel_features, ["mmsi"])


def _assemble_features(df: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(df)


@dataclass(frozen=True)
class StatusClassifier:
    """Decision tree classifier. Without training data, ``tree`` is None and every vessel is predicted as under way."""

    tree: DecisionTreeClassificationModel | None

    @classmethod
    def fit(cls, reports: DataFrame) -> StatusClassifier:
        """Train on all observations whose status is in ``STATUS_CODES``.

        Duplicate feature rows are aggregated and their counts used as sample weights, so every observation contributes
        while the size of the training table depends only on the number of bins.
        """
        status = F.min(
            F.when(F.col("status").isin(*STATUS_CODES), F.col("status"))
        ).alias("status")
        labelled = _extract_features(reports, status).filter(all_not_null("status"))
        label = (
            (F.array_position(F.lit(list(STATUS_CODES)), F.col("status")) - 1)
            .cast("double")
            .alias("label")
        )
        examples, metrics = materialize_and_measure(
            labelled.groupBy(*FEATURES, label).count(), rows=F.count("*")
        )
        if metrics["rows"] == 0:
            return cls(None)
        estimator = DecisionTreeClassifier(
            weightCol="count", maxDepth=TREE_DEPTH, maxBins=64, seed=0
        )
        return cls(estimator.fit(_assemble_features(examples)))

    def predict(self, reports: DataFrame) -> DataFrame:
        """Return ``(mmsi, report_time, predicted_status)`` for every observation. The ``status`` column is not read."""
        observations = _extract_features(reports)
        if self.tree is None:
            return observations.select(
                "mmsi", "report_time", F.lit(STATUS_CODES[0]).alias("predicted_status")
            )
        status = F.get(F.lit(list(STATUS_CODES)), F.col("prediction").cast("int"))
        predictions = self.tree.transform(_assemble_features(observations))
        return predictions.select(
            "mmsi", "report_time", status.alias("predicted_status")
        )
