"""Segment users by behaviour. Outcomes are not used as clustering features."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, isnull, struct

from hitloom.ml.kmeans import Clustering, fit_kmeans, find_nearest_centre
from hitloom.operators.outliers import Baseline, with_robust_z
from hitloom.operators.reshape import create_literal_df
from hitloom.operators.scaling import Scales, scale_features, select_features
from hitloom.operators.users import user_behavior
from hitloom.sources import files
from hitloom.sources.scratch import materialize

FEATURES = (
    "sessions_per_user",
    "avg_session_duration_seconds",
    "events_per_session",
    "avg_navigation_depth",
    "avg_unique_event_count",
    "return_frequency",
)
SEGMENTS = 3


class Segmentation(NamedTuple):
    """Each user's ``segment_label`` and ``distance_to_center``, and the fitted clustering with its centroids."""

    members: DataFrame
    fit: Clustering


class SegmentModel(NamedTuple):
    """Per-feature scaling parameters and the scaled segment centroids, ordered by label."""

    scales: Scales
    centres: np.ndarray

    def assign(self, profiles: DataFrame, previous: DataFrame) -> DataFrame:
        """Assign each user to the nearest segment, including their unscaled features and ``previous`` label."""
        features = list(self.scales)
        features_df = select_features(
            profiles.withColumn("own", struct(*features)), ["user_id", "own"], features
        )
        label, distance = find_nearest_centre(features, self.centres)
        assignments = scale_features(features_df, features, self.scales).select(
            "user_id",
            "own.*",
            label.alias("segment_label"),
            distance.alias("distance_to_center"),
        )
        previous_labels = previous.select(
            "user_id", col("segment_label").alias("previous_segment_label")
        )
        return assignments.join(previous_labels, "user_id", "left").withColumn(
            "is_new_user", isnull("previous_segment_label")
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to ``model.json`` under ``path``."""
        model_data = {
            "scales": self.scales,
            "centres": dict(enumerate(self.centres.tolist())),
        }
        files.write_json(spark, files.join(path, "model.json"), model_data)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SegmentModel":
        """Load a model written by :meth:`save`."""
        model_data = files.read_json(spark, files.join(path, "model.json"))
        if not model_data:
            raise FileNotFoundError(f"No complete model at {path}")
        return cls(model_data["scales"], np.array(list(model_data["centres"].values())))


def user_matrix(
    sessions: DataFrame, features: Sequence[str] = FEATURES, scaling: str = "robust"
) -> DataFrame:
    """Build the scaled feature matrix from the session table, with one row per ``user_id``."""
    features_df = select_features(user_behavior(sessions), ["user_id"], features)
    return scale_features(
        features_df if scaling == "none" else materialize(features_df, "users"),
        features,
        scaling,
    )


def fit_segments(
    matrix: DataFrame, segments: int = SEGMENTS, seed: int = 42
) -> Segmentation:
    """Cluster a user feature matrix with k-means. Labels are ordered by descending segment size."""
    if segments < 2:
        raise ValueError(f"At least two segments must be asked for, not {segments}")
    features = matrix.drop("user_id").columns
    fits = fit_kmeans(matrix, features, [segments], seed=seed)
    if not fits or fits[0].sizes.sum() < 2:
        raise ValueError("Segmentation needs at least two visitors")
    labelled = matrix.withColumn("segment_label", fits[0].label(features))
    distance = (
        fits[0].distance(features, col("segment_label")).alias("distance_to_center")
    )
    return Segmentation(labelled.select("user_id", "segment_label", distance), fits[0])


def summarize_segments(features_df: DataFrame, assignments: DataFrame) -> DataFrame:
    """Compute the size and unscaled feature means of each segment. Unlabelled users form a null group."""
    means = (avg(name).alias(name) for name in features_df.drop("user_id").columns)
    labelled = features_df.join(assignments, "user_id", "left")
    return labelled.groupBy("segment_label").agg(count("*").alias("users"), *means)


def count_segment_transitions(assignments: DataFrame) -> DataFrame:
    """Count users by previous and current segment. The previous segment is null for new users."""
    return assignments.groupBy("previous_segment_label", "segment_label").agg(
        count("*").alias("users")
    )


def sweep_segment_counts(
    matrix: DataFrame, k_values: Iterable[int] = range(2, 9), seed: int = 42
) -> DataFrame:
    """Return inertia and segment sizes for choosing k, covering each k for which there are enough distinct points."""
    fits = fit_kmeans(matrix, matrix.drop("user_id").columns, [1, *k_values], seed=seed)
    rows = [
        (
            len(fit.sizes),
            int(fit.sizes.sum()),
            fits[0].inertia,
            fit.inertia,
            int(fit.sizes[-1]),
            int(fit.sizes[0]),
        )
        for fit in fits[1:]
    ]
    schema_ddl = "k int, users long, total_inertia double, inertia double, smallest_segment long, largest_segment long"
    return create_literal_df(matrix.sparkSession, rows, schema_ddl)


def summarize_segment_outcomes(
    sessions: DataFrame, assignments: DataFrame, baseline: Baseline
) -> DataFrame:
    """Summarize conversions and outlier sessions by segment."""
    user_stats = (
        with_robust_z(sessions, baseline)
        .groupBy("user_id")
        .agg(
            count("*").alias("sessions"),
            count_if("converted").alias("converted"),
            count_if("statistical_outlier").alias("outliers"),
        )
    )
    return (
        user_stats.join(assignments, "user_id")
        .groupBy("segment_label")
        .agg(
            count("*").alias("users"),
            count_if(col("converted") > 0).alias("converting_users"),
            F.sum("sessions").alias("sessions"),
            F.sum("converted").alias("converted_sessions"),
            (F.sum("converted") / F.sum("sessions")).alias("conversion_rate"),
            F.sum("outliers").alias("outlier_sessions"),
        )
    )
