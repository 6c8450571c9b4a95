"""Outlier and anomaly detection queries for sessions and visitors."""

from pyspark.sql import DataFrame, SparkSession

from hitloom.operators import anomalies, estimates, outliers
from hitloom.plans import analysis
from hitloom.queries.inputs import new_output_dir, table, table_path


def anomaly_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six anomaly detection features for each session."""
    return outliers.anomaly_features(table(spark, data_dir, "session_history"))


def feature_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics and tail quantiles for the six anomaly features."""
    sessions_path = table_path(data_dir, "session_history")
    return analysis.describe_features(spark, sessions_path, new_output_dir(spark))[
        "feature_distributions"
    ]


def robust_z_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-feature robust z-scores and an outlier flag for each session."""
    return outliers.robust_z_scores(table(spark, data_dir, "session_history"))


def approx_robust_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feature's median and median absolute deviation, and the resulting outliers."""
    return estimates.robust_baseline(table(spark, data_dir, "session_history"))


def outlier_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return visitors with outlier sessions, ranked by review priority."""
    return outliers.outlier_users(table(spark, data_dir, "session_history"))


def detect_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the anomaly detection job and return each session's score, label and rank."""
    sessions_path = table_path(data_dir, "session_history")
    return analysis.detect_anomalies(spark, sessions_path, new_output_dir(spark))[
        "anomaly_scores"
    ]


def score_new_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score sessions from the processed events using a forest and threshold fitted on the session history."""
    model_path = new_output_dir(spark)
    events_path = table_path(data_dir, "processed_events")
    anomalies.detect(table(spark, data_dir, "session_history")).model.save(
        spark, model_path
    )
    return analysis.score_anomalies(
        spark, model_path, events_path, new_output_dir(spark)
    )["new_anomaly_scores"]


def anomaly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean behaviour metrics for anomalous and normal sessions."""
    return anomalies.summarize_labels(
        anomalies.score_sessions(table(spark, data_dir, "session_history"))
    )


def top_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most anomalous sessions with their supporting statistics."""
    return anomalies.top_anomalies(
        anomalies.score_sessions(table(spark, data_dir, "session_history"))
    )
