"""Jobs that analyse stored events and sessions: journeys, user segmentation and anomaly detection."""

from pyspark.sql import DataFrame, SparkSession

from hitloom import schemas
from hitloom.operators import (
    anomalies,
    funnel,
    journeys,
    outliers,
    scaling,
    segments,
    users,
)
from hitloom.operators.reshape import create_literal_df
from hitloom.operators.sessions import session_features
from hitloom.sources import files
from hitloom.sources.scratch import materialize
from hitloom.sources.tables import read_stored, read_table, write_tables

SEGMENT_MODEL = "segment_model"
ANOMALY_MODEL = "anomaly_model"
_FEATURE_DICTIONARY_SCHEMA = "feature string, description string"


def analyze_journeys(
    spark: SparkSession,
    events: str,
    output: str,
    min_sessions: int = journeys.MIN_PATTERN_SESSIONS,
) -> dict[str, DataFrame]:
    """Write the ``journeys``, ``patterns``, ``transitions`` and closed ``funnel`` tables from stored events."""
    events_df = read_table(spark, events, schemas.EVENTS)
    tables = {
        "journeys": lambda: journeys.session_journeys(events_df),
        "transitions": lambda: journeys.transition_frequencies(events_df),
        "funnel": lambda: funnel.gated_funnel(events_df),
    }
    written = write_tables(spark, tables, output)
    patterns = journeys.count_patterns(written["journeys"], min_sessions)
    return written | write_tables(spark, {"patterns": patterns}, output)


def profile_users(
    spark: SparkSession, sessions: str, output: str, long_names: bool = False
) -> dict[str, DataFrame]:
    """Write user behaviour profiles and their feature dictionary."""
    sessions_df = read_table(spark, sessions, schemas.SESSIONS)
    schemas.require_rows(sessions_df, sessions)
    tables = {
        "user_features": users.user_behavior(sessions_df, long_names),
        "user_feature_dictionary": create_literal_df(
            spark, users.PROFILE_FEATURES.items(), _FEATURE_DICTIONARY_SCHEMA
        ),
    }
    return write_tables(spark, tables, output)


def segment_users(
    spark: SparkSession,
    sessions: str,
    output: str,
    segment_count: int = segments.SEGMENTS,
    features: tuple[str, ...] = segments.FEATURES,
    scale: str = "robust",
) -> dict[str, DataFrame]:
    """Build, scale and cluster user profiles, writing the intermediate tables and the ``segment_summary``."""
    written = profile_users(spark, sessions, output)
    profiles_path = files.join(output, "user_features")
    return written | segment_profiles(
        spark, profiles_path, output, segment_count, features, scale
    )


def segment_profiles(
    spark: SparkSession,
    profiles: str,
    output: str,
    segment_count: int = segments.SEGMENTS,
    features: tuple[str, ...] = segments.FEATURES,
    scale: str = "robust",
) -> dict[str, DataFrame]:
    """Scale and cluster stored user profiles, write each step's output, and save the ``segment_model``."""
    features_df = scaling.select_features(
        read_stored(spark, profiles), ["user_id"], features
    )
    scaling_params = scaling.fit_scales(features_df, features, scale)
    scaled_df = scaling.scale_features(features_df, features, scaling_params)
    assignments, fit_result = segments.fit_segments(scaled_df, segment_count)
    tables = {
        "cluster_features": features_df,
        "user_matrix": scaled_df,
        "user_segments": assignments,
        "segment_summary": segments.summarize_segments(features_df, assignments),
        files.join(SEGMENT_MODEL, "members"): assignments,
    }
    written = write_tables(spark, tables, output)
    segments.SegmentModel(scaling_params, fit_result.centres).save(
        spark, files.join(output, SEGMENT_MODEL)
    )
    return written


def reassign_segments(
    spark: SparkSession, model: str, events: str, output: str
) -> dict[str, DataFrame]:
    """Assign the users in stored events to saved segments, writing ``segment_assignments`` and ``segment_moves``."""
    segment_model = segments.SegmentModel.load(spark, model)
    previous_assignments = read_stored(spark, files.join(model, "members"))
    sessions = session_features(read_table(spark, events, schemas.EVENTS)).select(
        *users.INPUT_COLUMNS
    )
    assignments = segment_model.assign(
        users.user_behavior(materialize(sessions, "new-sessions")), previous_assignments
    )
    written = write_tables(spark, {"segment_assignments": assignments}, output)
    transitions = segments.count_segment_transitions(written["segment_assignments"])
    return written | write_tables(spark, {"segment_moves": transitions}, output)


def describe_features(
    spark: SparkSession, sessions: str, output: str
) -> dict[str, DataFrame]:
    """Write the anomaly feature distributions and feature dictionary."""
    sessions_df = read_table(spark, sessions, schemas.SESSIONS)
    schemas.require_rows(sessions_df, sessions)
    tables = {
        "feature_distributions": outliers.feature_distributions(sessions_df),
        "anomaly_feature_dictionary": create_literal_df(
            spark, outliers.FEATURE_DESCRIPTIONS.items(), _FEATURE_DICTIONARY_SCHEMA
        ),
    }
    return write_tables(spark, tables, output)


def detect_anomalies(
    spark: SparkSession,
    sessions: str,
    output: str,
    anomaly_share: float = anomalies.ANOMALY_SHARE,
    features: tuple[str, ...] = outliers.FEATURES,
) -> dict[str, DataFrame]:
    """Write ``anomaly_scores``, ``anomaly_summary`` and ``top_anomalies``, and save the ``anomaly_model``."""
    scored, model = anomalies.detect(
        read_table(spark, sessions, schemas.SESSIONS), features, anomaly_share
    )
    model.save(spark, files.join(output, ANOMALY_MODEL))
    tables = {
        "anomaly_scores": lambda: anomalies.rank_sessions(scored, features),
        "anomaly_summary": lambda: anomalies.summarize_labels(scored, features),
        "top_anomalies": lambda: anomalies.top_anomalies(scored),
    }
    return write_tables(spark, tables, output)


def score_anomalies(
    spark: SparkSession, model: str, events: str, output: str
) -> dict[str, DataFrame]:
    """Score the sessions in stored events with a saved forest model and threshold, writing ``new_anomaly_scores``."""
    anomaly_model = anomalies.AnomalyModel.load(spark, model)
    scores = anomaly_model.judge(
        session_features(read_table(spark, events, schemas.EVENTS))
    )
    return write_tables(spark, {"new_anomaly_scores": scores}, output)
