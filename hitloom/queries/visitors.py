"""Visitor profiles and behavioural segments."""

from pyspark.sql import DataFrame, SparkSession

from hitloom.operators import outliers, segments, users
from hitloom.plans import analysis
from hitloom.queries.inputs import new_output_dir, table, table_path
from hitloom.sources import files


def user_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one behaviour profile per visitor."""
    sessions_path = table_path(data_dir, "session_history")
    return analysis.profile_users(spark, sessions_path, new_output_dir(spark))[
        "user_features"
    ]


def prior_user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return point-in-time visitor history as of the start of each session."""
    return users.prior_user_history(table(spark, data_dir, "session_history"))


def user_matrix_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six unscaled clustering features for each visitor."""
    return segments.user_matrix(
        table(spark, data_dir, "session_history"), scaling="none"
    )


def user_matrix_robust(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six clustering features, centred on the median and scaled by the interquartile range."""
    return segments.user_matrix(
        table(spark, data_dir, "session_history"), scaling="robust"
    )


def user_matrix_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six clustering features, standardized to zero mean and unit variance."""
    return segments.user_matrix(
        table(spark, data_dir, "session_history"), scaling="standard"
    )


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster visitors into three segments and return each visitor's segment and distance to its centroid."""
    return segments.fit_segments(user_matrix_robust(spark, data_dir)).members


def segment_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the segmentation job and return each segment's size and mean behaviour metrics."""
    sessions_path = table_path(data_dir, "session_history")
    return analysis.segment_users(spark, sessions_path, new_output_dir(spark))[
        "segment_summary"
    ]


def reassign_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign visitors from the processed events to segments fitted on the session history."""
    output_dir = new_output_dir(spark)
    analysis.segment_users(spark, table_path(data_dir, "session_history"), output_dir)
    model_path = files.join(output_dir, analysis.SEGMENT_MODEL)
    events_path = table_path(data_dir, "processed_events")
    return analysis.reassign_segments(spark, model_path, events_path, output_dir)[
        "segment_assignments"
    ]


def segment_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate clustering quality for two to eight segments."""
    return segments.sweep_segment_counts(user_matrix_robust(spark, data_dir))


def segment_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize conversion and outlier sessions by segment."""
    sessions_df = table(spark, data_dir, "session_history")
    return segments.summarize_segment_outcomes(
        sessions_df, user_segments(spark, data_dir), outliers.fit_baseline(sessions_df)
    )
