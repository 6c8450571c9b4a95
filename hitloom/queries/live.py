"""Queries that replay a stored table through a streaming job and return the job's output table."""

from pyspark.sql import DataFrame, SparkSession

from hitloom.queries.inputs import TABLE_SCHEMAS, new_output_dir, table_path
from hitloom.streaming import jobs
from hitloom.streaming.feeds import Feed, replay


def _replay_table(spark: SparkSession, data_dir: str, name: str) -> Feed:
    return replay(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])


def stream_clean_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid raw hits, deduplicated regardless of how far apart the duplicates arrive."""
    feed = _replay_table(spark, data_dir, "raw_hits")
    return jobs.stream_clean_hits(spark, feed, new_output_dir(spark))["live_events"]


def stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the session table, updated incrementally as hits arrive."""
    feed = _replay_table(spark, data_dir, "processed_events")
    return jobs.stream_sessions(spark, feed, new_output_dir(spark))["live_sessions"]


def stream_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gated funnel counts by source event date."""
    feed = _replay_table(spark, data_dir, "processed_events")
    return jobs.stream_funnel(spark, feed, new_output_dir(spark))["live_funnel"]


def stream_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event transition counts, corrected for out-of-order hits."""
    feed = _replay_table(spark, data_dir, "processed_events")
    return jobs.stream_transitions(spark, feed, new_output_dir(spark))[
        "live_transitions"
    ]


def stream_hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits, sessions and users by UTC hour and device type."""
    feed = _replay_table(spark, data_dir, "processed_events")
    return jobs.stream_hourly_traffic(spark, feed, new_output_dir(spark))[
        "live_traffic"
    ]


def stream_user_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user profiles, updated incrementally as sessions arrive."""
    feed = _replay_table(spark, data_dir, "session_history")
    return jobs.stream_user_behavior(spark, feed, new_output_dir(spark))[
        "live_profiles"
    ]


def stream_outlier_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incoming sessions that are outliers relative to the session history."""
    history_path = table_path(data_dir, "session_history")
    feed = _replay_table(spark, data_dir, "processed_events")
    return jobs.stream_outlier_alerts(spark, history_path, feed, new_output_dir(spark))[
        "live_alerts"
    ]
