"""Session volume, engagement and conversion queries by device, page and time."""

from pyspark.sql import DataFrame, SparkSession

from hitloom.operators import estimates, reports
from hitloom.operators.sessions import session_features
from hitloom.plans import reporting
from hitloom.queries.inputs import new_output_dir, table, table_path


def session_metrics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the standard session report and return its headline metrics row."""
    sessions_path = table_path(data_dir, "session_history")
    return reporting.session_report(spark, sessions_path, new_output_dir(spark))[
        "headline"
    ]


def session_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize volume, visitors, conversion and median session metrics from the processed events."""
    return reports.summarize_period(table(spark, data_dir, "processed_events"))


def device_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute session counts and rounded conversion rates by device from the processed events."""
    return reports.device_conversion(
        session_features(table(spark, data_dir, "processed_events"))
    )


def device_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize volume, conversion and median duration by device category."""
    return reports.summarize_devices(table(spark, data_dir, "session_history"))


def device_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize conversion, engagement and return frequency by device category."""
    return reports.summarize_device_behavior(table(spark, data_dir, "session_history"))


def time_of_day_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute session counts and conversion rates by UTC time of day."""
    sessions_df = table(spark, data_dir, "session_history")
    return reports.compute_conversion_by(sessions_df, "time_of_day").drop(
        "converted_sessions"
    )


def sessions_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions by UTC start date."""
    return reports.count_sessions_by(
        table(spark, data_dir, "session_history"), "session_date"
    )


def sessions_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions by UTC start hour, including hours with no sessions."""
    return reports.count_sessions_by_hour(table(spark, data_dir, "session_history"))


def top_entry_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten entry pages by session count."""
    return reports.get_top_values(
        table(spark, data_dir, "session_history"), "entry_page", "page_rank"
    )


def top_exit_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten exit pages by session count."""
    return reports.get_top_values(
        table(spark, data_dir, "session_history"), "exit_page", "page_rank"
    )


def top_first_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten first events by session count."""
    return reports.get_top_values(
        table(spark, data_dir, "session_history"), "first_event", "event_rank"
    )


def exit_page_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten exit pages with their share of all sessions."""
    return reports.exit_page_share(table(spark, data_dir, "session_history"))


def entry_event_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each first event with its share of all sessions."""
    return reports.entry_event_share(table(spark, data_dir, "session_history"))


def session_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 30-bin histograms of duration and hit count, capped at the 99th percentile."""
    return reports.compute_session_histograms(table(spark, data_dir, "session_history"))


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of duration and hit count, overall and by device."""
    return estimates.session_quantiles(table(spark, data_dir, "session_history"))


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and four-week active visitor counts for each day."""
    return estimates.active_users(table(spark, data_dir, "session_history"))
