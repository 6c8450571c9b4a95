"""Site navigation queries: session journeys, transitions and funnels."""

from pyspark.sql import DataFrame, SparkSession

from hitloom.operators import (
    estimates,
    funnel,
    journeys,
    page_value,
    reports,
    subjourneys,
)
from hitloom.plans import analysis, reporting
from hitloom.queries.inputs import new_output_dir, table, table_path


def analyze_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the journey job and return each session's full event sequence and summary."""
    events_path = table_path(data_dir, "processed_events")
    return analysis.analyze_journeys(spark, events_path, new_output_dir(spark))[
        "journeys"
    ]


def event_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's event names in hit order."""
    return journeys.event_sequences(table(spark, data_dir, "processed_events"))


def transition_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts of consecutive event pairs and each pair's share of all transitions."""
    return journeys.transition_frequencies(table(spark, data_dir, "processed_events"))


def top_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent event transitions."""
    return reports.top_transitions(table(spark, data_dir, "processed_events"))


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return page-to-page transition counts and their share of each source page's outgoing transitions."""
    return journeys.page_transitions(table(spark, data_dir, "processed_events"))


def journey_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full journeys shared by at least five sessions, with their conversion rates."""
    return journeys.journey_patterns(table(spark, data_dir, "processed_events"))


def approx_frequent_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full journeys seen in at least 0.5% of sessions, using a sketch to estimate counts."""
    return estimates.frequent_journeys(table(spark, data_dir, "processed_events"))


def frequent_subjourneys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent subsequences of two to four events, with their conversion lift."""
    return subjourneys.frequent_subjourneys(table(spark, data_dir, "processed_events"))


def page_conversion_chance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, for each page, the probability that a random walk starting there ends in a conversion."""
    return page_value.page_conversion_probability(
        table(spark, data_dir, "processed_events")
    )


def funnel_stage_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the funnel stages each session reached and count how many it passed without skipping one."""
    return funnel.stage_flags(table(spark, data_dir, "processed_events"))


def funnel_gated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the purchase funnel, counting a stage only if the session also reached all earlier stages."""
    return funnel.gated_funnel(table(spark, data_dir, "processed_events"))


def funnel_in_hit_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchase funnel counts with hit order enforced, alongside the gated counts."""
    return funnel.ordered_funnel(table(spark, data_dir, "processed_events"))


def funnel_by_date_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gated funnel counts by session date and device type."""
    return funnel.funnel_by_date_device(table(spark, data_dir, "processed_events"))


def dropoff_exit_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, for each stage, the top 10 exit pages of the sessions that dropped off just before it."""
    return funnel.dropoff_exit_pages(table(spark, data_dir, "processed_events"))


def funnel_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the standard funnel report and return session counts per stage, independent of the other stages."""
    events_path = table_path(data_dir, "processed_events")
    return reporting.funnel_report(spark, events_path, new_output_dir(spark))[
        "stage_reach"
    ]
