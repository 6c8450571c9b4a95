"""Session reporting tables: summary metrics, breakdowns, rankings and histograms."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_distinct,
    count_if,
    explode,
    expr,
    floor,
    isnotnull,
    least,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
    when,
)

from hitloom.functions.aggregates import REPORT_DECIMALS
from hitloom.operators.journeys import count_transitions
from hitloom.operators.reshape import merge_summaries, union_by_name
from hitloom.operators.sessions import session_features
from hitloom.operators.users import with_profile
from hitloom.skew.quantiles import (
    count_values,
    compute_group_medians,
    quantiles_of_counts,
)
from hitloom.skew.windows import get_top_rows

TOP_VALUES = 10
TOP_TRANSITIONS = 20


def _conversion_aggregates() -> list[Column]:
    return [
        F.count("*").alias("sessions"),
        count_if("converted").alias("converted_sessions"),
        avg(col("converted").cast("int")).alias("conversion_rate"),
    ]


def _compute_column_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row with a struct of ``rows``, ``sum``, ``mean`` and ``median`` per column, using a single scan."""
    counts = count_values(df, columns)
    sums = counts.groupBy("feature").agg(F.sum(col("value") * col("rows")).alias("sum"))
    stats = union_by_name(
        [sums, quantiles_of_counts(counts, "feature", {"median": 0.5})]
    )

    def build_stats_struct(column: str) -> Column:
        count, total, median = (
            f"max(if(feature = '{column}', {name}, NULL))"
            for name in ("rows", "sum", "median")
        )
        fields = f"coalesce({count}, 0) AS rows, coalesce({total}, 0) AS sum, {total} / {count} AS mean"
        return expr(f"struct({fields}, {median} AS median) AS {column}")

    return stats.agg(*map(build_stats_struct, columns))


def compute_session_metrics(sessions: DataFrame) -> DataFrame:
    """Aggregate all sessions into one row of volume, duration, depth and conversion metrics."""
    columns = [
        "session_duration_seconds",
        "event_count",
        "navigation_depth",
        "converted",
    ]
    return _compute_column_stats(sessions, columns).selectExpr(
        "converted.rows AS total_sessions",
        "session_duration_seconds.mean AS average_duration_seconds",
        "session_duration_seconds.median AS median_duration_seconds",
        "event_count.mean AS average_events_per_session",
        "navigation_depth.mean AS average_page_hits_per_session",
        "CAST(converted.sum AS LONG) AS converted_sessions",
        "converted.mean AS conversion_rate",
    )


def summarize_period(events: DataFrame) -> DataFrame:
    """Aggregate cleaned hits into one row of volume, user and conversion metrics, plus session medians."""
    columns = [
        "session_duration_seconds",
        "event_count",
        "unique_page_count",
        "converted",
    ]
    user_count_df = events.agg(count_distinct("user_id").alias("users"))
    return merge_summaries(
        _compute_column_stats(session_features(events), columns), user_count_df
    ).selectExpr(
        "CAST(event_count.sum AS LONG) AS events",
        "users",
        "converted.rows AS sessions",
        "CAST(converted.sum AS LONG) AS converted_sessions",
        "converted.mean AS conversion_rate",
        "session_duration_seconds.median AS median_duration_seconds",
        "event_count.median AS median_events_per_session",
        "unique_page_count.median AS median_unique_pages",
    )


def compute_conversion_by(sessions: DataFrame, *dimensions: str) -> DataFrame:
    """Compute sessions, converted sessions and conversion rate by ``dimensions``. Nulls form their own group."""
    return sessions.groupBy(*dimensions).agg(*_conversion_aggregates())


def device_conversion(sessions: DataFrame) -> DataFrame:
    """Compute session counts and the rounded conversion rate by device category."""
    rounded_rate = F.round("conversion_rate", REPORT_DECIMALS)
    return compute_conversion_by(sessions, "device_type").withColumn(
        "conversion_rate", rounded_rate
    )


def summarize_devices(sessions: DataFrame) -> DataFrame:
    """Summarize session counts, conversion and median duration by device category."""
    medians = compute_group_medians(
        sessions, "device_type", "session_duration_seconds", "median_duration_seconds"
    )
    return merge_summaries(
        compute_conversion_by(sessions, "device_type"), medians, keys=["device_type"]
    )


def summarize_device_behavior(sessions: DataFrame) -> DataFrame:
    """Summarize conversion, engagement and user return frequency by device, averaged over sessions."""
    return (
        with_profile(sessions, ["return_frequency"])
        .groupBy("device_type")
        .agg(
            *_conversion_aggregates(),
            *(
                avg(name).alias(f"avg_{name}")
                for name in ("event_count", "navigation_depth", "return_frequency")
            ),
        )
        .drop("converted_sessions")
    )


def count_sessions_by(sessions: DataFrame, dimension: str) -> DataFrame:
    """Count sessions for each value of a column."""
    return sessions.groupBy(dimension).agg(F.count("*").alias("sessions"))


def count_sessions_by_hour(sessions: DataFrame) -> DataFrame:
    """Count sessions by UTC start hour, zero-filling so that all 24 hours have a row."""
    empty_hours = sessions.sparkSession.range(24, numPartitions=1).select(
        col("id").alias("hour"), lit(0).alias("sessions")
    )
    starts = sessions.select("hour", lit(1).alias("sessions")).filter(
        col("hour").between(0, 23)
    )
    return (
        starts.unionByName(empty_hours)
        .groupBy("hour")
        .agg(F.sum("sessions").alias("sessions"))
    )


def get_top_values(
    sessions: DataFrame, column: str, rank_name: str, limit: int = TOP_VALUES
) -> DataFrame:
    """Return the most frequent non-null values of a column, breaking ties by ascending value."""
    counts = count_sessions_by(sessions.filter(isnotnull(column)), column)
    return get_top_rows(counts, "sessions", [column], limit, rank_name)


def _with_share(counts: DataFrame, sessions: DataFrame) -> DataFrame:
    share = col("sessions") / sessions.agg(F.count("*")).scalar()
    return counts.withColumn("share_of_sessions", F.round(share, REPORT_DECIMALS))


def exit_page_share(sessions: DataFrame, limit: int = TOP_VALUES) -> DataFrame:
    """Return the most common exit pages with their share of all sessions."""
    return _with_share(
        get_top_values(sessions, "exit_page", "rank", limit).drop("rank"), sessions
    )


def entry_event_share(sessions: DataFrame) -> DataFrame:
    """Return each entry event with its share of all sessions."""
    return _with_share(count_sessions_by(sessions, "first_event"), sessions)


def top_transitions(events: DataFrame, limit: int = TOP_TRANSITIONS) -> DataFrame:
    """Return the most common pairs of consecutive events."""
    pair_columns = ["from_event", "to_event"]
    return get_top_rows(
        count_transitions(events),
        "transition_count",
        pair_columns,
        limit,
        "transition_rank",
    )


def compute_session_histograms(
    sessions: DataFrame, bins: int = 30, cap_quantile: float = 0.99
) -> DataFrame:
    """Compute equal-width histograms of session duration and hit count, clipping values at ``cap_quantile``."""
    metrics = sessions.select(
        (col("session_duration_seconds") / 60).alias("duration_minutes"), "event_count"
    )
    counts = count_values(metrics, metrics.columns)
    margin = when(col("cap") == col("min"), 0.5).otherwise(0.0)
    ranges = quantiles_of_counts(
        counts, "feature", {"min": 0, "cap": cap_quantile}
    ).select(
        "feature",
        "cap",
        (col("min") - margin).alias("low"),
        (col("cap") + margin).alias("high"),
    )
    low = col("low")
    high = col("high")
    value = least("value", "cap")

    def bin_edge(index: Column) -> Column:
        return when(index == bins, high).otherwise(low + (high - low) * index / bins)

    # Rounding can put a boundary value one bin off, so correct the index against the actual bin edges.
    approx_bin = floor((value - low) * bins / (high - low))
    exact_bin = (
        approx_bin
        - (value < bin_edge(approx_bin)).cast("int")
        + (value >= bin_edge(approx_bin + 1)).cast("int")
    )
    # Safe to broadcast: there is only one range per metric.
    binned = counts.join(broadcast(ranges), "feature").withColumn(
        "bin", least(exact_bin, lit(bins - 1))
    )
    all_bins = (
        binned.groupBy("feature", "low", "high", "bin")
        .agg(F.sum("rows").alias("sessions"))
        .groupBy("feature", "low", "high")
        .agg(
            map_from_entries(collect_list(struct("bin", "sessions"))).alias("sessions")
        )
        .withColumn("bin", explode(sequence(lit(0), lit(bins - 1))))
    )
    return all_bins.select(
        col("feature").alias("metric"),
        "bin",
        bin_edge(col("bin")).alias("bin_low"),
        bin_edge(col("bin") + 1).alias("bin_high"),
        coalesce(try_element_at("sessions", col("bin").cast("long")), lit(0)).alias(
            "sessions"
        ),
    )


def summarize_daily_events(events: DataFrame) -> DataFrame:
    """Summarize events by UTC date. A session that crosses midnight counts on both days."""
    return events.groupBy("event_date").agg(
        F.count("*").alias("events"),
        count_distinct("session_id").alias("sessions"),
        count_distinct("user_id").alias("users"),
        F.min("event_timestamp").alias("first_hit"),
        F.max("event_timestamp").alias("last_hit"),
        count_distinct("event_label").alias("labels"),
    )
