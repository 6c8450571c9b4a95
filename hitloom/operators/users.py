"""User behaviour profiles, computed over all sessions or point-in-time as of each session start."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_distinct,
    explode,
    expr,
    floor,
    isnotnull,
    isnull,
    lit,
    median,
    rint,
    row_number,
    size,
    try_divide,
    when,
)

from hitloom import schemas
from hitloom.functions.aggregates import ratio_or_zero
from hitloom.functions.timestamps import from_epoch_micros, seconds_between
from hitloom.operators.reshape import union_by_name
from hitloom.skew.heavy import apply_by_key_skew, with_materialized_input
from hitloom.skew.joins import lookup_join
from hitloom.skew.quantiles import compute_group_medians
from hitloom.skew.windows import with_running_totals
from hitloom.sources.scratch import materialize

PROFILE_FEATURES = {
    "session_count": "Sessions of the visitor.",
    "total_events": "Hits in all those sessions.",
    "avg_session_duration_seconds": "Mean seconds from first to last hit, one-hit sessions counting as 0.",
    "median_session_duration_seconds": "Middle session length, which one forgotten tab cannot inflate.",
    "avg_events_per_session": "Mean hits per session.",
    "avg_navigation_depth": "Mean page views per session.",
    "avg_unique_event_count": "Mean number of different event names in a session.",
    "avg_unique_action_count": "Mean number of different actions in a session.",
    "active_days": "UTC days on which a session began.",
    "first_seen": "Start of the earliest session.",
    "last_seen": "Start of the latest session.",
    "repeated_action_frequency": "Mean number of actions per session that repeat an earlier one.",
    "events_per_session": "The same as avg_events_per_session, under the name that models use.",
    "sessions_per_user": "The same as session_count, under the name that segmentation uses.",
    "return_frequency": "Sessions per active day; 1 for someone who never comes twice in a day.",
}

# Long-form column aliases that dashboards may expect, mapped to their source features.
FEATURE_ALIASES = {
    "average_session_duration": "avg_session_duration_seconds",
    "average_session_duration_seconds": "avg_session_duration_seconds",
    "average_events_per_session": "events_per_session",
    "average_navigation_depth": "avg_navigation_depth",
    "average_unique_event_count": "avg_unique_event_count",
    "average_unique_action_count": "avg_unique_action_count",
}

# Profile features that are the mean of a session column.
_MEAN_COLUMNS = {
    "avg_session_duration_seconds": "session_duration_seconds",
    "events_per_session": "event_count",
    "avg_navigation_depth": "navigation_depth",
    "avg_unique_event_count": "unique_event_count",
    "avg_unique_action_count": "unique_action_count",
    "repeated_action_frequency": "repeated_action_count",
}
INPUT_COLUMNS = ("user_id", "session_start", *_MEAN_COLUMNS.values())
_PRIOR_MEAN_COLUMNS = {
    name: column
    for name, column in _MEAN_COLUMNS.items()
    if name != "avg_unique_action_count"
}
_PRIOR_SUM_COLUMNS = ["sessions", "days", *_PRIOR_MEAN_COLUMNS.values()]
DURATION = "session_duration_seconds"
MEDIAN = "median_session_duration_seconds"
_NANOS_PER_SECOND = 1e9
# Number of time buckets used to compute running totals for skewed users.
_NUM_TIME_BUCKETS = 2048


def _to_summable(column: str) -> Column:
    """Return the column to sum, with durations as whole nanoseconds so means do not depend on summation order."""
    return rint(col(column) * _NANOS_PER_SECOND) if column == DURATION else col(column)


def _mean(column: str, total: Column, count: Column) -> Column:
    mean = ratio_or_zero(total, count)
    return mean / _NANOS_PER_SECOND if column == DURATION else mean


def _start_day() -> Column:
    return col("session_start").cast("date")


def _base_aggregates() -> list[Column]:
    return [
        F.count("*").alias("session_count"),
        F.min("session_start").alias("first_seen"),
        F.max("session_start").alias("last_seen"),
        *(
            F.sum(_to_summable(column)).alias(column)
            for column in _MEAN_COLUMNS.values()
        ),
    ]


def profile_aggregates(median_expr: Column) -> list[Column]:
    """Return the aggregate expressions for a user profile, using ``median_expr`` for the median duration."""
    return [
        *_base_aggregates(),
        size(collect_set(_start_day())).cast("long").alias("active_days"),
        median_expr.alias(MEDIAN),
    ]


def _aggregate_regular_users(sessions: DataFrame) -> DataFrame:
    return sessions.groupBy("user_id").agg(*profile_aggregates(median(DURATION)))


def _aggregate_skewed_users(sessions: DataFrame) -> DataFrame:
    aggregated = sessions.groupBy("user_id").agg(
        *_base_aggregates(), count_distinct(_start_day()).alias("active_days")
    )
    return aggregated.join(
        compute_group_medians(sessions, "user_id", DURATION, MEDIAN), "user_id", "left"
    )


def to_profiles(aggregated: DataFrame) -> DataFrame:
    """Project the per-user :func:`profile_aggregates` to the user profile schema."""
    count = col("session_count")
    means = {
        name: _mean(column, col(column), count)
        for name, column in _MEAN_COLUMNS.items()
    }
    derived = {
        **means,
        "total_events": col("event_count"),
        "sessions_per_user": count,
        "avg_events_per_session": means["events_per_session"],
        "return_frequency": try_divide(count, "active_days"),
    }
    return aggregated.select(
        "user_id",
        *(
            derived.get(n, col(n)).alias(n, metadata={"comment": comment})
            for n, comment in PROFILE_FEATURES.items()
        ),
    )


def _validate_sessions(sessions: DataFrame, *also: str) -> DataFrame:
    """Require the profile input columns and those in ``also``. A missing ``repeated_action_count`` defaults to 0."""
    if "repeated_action_count" not in sessions.columns:
        sessions = sessions.withColumn("repeated_action_count", lit(0))
    schemas.require_columns(sessions, [*INPUT_COLUMNS, *also], "the sessions")
    return sessions


def user_behavior(sessions: DataFrame, long_names: bool = False) -> DataFrame:
    """Build one profile per user, with the ``PROFILE_FEATURES`` descriptions as column comments.

    With ``long_names``, also add the alias columns in ``FEATURE_ALIASES``.
    """
    user_sessions = _validate_sessions(sessions).filter(isnotnull("user_id"))
    aggregate_skewed = with_materialized_input(_aggregate_skewed_users, INPUT_COLUMNS)
    profiles = to_profiles(
        apply_by_key_skew(
            user_sessions, ["user_id"], _aggregate_regular_users, aggregate_skewed
        )
    )
    return (
        profiles.withColumns(
            {alias: col(name) for alias, name in FEATURE_ALIASES.items()}
        )
        if long_names
        else profiles
    )


def with_profile(sessions: DataFrame, features: Iterable[str]) -> DataFrame:
    """Enrich each session with the given features from its user's profile."""
    profile_columns = ["user_id", *features]

    def join_regular(df: DataFrame) -> DataFrame:
        return df.join(
            to_profiles(_aggregate_regular_users(df)).select(*profile_columns),
            "user_id",
            "left",
        )

    def join_skewed(df: DataFrame) -> DataFrame:
        profiles = materialize(
            to_profiles(_aggregate_skewed_users(df)).select(*profile_columns),
            "heavy-profiles",
        )
        return lookup_join(df, profiles, "user_id", "left", "session_id")

    return apply_by_key_skew(
        _validate_sessions(sessions, "session_id"),
        ["user_id"],
        join_regular,
        with_materialized_input(join_skewed),
    )


def _build_timeline(sessions: DataFrame) -> DataFrame:
    """Emit a row for each session start, each session end, and the earliest session end per user and active day."""
    starts = sessions.select("user_id", col("session_start").alias("at"), "session_id")
    ends = sessions.select(
        "user_id",
        col("session_end").alias("at"),
        lit(1).alias("sessions"),
        *(
            _to_summable(column).alias(column)
            for column in _PRIOR_MEAN_COLUMNS.values()
        ),
    )
    days = sessions.groupBy("user_id", _start_day()).agg(
        F.min("session_end").alias("at")
    )
    return union_by_name(
        [starts, ends, days.select("user_id", "at", lit(1).alias("days"))]
    ).fillna(0, _PRIOR_SUM_COLUMNS)


def _build_timeline_single_shuffle(sessions: DataFrame) -> DataFrame:
    """Single-scan variant of :func:`_build_timeline` for users whose sessions fit in one task.

    Each active day is counted at its earliest session end.
    """
    day_window = Window.partitionBy("user_id", _start_day()).orderBy("session_end")
    increments = {
        "sessions": lit(1),
        "days": col("opens_day"),
        **{c: _to_summable(c) for c in _PRIOR_MEAN_COLUMNS.values()},
    }
    flagged = sessions.repartition("user_id").withColumn(
        "opens_day", (row_number().over(day_window) == 1).cast("int")
    )
    return flagged.withColumn("is_end", explode(lit([False, True]))).select(
        "user_id",
        expr("if(is_end, session_end, session_start) AS at"),
        expr("if(is_end, NULL, session_id) AS session_id"),
        *(
            coalesce(when(col("is_end"), value), lit(0)).alias(name)
            for name, value in increments.items()
        ),
    )


def prior_user_history(sessions: DataFrame) -> DataFrame:
    """Compute point-in-time user features for each session from the sessions that ended before it started.

    Session starts and ends are ordered on one timeline per user. End rows increment running totals and start
    rows read them, which avoids a self-join.
    """
    order_by = [
        "at",
        isnull("session_id"),
    ]  # Starts sort before ends when timestamps tie.

    def running_totals_regular(df: DataFrame) -> DataFrame:
        window = (
            Window.partitionBy("user_id")
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        running_totals = {
            f"running_{name}": F.sum(name).over(window) for name in _PRIOR_SUM_COLUMNS
        }
        return _build_timeline_single_shuffle(df).withColumns(running_totals)

    def running_totals_skewed(df: DataFrame) -> DataFrame:
        span_seconds = (
            df.agg(
                seconds_between(F.min("session_start"), F.max("session_end"))
            ).first()[0]
            or 1.0
        )
        time_bucket = floor(
            seconds_between(from_epoch_micros(lit(0)), col("at"))
            / span_seconds
            * _NUM_TIME_BUCKETS
        )
        totals = with_running_totals(
            _build_timeline(df), "user_id", order_by, time_bucket, _PRIOR_SUM_COLUMNS
        )
        return totals.drop(*(f"total_{name}" for name in _PRIOR_SUM_COLUMNS))

    count = col("running_sessions")
    required_columns = [*INPUT_COLUMNS, "session_id", "session_end"]
    return (
        apply_by_key_skew(
            _validate_sessions(sessions, *required_columns),
            ["user_id"],
            running_totals_regular,
            with_materialized_input(running_totals_skewed, required_columns),
        )
        .filter(isnotnull("session_id"))
        .select(
            "session_id",
            "user_id",
            count.alias("prior_session_count"),
            *(
                _mean(c, col(f"running_{c}"), count).alias(f"prior_{name}")
                for name, c in _PRIOR_MEAN_COLUMNS.items()
            ),
            ratio_or_zero(count, "running_days").alias("prior_return_frequency"),
        )
    )
