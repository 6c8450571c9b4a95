"""DuckDB definitions of the visitor profiles and scaled feature matrices."""

_FEATURES = (
    "sessions_per_user",
    "avg_session_duration_seconds",
    "events_per_session",
    "avg_navigation_depth",
    "avg_unique_event_count",
    "return_frequency",
)

USER_BEHAVIOR = """
    SELECT user_id, count(*) AS session_count, sum(event_count)::BIGINT AS total_events,
        avg(session_duration_seconds) AS avg_session_duration_seconds,
        median(session_duration_seconds) AS median_session_duration_seconds,
        avg(event_count) AS avg_events_per_session, avg(navigation_depth) AS avg_navigation_depth,
        avg(unique_event_count) AS avg_unique_event_count, avg(unique_action_count) AS avg_unique_action_count,
        count(DISTINCT session_start::DATE) AS active_days, min(session_start) AS first_seen,
        max(session_start) AS last_seen, avg(repeated_action_count) AS repeated_action_frequency,
        total_events / session_count AS events_per_session, session_count AS sessions_per_user,
        session_count / active_days AS return_frequency
    FROM session_history GROUP BY user_id"""

PRIOR_USER_HISTORY = """
    SELECT later.session_id, later.user_id, count(earlier.session_id) AS prior_session_count,
        coalesce(avg(earlier.session_duration_seconds), 0) AS prior_avg_session_duration_seconds,
        coalesce(avg(earlier.event_count), 0) AS prior_events_per_session,
        coalesce(avg(earlier.navigation_depth), 0) AS prior_avg_navigation_depth,
        coalesce(avg(earlier.unique_event_count), 0) AS prior_avg_unique_event_count,
        coalesce(avg(earlier.repeated_action_count), 0) AS prior_repeated_action_frequency,
        coalesce(prior_session_count / nullif(count(DISTINCT earlier.session_start::DATE), 0), 0)
            AS prior_return_frequency
    FROM session_history AS later
    LEFT JOIN session_history AS earlier
        ON earlier.user_id = later.user_id AND earlier.session_end < later.session_start
    GROUP BY later.session_id, later.user_id"""


def _user_matrix_sql(scaling_template: str) -> str:
    columns = ", ".join(
        f"{scaling_template.format(x=f'users.{name}::DOUBLE')} AS {name}"
        for name in _FEATURES
    )
    return f"SELECT user_id, {columns} FROM ({USER_BEHAVIOR}) AS users"


USER_MATRIX_RAW = _user_matrix_sql("{x}")

USER_MATRIX_ROBUST = _user_matrix_sql(
    """({x} - median({x}) OVER ())
       / coalesce(nullif(quantile_cont({x}, 0.75) OVER () - quantile_cont({x}, 0.25) OVER (), 0), 1)"""
)

USER_MATRIX_STANDARD = _user_matrix_sql(
    "coalesce(({x} - avg({x}) OVER ()) / nullif(stddev_pop({x}) OVER (), 0), 0)"
)
