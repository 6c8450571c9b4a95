"""DuckDB definitions of the traffic reports."""

from hitloom.queries.intake_sql import BUILD_SESSIONS

_CONVERSION_AGGREGATES = "count(*) FILTER (converted) AS converted_sessions, avg(converted::INT) AS conversion_rate"


def _rounded_share_sql(numerator: str, denominator: str) -> str:
    """Build SQL that rounds a ratio half-up to four decimal places using integer arithmetic."""
    return f"(20000 * {numerator} + {denominator}) // (2 * {denominator}) / 1e4"


def _top_ten_sql(column: str, rank_col: str) -> str:
    return f"""
        SELECT {column}, count(*) AS sessions, (row_number() OVER (ORDER BY sessions DESC, {column}))::INT AS {rank_col}
        FROM session_history WHERE {column} IS NOT NULL GROUP BY {column} QUALIFY {rank_col} <= 10"""


SESSION_METRICS_REPORT = f"""
    SELECT count(*) AS total_sessions, avg(session_duration_seconds) AS average_duration_seconds,
        median(session_duration_seconds) AS median_duration_seconds, avg(event_count) AS average_events_per_session,
        avg(navigation_depth) AS average_page_hits_per_session, {_CONVERSION_AGGREGATES}
    FROM session_history"""

SESSION_OVERVIEW = f"""
    SELECT (SELECT count(*) FROM processed_events) AS events,
        (SELECT count(DISTINCT user_id) FROM processed_events) AS users, count(*) AS sessions, {_CONVERSION_AGGREGATES},
        median(session_duration_seconds) AS median_duration_seconds,
        median(event_count) AS median_events_per_session, median(unique_page_count) AS median_unique_pages
    FROM ({BUILD_SESSIONS})"""

DEVICE_CONVERSION = f"""
    SELECT device_type, count(*) AS sessions, count(*) FILTER (converted) AS converted_sessions,
        {_rounded_share_sql("converted_sessions", "sessions")} AS conversion_rate
    FROM ({BUILD_SESSIONS}) GROUP BY device_type"""

DEVICE_OVERVIEW = f"""
    SELECT device_type, count(*) AS sessions, {_CONVERSION_AGGREGATES},
        median(session_duration_seconds) AS median_duration_seconds
    FROM session_history GROUP BY device_type"""

DEVICE_BEHAVIOR = """
    SELECT device_type, count(*) AS sessions, avg(converted::INT) AS conversion_rate,
        avg(event_count) AS avg_event_count, avg(navigation_depth) AS avg_navigation_depth,
        avg(return_frequency) AS avg_return_frequency
    FROM session_history
    JOIN (SELECT user_id, count(*) / count(DISTINCT session_start::DATE) AS return_frequency
          FROM session_history GROUP BY user_id) USING (user_id)
    GROUP BY device_type"""

TIME_OF_DAY_CONVERSION = """
    SELECT time_of_day, count(*) AS sessions, avg(converted::INT) AS conversion_rate
    FROM session_history GROUP BY time_of_day"""

SESSIONS_BY_DATE = "SELECT session_date, count(*) AS sessions FROM session_history GROUP BY session_date"

SESSIONS_BY_HOUR = """
    SELECT hour, count(session_id) AS sessions
    FROM range(24) AS hours(hour) LEFT JOIN session_history USING (hour) GROUP BY hour"""

TOP_ENTRY_PAGES = _top_ten_sql("entry_page", "page_rank")

TOP_EXIT_PAGES = _top_ten_sql("exit_page", "page_rank")

TOP_FIRST_EVENTS = _top_ten_sql("first_event", "event_rank")

_SHARE_OF_SESSIONS = _rounded_share_sql(
    "sessions", "(SELECT count(*) FROM session_history)"
)

EXIT_PAGE_SHARE = f"SELECT exit_page, sessions, {_SHARE_OF_SESSIONS} AS share_of_sessions FROM ({TOP_EXIT_PAGES})"

ENTRY_EVENT_SHARE = f"""
    SELECT *, {_SHARE_OF_SESSIONS} AS share_of_sessions
    FROM (SELECT first_event, count(*) AS sessions FROM session_history GROUP BY first_event)"""

SESSION_HISTOGRAMS = """
    WITH measured AS (
        SELECT 'duration_minutes' AS metric, session_duration_seconds / 60 AS value FROM session_history
        UNION ALL SELECT 'event_count', event_count FROM session_history),
    ranges AS (
        SELECT metric, quantile_cont(value, 0.99) AS cap, if(cap = min(value), cap - 0.5, min(value)) AS low,
            if(cap = min(value), cap + 0.5, cap) AS high
        FROM measured GROUP BY metric),
    bins AS (
        SELECT metric, cap, bin::INT AS bin, low + (high - low) * bin / 30 AS bin_low,
            low + (high - low) * (bin + 1) / 30 AS bin_high
        FROM (SELECT *, unnest(range(30)) AS bin FROM ranges))
    SELECT metric, bin, bin_low, bin_high,
        count(*) FILTER (least(value, cap) >= bin_low AND (least(value, cap) < bin_high OR bin = 29)) AS sessions
    FROM bins JOIN measured USING (metric) GROUP BY ALL"""
