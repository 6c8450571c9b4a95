"""DuckDB SQL for the final state of the streaming tables that have no batch equivalent."""

from hitloom.queries.intake_sql import BUILD_SESSIONS
from hitloom.queries.navigation_sql import FUNNEL_STAGE_FLAGS, GATED_COUNTS
from hitloom.queries.unusual_sql import robust_z_scores_sql

STREAM_FUNNEL = f"""
    SELECT source_event_date, {GATED_COUNTS}
    FROM ({FUNNEL_STAGE_FLAGS})
    JOIN (SELECT session_id, arg_min(source_event_date, hit_number) AS source_event_date
          FROM processed_events GROUP BY session_id) USING (session_id)
    GROUP BY source_event_date"""

STREAM_HOURLY_TRAFFIC = """
    SELECT date_trunc('hour', event_timestamp) AS hour_start, device_type, count(*) AS hits,
        count(*) FILTER (event_type = 'PAGE') AS page_hits, count(DISTINCT session_id) AS sessions,
        count(DISTINCT user_id) AS users
    FROM processed_events GROUP BY ALL"""

STREAM_OUTLIER_ALERTS = f"""
    SELECT session_id, user_id, event_count::BIGINT AS event_count, robust_z_max, feature_count_flagged
    FROM ({robust_z_scores_sql(f"({BUILD_SESSIONS})")}) WHERE statistical_outlier"""
