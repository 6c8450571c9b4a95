"""DuckDB definitions of the statistical outlier queries."""

_FEATURES = (
    "session_duration_seconds",
    "event_count",
    "navigation_depth",
    "unique_action_count",
    "repeated_action_count",
    "events_per_minute",
)


def _features_sql(sessions_relation: str) -> str:
    feature_exprs = ", ".join(
        f"coalesce({name}, 0)::DOUBLE AS {name}" for name in _FEATURES
    )
    return f"SELECT session_id, user_id, {feature_exprs} FROM {sessions_relation}"


ANOMALY_FEATURES = _features_sql("session_history")


def robust_z_scores_sql(sessions_relation: str) -> str:
    """Build SQL for session features and their robust z-scores, using the session history as the baseline."""

    def z_score_sql(name: str) -> str:
        median_sql = f"(SELECT median({name}) FROM past)"
        mad_sql = f"(SELECT nullif(median(abs({name} - {median_sql})), 0) FROM past)"
        return f"coalesce(0.6745 * ({name} - {median_sql}) / {mad_sql}, 0) AS {name}_robust_z"

    abs_z_scores = [f"abs({name}_robust_z)" for name in _FEATURES]
    return f"""
        WITH past AS ({ANOMALY_FEATURES})
        SELECT *, greatest({", ".join(abs_z_scores)}) AS robust_z_max,
            {" + ".join(f"({abs_z} > 3.5)::BIGINT" for abs_z in abs_z_scores)} AS feature_count_flagged,
            robust_z_max > 3.5 AS statistical_outlier
        FROM (SELECT *, {", ".join(map(z_score_sql, _FEATURES))} FROM ({_features_sql(sessions_relation)}))"""


FEATURE_DISTRIBUTIONS = f"""
    SELECT feature, round(COLUMNS(* EXCLUDE (feature))::VARCHAR::DECIMAL(38, 20), 4)::DOUBLE
    FROM (
        SELECT feature, avg(value) AS mean, median(value) AS median, stddev_samp(value) AS std, min(value) AS min,
            max(value) AS max, quantile_cont(value, 0.01) AS quantile_01, quantile_cont(value, 0.05) AS quantile_05,
            quantile_cont(value, 0.95) AS quantile_95, quantile_cont(value, 0.99) AS quantile_99,
            quantile_95 - quantile_05 AS iqr
        FROM (UNPIVOT ({ANOMALY_FEATURES}) ON {", ".join(_FEATURES)} INTO NAME feature VALUE value)
        GROUP BY feature)"""

ROBUST_Z_SCORES = f"SELECT * EXCLUDE ({', '.join(_FEATURES)}) FROM ({robust_z_scores_sql('session_history')})"

OUTLIER_USERS = f"""
    SELECT *, row_number() OVER (ORDER BY outlier_sessions DESC, outlier_events DESC, user_id) AS review_rank
    FROM (
        SELECT user_id, count(*) AS sessions, count(*) FILTER (statistical_outlier) AS outlier_sessions,
            outlier_sessions / sessions AS outlier_share,
            (sum(event_count) FILTER (statistical_outlier))::BIGINT AS outlier_events,
            max(robust_z_max) AS max_robust_z
        FROM ({robust_z_scores_sql("session_history")}) GROUP BY user_id HAVING outlier_sessions > 0)"""
