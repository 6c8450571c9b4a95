"""DuckDB SQL for the modeling table and model evaluation queries."""

from hitloom.queries.intake_sql import BUILD_SESSIONS
from hitloom.queries.visitors_sql import PRIOR_USER_HISTORY, USER_BEHAVIOR

_HISTORY_FEATURES = (
    "session_count",
    "avg_session_duration_seconds",
    "events_per_session",
    "avg_navigation_depth",
    "avg_unique_event_count",
    "return_frequency",
    "repeated_action_frequency",
)


def _modeling_table_sql(
    history_sql: str, key: str, history_prefix: str, sessions: str = "session_history"
) -> str:
    categorical_columns = (
        "device_type",
        "platform",
        "browser",
        "entry_page",
        "exit_page",
    )
    return f"""
        SELECT session_id AS entity_id, event_count, unique_event_count, unique_page_count, unique_action_count,
            navigation_depth, repeated_action_count,
            {", ".join(f"coalesce({column}, 'unknown') AS {column}" for column in categorical_columns)},
            session_duration_seconds, coalesce(events_per_minute, 0) AS events_per_minute, hour, day_of_week,
            is_weekend, time_of_day, {", ".join(f"coalesce({history_prefix}{column}, 0) AS {column}" for column in _HISTORY_FEATURES)},
            converted::INT AS target
        FROM {sessions} LEFT JOIN ({history_sql}) USING ({key})"""


MODELING_DATASET = _modeling_table_sql(USER_BEHAVIOR, "user_id", "")

MODELING_DATASET_AS_OF = _modeling_table_sql(PRIOR_USER_HISTORY, "session_id", "prior_")

MODELING_DATASET_FROM_PROFILES = _modeling_table_sql(
    USER_BEHAVIOR, "user_id", "", f"({BUILD_SESSIONS})"
)

TARGET_RATE = "SELECT count(*) AS sessions, avg(converted::INT) AS conversion_rate FROM session_history"

_CURVES = """
    SELECT *, true_positives / (true_positives + false_positives) AS precision,
        coalesce(true_positives / nullif(positives, 0), 0) AS recall,
        2 * true_positives / (true_positives + false_positives + positives) AS f1
    FROM (
        SELECT DISTINCT model, split, predicted_probability AS threshold,
            count(*) FILTER (target = 1) OVER falling AS true_positives,
            count(*) FILTER (target <> 1) OVER falling AS false_positives,
            count(*) FILTER (target = 1) OVER (PARTITION BY model, split) AS positives
        FROM score_log WINDOW falling AS (PARTITION BY model, split ORDER BY predicted_probability DESC))"""

PRECISION_RECALL_CURVE = (
    f"SELECT * EXCLUDE (split, positives) FROM ({_CURVES}) WHERE split = 'validation'"
)

BEST_THRESHOLD = f"""
    SELECT model, coalesce(threshold, 0.5) AS threshold, coalesce(f1, 0) AS f1,
        coalesce(precision, 0) AS precision, coalesce(recall, 0) AS recall
    FROM (SELECT DISTINCT model FROM score_log)
    LEFT JOIN (FROM ({PRECISION_RECALL_CURVE})
               QUALIFY row_number() OVER (PARTITION BY model ORDER BY f1 DESC, threshold) = 1) USING (model)"""

MODEL_METRICS = f"""
    WITH confusion AS (
        SELECT model, split, threshold, count(*) FILTER (target = 1) AS p, count(*) FILTER (target <> 1) AS n,
            count(*) FILTER (target = 1 AND predicted_probability >= threshold) AS tp,
            count(*) FILTER (target <> 1 AND predicted_probability >= threshold) AS fp,
            sum(midrank) FILTER (target = 1) AS rank_sum
        FROM (SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS midrank FROM score_log
              WINDOW rising AS (PARTITION BY model, split ORDER BY predicted_probability))
        JOIN ({BEST_THRESHOLD}) USING (model)
        WHERE split IN ('validation', 'test') GROUP BY ALL),
    steps AS (
        SELECT model, split, sum(gain * precision) AS average_precision
        FROM (SELECT *, recall - lag(recall, 1, 0) OVER (PARTITION BY model, split ORDER BY threshold DESC) AS gain
              FROM ({_CURVES}))
        GROUP BY ALL)
    SELECT model, split, threshold, (rank_sum - p * (p + 1) / 2) / nullif(p * n, 0) AS roc_auc, average_precision,
        coalesce(2 * tp / nullif(tp + fp + p, 0), 0) AS f1, coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
        coalesce(tp / nullif(p, 0), 0) AS recall,
        list_avg([tp / nullif(p, 0), (n - fp) / nullif(n, 0)]) AS balanced_accuracy
    FROM confusion JOIN steps USING (model, split)"""

PREDICTION_ERRORS = f"""
    SELECT score_log.*, (predicted_probability >= threshold)::INT AS predicted_label,
        if(target = 1, 'false_negative', 'false_positive') AS error_type
    FROM score_log
    JOIN (SELECT model, threshold FROM ({MODEL_METRICS}) WHERE split = 'validation'
          ORDER BY round(average_precision, 12) DESC, model LIMIT 1) USING (model)
    WHERE (target = 1) <> (predicted_probability >= threshold)"""
