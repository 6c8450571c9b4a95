"""DuckDB reference SQL for the table row counts after a full pipeline run."""

from hitloom.queries.intake_sql import VALID_HITS
from hitloom.queries.navigation_sql import sequences_sql, transitions_sql

RUN_ALL_STAGES = f"""
    WITH sound AS MATERIALIZED ({VALID_HITS}),
    sizes AS (
        SELECT count(*) AS events, count(DISTINCT session_id) AS sessions, sessions AS journeys,
            (SELECT count(*) FROM ({transitions_sql("sound")})) AS transitions,
            (SELECT count(*) FROM (SELECT 1 FROM ({sequences_sql("sound")})
                                   GROUP BY journey_text, journey_length HAVING count(*) >= 5)) AS patterns,
            4::BIGINT AS funnel, count(DISTINCT user_id) AS user_features, sessions AS anomaly_scores,
            sessions AS modeling_table, 3::BIGINT AS model_comparison
        FROM sound)
    UNPIVOT sizes ON COLUMNS(*) INTO NAME table_name VALUE row_count"""
