"""DuckDB SQL for the data quality audits of a raw export."""

from hitloom import schemas
from hitloom.queries.intake_sql import (
    CLEAN_HITS,
    CLEANING_COUNTS,
    invalid_sessions_sql,
    epoch_in_range_sql,
    number,
    source_date_sql,
    strip_sql,
)

_VISIT_KEY = "user_id, source_session_id"
_CATEGORICAL_COLUMNS = "event_type page_path event_category event_action event_label device_type platform browser"

AUDIT_COLUMN_PROFILE = " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, count(*) AS total_rows, count(*) - count({column}) AS missing_rows,
            count({column}) - count({strip_sql(column)}) AS blank_rows, count(DISTINCT {column}) AS distinct_values
        FROM raw_hits"""
    for column in schemas.RAW_COLUMNS
)

AUDIT_TOP_CATEGORIES = " UNION ALL ".join(
    f"""(SELECT '{column}' AS column_name, coalesce({column}, '<missing>') AS value, count(*) AS row_count,
            (row_number() OVER (ORDER BY row_count DESC, value))::INT AS value_rank
        FROM raw_hits WHERE (SELECT count(DISTINCT {column}) FROM raw_hits) <= 20
        GROUP BY value QUALIFY value_rank <= 10)"""
    for column in _CATEGORICAL_COLUMNS.split()
)

AUDIT_DUPLICATES = f"""
    SELECT (SELECT count(*) FROM raw_hits) AS total_rows,
        (SELECT count(*) FROM raw_hits) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_hits)) AS duplicate_rows,
        (SELECT count(*) FROM (FROM raw_hits QUALIFY count(*) OVER (PARTITION BY {_VISIT_KEY}, hit_number) > 1))
            AS duplicate_hit_rows,
        (SELECT count(*) FROM (SELECT 1 FROM (SELECT DISTINCT * FROM raw_hits)
                               GROUP BY {_VISIT_KEY}, hit_number HAVING count(*) > 1)) AS conflicting_hit_keys"""

AUDIT_SHARED_VISIT_IDS = """
    SELECT source_session_id, count(DISTINCT user_id) AS users, count(*) AS hit_rows
    FROM raw_hits GROUP BY source_session_id HAVING users > 1"""

AUDIT_ATTRIBUTE_CONFLICTS = " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, count(*) FILTER (variants > 1) AS conflicting_sessions,
            count(*) AS total_sessions
        FROM (SELECT count(DISTINCT [{column}]) AS variants FROM raw_hits GROUP BY {_VISIT_KEY})"""
    for column in (
        "session_start_epoch",
        "event_date",
        "device_type",
        "platform",
        "browser",
    )
)

_PARSED_HITS = f"SELECT *, {number('hit_number')} AS hit, {number('hit_time_ms')} AS millis FROM raw_hits"

AUDIT_HIT_SEQUENCES = f"""
    SELECT count(*) AS total_sessions, coalesce(sum(reversals), 0)::BIGINT AS decreasing_hit_time_rows,
        count(*) FILTER (revisits) AS sessions_with_repeated_pages
    FROM (
        SELECT count(*) FILTER (millis < previous) AS reversals,
            count(page_path) > count(DISTINCT page_path) AS revisits
        FROM (SELECT *, lag(millis) OVER (PARTITION BY {_VISIT_KEY} ORDER BY hit NULLS LAST, millis NULLS LAST) AS previous
              FROM ({_PARSED_HITS}))
        GROUP BY {_VISIT_KEY})"""

AUDIT_SESSION_QUANTILES = f"""
    WITH sessions AS (
        SELECT (max(millis) - min(millis)) / 1000 AS seconds, count(*)::DOUBLE AS hits
        FROM ({_PARSED_HITS}) GROUP BY {_VISIT_KEY})
""" + " UNION ALL ".join(
    f"""SELECT '{quantile_name}' AS quantile_name, quantile_cont(seconds, {probability}) AS duration_seconds,
            quantile_cont(hits, {probability}) AS event_count FROM sessions"""
    for quantile_name, probability in {
        "min": 0,
        "p50": 0.5,
        "p90": 0.9,
        "p95": 0.95,
        "p99": 0.99,
        "max": 1,
    }.items()
)

AUDIT_DATE_COVERAGE = f"""
    SELECT count(*) - count(started) AS invalid_session_starts, min(started) AS first_session_start,
        max(started) AS last_session_start, count(*) - count(source_day) AS invalid_source_dates,
        min(source_day) AS first_source_date, max(source_day) AS last_source_date,
        count(*) FILTER (NOT coalesce(happened::DATE = source_day, false)) AS date_mismatch_rows
    FROM (
        SELECT {source_date_sql("event_date")} AS source_day, {number("session_start_epoch")} AS began,
            if({epoch_in_range_sql("began")}, make_timestamp((began::DECIMAL(18, 6) * 1000000::HUGEINT)::BIGINT), NULL)
                AS started,
            if({epoch_in_range_sql("(began + millis / 1000)")}, started + to_microseconds(floor(millis * 1000)::BIGINT), NULL)
                AS happened
        FROM ({_PARSED_HITS}))"""

AUDIT_NUMERIC_RANGES = " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, min(value) AS min_value, max(value) AS max_value,
            count(*) FILTER (value < 0) AS negative_rows, count(written) - count(value) AS unparsable_rows
        FROM (SELECT {number(column)} AS value, {strip_sql(column)} AS written FROM raw_hits)"""
    for column in ("hit_number", "hit_time_ms", "transactions")
)

QUALITY_REPORT = f"""
    WITH clean AS MATERIALIZED ({CLEAN_HITS}), faults AS ({invalid_sessions_sql("clean")}),
    figures AS (
        SELECT *, 15::BIGINT AS raw_columns, (SELECT duplicate_rows FROM ({AUDIT_DUPLICATES})) AS raw_duplicate_rows,
            (SELECT count(*) FROM (SELECT DISTINCT {_VISIT_KEY} FROM raw_hits)) AS raw_sessions,
            (SELECT count(*) FROM ({AUDIT_SHARED_VISIT_IDS})) AS shared_visit_ids,
            (SELECT count(DISTINCT user_id) FROM clean) AS clean_users,
            (SELECT count(DISTINCT session_id) FROM clean) AS clean_sessions,
            (SELECT count(*) FROM faults) AS faulty_sessions,
            (SELECT count(*) FROM clean SEMI JOIN faults USING (session_id)) AS faulty_session_rows
        FROM ({CLEANING_COUNTS}))
    UNPIVOT figures ON COLUMNS(*) INTO NAME metric VALUE value"""
