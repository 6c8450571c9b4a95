"""DuckDB SQL for the ingestion queries, plus SQL fragments shared with other query modules."""

from hitloom import schemas

RAW_COLUMNS = ", ".join(schemas.RAW_COLUMNS)
_EVENT_COLUMNS = ", ".join(schemas.EVENTS.names)
_CONSTANT_COLUMNS = (
    "user_id",
    "source_session_id",
    "session_start_timestamp",
    "source_event_date",
    "device_type",
    "platform",
    "browser",
)
_CHECKS = (
    "missing_session_id",
    "duplicate_hit_number",
    "decreasing_timestamp",
    *(f"conflicting_{column}" for column in _CONSTANT_COLUMNS),
)


def strip_sql(column: str) -> str:
    """Return SQL that trims leading and trailing Unicode whitespace and converts empty strings to null."""
    return rf"nullif(regexp_replace({column}, '^[\pZ\x09-\x0d\x85]+|[\pZ\x09-\x0d\x85]+$', '', 'g'), '')"


def number(column: str) -> str:
    """Return SQL that parses a decimal string as a double, yielding null for any other string."""
    decimal_pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    return f"if(regexp_full_match({strip_sql(column)}, '{decimal_pattern}'), try_cast({strip_sql(column)} AS DOUBLE), NULL)"


def source_date_sql(column: str) -> str:
    """Return SQL that parses a YYYYMMDD date, yielding null if it is invalid or outside the supported years."""
    trimmed = strip_sql(column)
    return rf"""if(regexp_full_match({trimmed}, '\d{{8}}') AND {trimmed}[:4] BETWEEN '1678' AND '2261',
                   try_strptime({trimmed}, '%Y%m%d')::DATE, NULL)"""


def epoch_in_range_sql(epoch_seconds: str) -> str:
    """Return a SQL predicate that checks whether epoch seconds fall within the supported years."""
    return f"({epoch_seconds} >= epoch(DATE '1678-01-01') AND {epoch_seconds} < epoch(DATE '2262-01-01'))"


def _calendar_columns_sql(timestamp: str) -> str:
    return f"""
        hour({timestamp}) AS hour, isodow({timestamp}) - 1 AS day_of_week, weekofyear({timestamp}) AS week,
        month({timestamp}) AS month, isodow({timestamp}) >= 6 AS is_weekend,
        CASE WHEN hour({timestamp}) < 6 THEN 'night' WHEN hour({timestamp}) < 12 THEN 'morning'
             WHEN hour({timestamp}) < 17 THEN 'afternoon' WHEN hour({timestamp}) < 21 THEN 'evening'
             ELSE 'late night' END AS time_of_day"""


def validated_hits_sql(raw_hits: str) -> str:
    """Return SQL that adds parsed values and rejection reasons to raw hits."""

    def is_integer_sql(column: str) -> str:
        return (
            f"coalesce({column} = floor({column}) AND abs({column}) < 2 ** 63, false)"
        )

    return f"""
        SELECT *, concat_ws(',',
            if({strip_sql("user_id")} IS NULL OR {strip_sql("source_session_id")} IS NULL, 'missing_id', NULL),
            if(source_day IS NULL, 'bad_date', NULL),
            if(good_start, NULL, 'bad_start'),
            if({is_integer_sql("hit")} AND hit >= 1, NULL, 'bad_hit_number'),
            if(good_offset, NULL, 'bad_offset'),
            if(good_start AND good_offset AND NOT {epoch_in_range_sql("(began + millis / 1000)")}, 'bad_event_time', NULL),
            if({strip_sql("event_type")} IS NULL, 'missing_type', NULL),
            if(orders IS NULL OR ({is_integer_sql("orders")} AND orders >= 0), NULL, 'bad_transactions')) AS reasons
        FROM (
            SELECT *, {source_date_sql("event_date")} AS source_day, {number("session_start_epoch")} AS began,
                {number("hit_number")} AS hit, {number("hit_time_ms")} AS millis,
                {number("transactions")} AS orders,
                {is_integer_sql("began")} AND {epoch_in_range_sql("began")} AS good_start,
                {is_integer_sql("millis")} AND millis >= 0 AS good_offset
            FROM {raw_hits})"""


def _typed_hits_sql(raw_hits: str, extra_columns: str = "") -> str:
    string_columns = "user_id source_session_id page_path event_category event_action event_label device_type platform browser"
    return f"""
        SELECT *, user_id || ':' || source_session_id AS session_id,
            strftime(event_timestamp, '%Y-%m-%d') AS event_date, coalesce(event_action, event_type) AS event_name,
            {_calendar_columns_sql("event_timestamp")}
        FROM (
            SELECT {", ".join(f"{strip_sql(column)} AS {column}" for column in string_columns.split())},
                upper({strip_sql("event_type")}) AS event_type, hit::BIGINT AS hit_number,
                millis::BIGINT AS hit_time_ms, orders::BIGINT AS transactions,
                strftime(source_day, '%Y-%m-%d') AS source_event_date,
                make_timestamp(began::BIGINT * 1000000) AS session_start_timestamp,
                make_timestamp(began::BIGINT * 1000000 + millis::BIGINT * 1000) AS event_timestamp {extra_columns}
            FROM ({validated_hits_sql(raw_hits)}) AS original WHERE reasons = '')"""


def sessions_sql(events: str) -> str:
    """Return SQL that aggregates cleaned hits into one row per session."""

    def first_non_null_sql(column: str, direction: str = "ASC") -> str:
        return f"first({column} ORDER BY hit_number {direction}) FILTER ({column} IS NOT NULL)"

    return f"""
        SELECT *, session_start::DATE AS session_date, {_calendar_columns_sql("session_start")}
        FROM (
            SELECT session_id, {first_non_null_sql("user_id")} AS user_id, {first_non_null_sql("source_session_id")} AS source_session_id,
                min(event_timestamp) AS session_start, max(event_timestamp) AS session_end,
                count(*) AS event_count, count(DISTINCT event_name) AS unique_event_count,
                count(DISTINCT page_path) AS unique_page_count, count(DISTINCT event_action) AS unique_action_count,
                count(*) FILTER (event_type = 'PAGE') AS navigation_depth,
                count(event_action) - count(DISTINCT event_action) AS repeated_action_count,
                {first_non_null_sql("event_name")} AS first_event, {first_non_null_sql("event_name", "DESC")} AS last_event,
                {first_non_null_sql("device_type")} AS device_type, {first_non_null_sql("platform")} AS platform, {first_non_null_sql("browser")} AS browser,
                coalesce(max(transactions), 0) AS transaction_count,
                {first_non_null_sql("page_path")} AS entry_page, {first_non_null_sql("page_path", "DESC")} AS exit_page,
                transaction_count > 0 AS converted,
                (epoch_us(session_end) - epoch_us(session_start)) / 1e6 AS session_duration_seconds,
                event_count / nullif(session_duration_seconds / 60, 0) AS events_per_minute
            FROM {events} GROUP BY session_id)"""


def invalid_sessions_sql(events: str) -> str:
    """Return SQL that finds the sessions in cleaned hits that fail an integrity check."""
    conflict_checks = (
        f"(count(DISTINCT [{column}]) > 1)::BIGINT AS conflicting_{column}"
        for column in _CONSTANT_COLUMNS
    )
    return f"""
        SELECT *, concat_ws(',', {", ".join(f"if({check} > 0, '{check}', NULL)" for check in _CHECKS)}) AS reasons
        FROM (
            SELECT session_id, count(*) FILTER (session_id IS NULL) AS missing_session_id,
                count(*) FILTER (claims > 1) AS duplicate_hit_number,
                count(*) FILTER (event_timestamp < previous) AS decreasing_timestamp, {", ".join(conflict_checks)}
            FROM (
                SELECT *, count(*) OVER (PARTITION BY session_id, hit_number) AS claims,
                    lag(event_timestamp) OVER (PARTITION BY session_id ORDER BY hit_number, event_timestamp) AS previous
                FROM {events})
            GROUP BY session_id)
        WHERE reasons <> ''"""


EXPORT_VISIT_HITS = """
    SELECT full_visitor_id AS user_id, visit_id::VARCHAR AS source_session_id, visit_date AS event_date,
        visit_start_time AS session_start_epoch, hit.hit_number, hit.hit_type AS event_type, hit.page.page_path,
        hit.event_info.event_category, hit.event_info.event_action, hit.event_info.event_label,
        hit.hit_time AS hit_time_ms, device.device_category AS device_type, device.operating_system AS platform,
        device.browser, totals.transactions
    FROM (SELECT * EXCLUDE (hits), unnest(hits) AS hit FROM visits)"""

_CSV_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",]*'
_PARSED_LINES = f"""
    SELECT *, if(regexp_full_match(closed, '(?:(?:{_CSV_FIELD_PATTERN}),)*'),
        [if(field[1] = '"', replace(field[2:-2], '""', '"'), field)
         FOR field IN regexp_extract_all(closed, '({_CSV_FIELD_PATTERN}),', 1)], NULL) AS fields
    FROM (SELECT *, if(line_no = 1 AND line_text[1] = chr(65279), line_text[2:], line_text) || ',' AS closed
          FROM export_lines)"""


def _missing_columns_sql(expected_columns: tuple[str, ...]) -> str:
    missing_columns = f"[name FOR name IN {sorted(expected_columns)} IF NOT list_contains(names, name)]"
    return f"coalesce(array_to_string({missing_columns}, ','), '')"


_FILES = f"""
    SELECT *, {_missing_columns_sql(schemas.REQUIRED_RAW_COLUMNS)} AS missing_required,
        {_missing_columns_sql(schemas.OPTIONAL_RAW_COLUMNS)} AS missing_optional,
        CASE WHEN file_name LIKE '.%' OR file_name NOT LIKE '%.csv' THEN 'ignored'
             WHEN missing_required <> '' THEN 'refused' ELSE 'accepted' END AS status
    FROM (SELECT file_name, coalesce(any_value(fields) FILTER (line_no = 1), []) AS names,
              count(*) FILTER (line_no > 1 AND line_text <> '') AS data_lines
          FROM ({_PARSED_LINES}) GROUP BY file_name)"""
_RECORDS = f"""
    SELECT * FROM ({_PARSED_LINES}) JOIN ({_FILES}) USING (file_name)
    WHERE status = 'accepted' AND line_no > 1 AND line_text <> ''"""

CHECK_EXPORT_HEADERS = f"SELECT file_name, status, missing_required, missing_optional, data_lines FROM ({_FILES})"

READ_EXPORT_FILES = f"""
    SELECT file_name, line_no,
        {", ".join(f"nullif(fields[list_position(names, '{column}')], '') AS {column}" for column in schemas.RAW_COLUMNS)}
    FROM ({_RECORDS}) WHERE len(fields) <= len(names)"""

MALFORMED_EXPORT_LINES = f"""
    SELECT file_name, line_no, line_text, if(fields IS NULL, 'bad_quoting', 'too_many_fields') AS reason
    FROM ({_RECORDS}) WHERE fields IS NULL OR len(fields) > len(names)"""

CLEAN_HITS = f"SELECT DISTINCT {_EVENT_COLUMNS} FROM ({_typed_hits_sql('raw_hits')})"

LOAD_LANDING_FOLDER = f"""
    WITH valid AS MATERIALIZED (
        SELECT *, row_number() OVER (PARTITION BY {_EVENT_COLUMNS} ORDER BY file_name, line_no) AS copy
        FROM ({_typed_hits_sql(f"({READ_EXPORT_FILES})", ", file_name, line_no")})),
    faulty AS ({invalid_sessions_sql("(FROM valid WHERE copy = 1)")}),
    fates AS (
        SELECT file_name, 'malformed' AS fate FROM ({MALFORMED_EXPORT_LINES})
        UNION ALL SELECT file_name, 'invalid' FROM ({validated_hits_sql(f"({READ_EXPORT_FILES})")}) WHERE reasons <> ''
        UNION ALL SELECT file_name, CASE WHEN copy > 1 THEN 'copy' WHEN reasons <> '' THEN 'faulty' ELSE 'written' END
            FROM valid LEFT JOIN faulty USING (session_id))
    SELECT file_name, status, data_lines, if(status = 'accepted', 0, data_lines) AS unread_lines,
        count(*) FILTER (fate = 'malformed') AS malformed_lines, count(*) FILTER (fate = 'invalid') AS invalid_rows,
        count(*) FILTER (fate = 'copy') AS duplicates_removed, count(*) FILTER (fate = 'faulty') AS faulty_session_rows,
        count(*) FILTER (fate = 'written') AS written_events
    FROM ({_FILES}) LEFT JOIN fates USING (file_name) GROUP BY ALL"""

REJECTED_HITS = f"SELECT {RAW_COLUMNS}, reasons FROM ({validated_hits_sql('raw_hits')}) WHERE reasons <> ''"

CLEANING_COUNTS = f"""
    SELECT raw_rows, invalid_rows, raw_rows - invalid_rows - clean_rows AS duplicates_removed, clean_rows
    FROM (SELECT (SELECT count(*) FROM raw_hits) AS raw_rows, (SELECT count(*) FROM ({REJECTED_HITS})) AS invalid_rows,
              (SELECT count(*) FROM ({CLEAN_HITS})) AS clean_rows)"""

FAULTY_SESSIONS = invalid_sessions_sql(f"({CLEAN_HITS})")

SESSION_INTEGRITY_CHECKS = f"""
    UNPIVOT (SELECT {", ".join(f"coalesce(sum({check}), 0)::BIGINT AS {check}" for check in _CHECKS)}
             FROM ({FAULTY_SESSIONS}))
    ON COLUMNS(*) INTO NAME check_name VALUE violations"""

VALID_HITS = f"""
    WITH clean AS MATERIALIZED ({CLEAN_HITS})
    SELECT * FROM clean ANTI JOIN ({invalid_sessions_sql("clean")}) USING (session_id)"""

PREPROCESS_EXPORT = sessions_sql(f"({VALID_HITS})")

BUILD_SESSIONS = sessions_sql("processed_events")

PUBLISH_EVENT_PARTITIONS = """
    SELECT event_date, count(*) AS events, count(DISTINCT session_id) AS sessions, count(DISTINCT user_id) AS users,
        min(event_timestamp) AS first_hit, max(event_timestamp) AS last_hit, count(DISTINCT event_label) AS labels
    FROM processed_events GROUP BY event_date"""

_LATE_HIT_CTES = f"""
    WITH delivered AS MATERIALIZED ({_typed_hits_sql("late_hits", ", delivered_at, original")}),
    versions AS (
        SELECT *, count(*) OVER (PARTITION BY session_id, hit_number, delivered_at) AS rivals
        FROM (SELECT DISTINCT {_EVENT_COLUMNS}, delivered_at FROM delivered)),
    winners AS (
        SELECT {_EVENT_COLUMNS} FROM versions WHERE rivals = 1
        QUALIFY delivered_at = max(delivered_at) OVER (PARTITION BY session_id, hit_number)),
    merged AS (
        SELECT {_EVENT_COLUMNS} FROM processed_events ANTI JOIN winners USING (session_id, hit_number)
        UNION ALL SELECT * FROM winners)"""

MERGE_LATE_HITS = f"{_LATE_HIT_CTES} SELECT * FROM merged"

REFUSED_LATE_HITS = f"""{_LATE_HIT_CTES}
    SELECT {RAW_COLUMNS}, delivered_at, reasons FROM ({validated_hits_sql("late_hits")}) WHERE reasons <> ''
    UNION ALL
    SELECT {RAW_COLUMNS}, delivered_at, 'ambiguous_version'
    FROM (SELECT unnest(original) FROM delivered
          SEMI JOIN (FROM versions WHERE rivals > 1) USING (session_id, hit_number, delivered_at))"""

REFRESH_SESSIONS = f"""{_LATE_HIT_CTES},
    stored AS ({BUILD_SESSIONS}),
    touched AS (FROM merged SEMI JOIN winners USING (session_id)),
    rebuilt AS (FROM ({sessions_sql("touched")}) ANTI JOIN ({invalid_sessions_sql("touched")}) USING (session_id))
    SELECT *, if(session_id IN (SELECT session_id FROM stored), 'updated', 'inserted') AS refresh_status FROM rebuilt
    UNION ALL
    SELECT *, if(session_id IN (SELECT session_id FROM winners), 'held', 'untouched')
    FROM stored ANTI JOIN rebuilt USING (session_id)"""
