"""Test the report jobs' auxiliary tables and views, plus small cases with hand-computed results."""

from datetime import timedelta

import pytest

from hitloom import schemas
from hitloom.operators import audit, outliers, reports, users
from hitloom.plans import analysis, reporting
from hitloom.queries import intake_sql, navigation_sql, traffic_sql
from hitloom.queries.inputs import table_path
from hitloom.skew.heavy import find_skewed_keys
from tests import builders
from tests.builders import START, make_raw_hit, session
from tests.compare import assert_same_rows, connect_duckdb


def assert_tables_match_sql(tables, statements, input_dir):
    for name, statement in statements.items():
        assert_same_rows(
            tables[name], connect_duckdb(input_dir).sql(statement).to_arrow_table()
        )


def test_session_report_writes_breakdowns_and_registers_view(
    spark, tmp_path, small_data_dir
):
    outputs = reporting.session_report(
        spark, table_path(small_data_dir, "session_history"), str(tmp_path)
    )
    statements = {
        "sessions_by_device": """
            SELECT device_type, count(*) AS sessions, count(*) FILTER (converted) AS converted_sessions,
                avg(converted::INT) AS conversion_rate FROM session_history GROUP BY device_type""",
        "sessions_by_date": traffic_sql.SESSIONS_BY_DATE,
        "top_entry_pages": traffic_sql.TOP_ENTRY_PAGES,
        "top_exit_pages": traffic_sql.TOP_EXIT_PAGES,
        "top_first_events": traffic_sql.TOP_FIRST_EVENTS,
        "view": f"SELECT {', '.join(schemas.SESSIONS.names)} FROM session_history",
    }
    assert_tables_match_sql(
        outputs | {"view": spark.sql("SELECT * FROM session_features")},
        statements,
        small_data_dir,
    )


def test_funnel_report_writes_breakdowns_and_registers_views(
    spark, tmp_path, small_data_dir
):
    outputs = reporting.funnel_report(
        spark, table_path(small_data_dir, "processed_events"), str(tmp_path)
    )
    sessions_cte = f"WITH session_history AS ({intake_sql.BUILD_SESSIONS})"
    statements = {
        "entry_event_share": f"{sessions_cte} FROM ({traffic_sql.ENTRY_EVENT_SHARE})",
        "exit_page_share": f"{sessions_cte} FROM ({traffic_sql.EXIT_PAGE_SHARE})",
        "top_transitions": navigation_sql.TOP_TRANSITIONS,
        "device_conversion": traffic_sql.DEVICE_CONVERSION,
        "events_processed": f"SELECT {', '.join(schemas.EVENTS.names)} FROM processed_events",
        "session_features": intake_sql.BUILD_SESSIONS,
    }
    views = {
        name: spark.sql(f"SELECT * FROM {name}")
        for name in ("events_processed", "session_features")
    }
    assert_tables_match_sql(outputs | views, statements, small_data_dir)


def test_anomaly_dictionary_describes_each_feature(spark, tmp_path, small_data_dir):
    outputs = analysis.describe_features(
        spark, table_path(small_data_dir, "session_history"), str(tmp_path)
    )
    descriptions = dict(outputs["anomaly_feature_dictionary"].collect())
    assert tuple(descriptions) == outliers.FEATURES and all(descriptions.values())


def test_histogram_assigns_edge_values_to_upper_bin(spark):
    rows = (
        session(str(n), "u", event_count=count)
        for n, count in enumerate([1, 2, 3, 60, 61, 61])
    )
    non_empty_bins = reports.compute_session_histograms(
        builders.make_df(spark, rows, schemas.SESSIONS)
    ).filter("sessions > 0")
    assert sorted(
        non_empty_bins.select("metric", "bin", "bin_low", "sessions").collect()
    ) == [
        ("duration_minutes", 15, 0, 6),
        ("event_count", 0, 1, 2),
        ("event_count", 1, 3, 1),
        ("event_count", 29, 59, 3),
    ]


def test_prior_history_excludes_session_ending_at_current_start(spark, either_plan):
    spans = {"a": (0, 10), "b": (10, 20), "c": (11, 0), "d": (31, 0)}
    rows = (
        session(session_id, "u", START + timedelta(seconds=start), duration)
        for session_id, (start, duration) in spans.items()
    )
    history = users.prior_user_history(builders.make_df(spark, rows, schemas.SESSIONS))
    columns = [
        "session_id",
        "prior_session_count",
        "prior_avg_session_duration_seconds",
        "prior_return_frequency",
    ]
    actual = sorted(history.select(columns).collect())
    assert actual == [("a", 0, 0, 0), ("b", 0, 0, 0), ("c", 1, 10, 1), ("d", 3, 10, 3)]


def test_audits_detect_duplicates_out_of_order_hits_and_conflicts(spark, either_plan):
    rows = [
        *[make_raw_hit(hit_time_ms="500")] * 3,
        make_raw_hit(hit_number="2", hit_time_ms="100", page_path="/a"),
        make_raw_hit(
            hit_number="2", hit_time_ms="200", page_path="/b", device_type=None
        ),
        make_raw_hit(user_id="008"),
    ]
    raw = builders.make_df(spark, rows, schemas.RAW_HITS)
    visits = audit.visit_details(raw, find_skewed_keys(raw, audit.VISIT_KEY))
    assert audit.duplicates(visits).collect() == [(6, 2, 5, 1)]
    assert audit.hit_sequences(visits).collect() == [(2, 1, 1)]
    assert audit.shared_visit_ids(visits).collect() == [("1", 2, 6)]
    assert audit.attribute_conflicts(visits).filter(
        "conflicting_sessions > 0"
    ).collect() == [("device_type", 1, 2)]
