"""Session and funnel reports. Each also registers its inputs as temp views for ad hoc SQL queries."""

from pyspark.sql import DataFrame, SparkSession

from hitloom import schemas
from hitloom.operators import funnel, reports
from hitloom.operators.sessions import session_features
from hitloom.sources.scratch import materialize
from hitloom.sources.tables import read_table, write_tables

EVENTS_VIEW = "events_processed"
SESSIONS_VIEW = "session_features"


def session_report(
    spark: SparkSession, sessions: str, output: str
) -> dict[str, DataFrame]:
    """Write summary metrics for a session table, with breakdowns by device, date, page and first event."""
    sessions_df = read_table(spark, sessions, schemas.SESSIONS)
    sessions_df.createOrReplaceTempView(SESSIONS_VIEW)
    tables = {
        "headline": lambda: reports.compute_session_metrics(sessions_df),
        "sessions_by_device": lambda: reports.compute_conversion_by(
            sessions_df, "device_type"
        ),
        "sessions_by_date": lambda: reports.count_sessions_by(
            sessions_df, "session_date"
        ),
        "top_entry_pages": lambda: reports.get_top_values(
            sessions_df, "entry_page", "page_rank"
        ),
        "top_exit_pages": lambda: reports.get_top_values(
            sessions_df, "exit_page", "page_rank"
        ),
        "top_first_events": lambda: reports.get_top_values(
            sessions_df, "first_event", "event_rank"
        ),
    }
    return write_tables(spark, tables, output)


def funnel_report(
    spark: SparkSession, events: str, output: str
) -> dict[str, DataFrame]:
    """Write the open funnel, entry and exit shares, top transitions and conversion by device."""
    events_df = read_table(spark, events, schemas.EVENTS)
    sessions_df = session_features(events_df)
    events_df.createOrReplaceTempView(EVENTS_VIEW)
    sessions_df.createOrReplaceTempView(SESSIONS_VIEW)
    session_attributes = materialize(
        sessions_df.select("first_event", "exit_page", "device_type", "converted"),
        "sessions",
    )
    tables = {
        "stage_reach": lambda: funnel.touched_funnel(events_df),
        "entry_event_share": lambda: reports.entry_event_share(session_attributes),
        "exit_page_share": lambda: reports.exit_page_share(session_attributes),
        "top_transitions": lambda: reports.top_transitions(events_df),
        "device_conversion": lambda: reports.device_conversion(session_attributes),
    }
    return write_tables(spark, tables, output)
