"""Ingestion queries that transform nested visits and export files into cleaned events and sessions."""

from pyspark.sql import DataFrame, SparkSession

from hitloom.operators import cleaning, integrity, landing, late
from hitloom.operators.screening import find_invalid_export_sessions
from hitloom.plans import ingest, preprocess, updates
from hitloom.queries.inputs import new_output_dir, table, table_path
from hitloom.sources import files


def export_visit_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten nested visits into the CSV hit export and read it back."""
    visits_path = table_path(data_dir, "visits")
    return ingest.export_visits(spark, visits_path, new_output_dir(spark))["hits"]


def check_export_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status and missing columns of each file in the landing directory."""
    return landing.header_report(
        landing.check_headers(table(spark, data_dir, "export_lines"))
    )


def read_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the well-formed records of all accepted export files, with their fields as strings."""
    lines_path = table_path(data_dir, "export_lines")
    return ingest.load_exports(spark, lines_path, new_output_dir(spark))["raw_hits"]


def malformed_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the malformed lines of accepted export files, with file name, line number and reason."""
    lines_path = table_path(data_dir, "export_lines")
    return ingest.load_exports(spark, lines_path, new_output_dir(spark))[
        "malformed_lines"
    ]


def load_landing_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export files into event and session tables, and return the per-file reconciliation of data lines."""
    lines_path = table_path(data_dir, "export_lines")
    return preprocess.load_landing_folder(spark, lines_path, new_output_dir(spark))[
        "file_account"
    ]


def clean_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid, deduplicated hits with typed columns, session ID, UTC timestamps and calendar fields."""
    export_path = table_path(data_dir, "raw_hits")
    return preprocess.clean_export(spark, export_path, new_output_dir(spark))[
        "clean_hits"
    ].drop("copies")


def cleaning_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows that cleaning rejects, drops as duplicates and retains."""
    raw = table(spark, data_dir, "raw_hits")
    return cleaning.cleaning_counts(raw, cleaning.clean_and_deduplicate_hits(raw))


def rejected_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invalid raw hit with its original values and all rejection reasons."""
    export_path = table_path(data_dir, "raw_hits")
    return preprocess.quarantine_export(spark, export_path, new_output_dir(spark))[
        "rejected_hits"
    ]


def session_integrity_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the violations of each session integrity check in the cleaned hits."""
    return integrity.count_violations(faulty_sessions(spark, data_dir))


def faulty_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sessions quarantined from the cleaned hits, with their failed integrity checks."""
    return find_invalid_export_sessions(table(spark, data_dir, "raw_hits"))


def preprocess_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full preprocessing job on the raw hits and return the session table."""
    export_path = table_path(data_dir, "raw_hits")
    return preprocess.preprocess(spark, export_path, new_output_dir(spark))["sessions"]


def build_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stored events into one row of features per session."""
    events_path = table_path(data_dir, "processed_events")
    return preprocess.build_sessions(spark, events_path, new_output_dir(spark))[
        "sessions"
    ]


def publish_event_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the events to CSV, publish them partitioned by UTC date, and return the daily summary."""
    output = new_output_dir(spark)
    ingest.hand_over_events(spark, table_path(data_dir, "processed_events"), output)
    return ingest.publish_events(spark, files.join(output, "events.csv"), output)[
        "event_days"
    ]


def merge_late_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored events after upserting all late and corrected hits."""
    events_path = table_path(data_dir, "processed_events")
    late_hits_path = table_path(data_dir, "late_hits")
    return updates.merge_late_hits(
        spark, events_path, late_hits_path, new_output_dir(spark)
    )["merged_events"]


def refused_late_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the late hits rejected as invalid or ambiguous, with their rejection reasons."""
    return late.resolve_deliveries(table(spark, data_dir, "late_hits")).refused


def refresh_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the session table after merging late hits, with the refresh status of each row."""
    events_path = table_path(data_dir, "processed_events")
    late_hits_path = table_path(data_dir, "late_hits")
    written = updates.refresh_sessions(
        spark, events_path, late_hits_path, new_output_dir(spark)
    )
    return late.with_refresh_status(
        written["refreshed_sessions"], written["refresh_log"]
    )
