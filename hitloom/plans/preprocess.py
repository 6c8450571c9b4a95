"""Jobs that transform a raw export into events, sessions and a data quality report."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hitloom import schemas
from hitloom.concurrency import ensure_parallelism, run_concurrently
from hitloom.operators import cleaning, integrity, landing, quality
from hitloom.operators.screening import ScreenedHits, find_skewed_sessions, judged_hits
from hitloom.operators.sessions import session_features
from hitloom.plans.ingest import load_exports
from hitloom.sources import delimited, files
from hitloom.sources.scratch import materialize
from hitloom.sources.tables import (
    read_export,
    read_table,
    write_partitions,
    write_table,
    write_tables,
)


def clean_export(spark: SparkSession, export: str, output: str) -> dict[str, DataFrame]:
    """Write an export's valid, deduplicated hits and its row count reconciliation."""
    raw, _ = read_export(spark, export)
    clean = write_table(
        cleaning.clean_and_deduplicate_hits(raw), files.join(output, "clean_hits")
    )
    counts = cleaning.cleaning_counts(raw, clean)
    return {"clean_hits": clean} | write_tables(
        spark, {"cleaning_counts": counts}, output
    )


def quarantine_export(
    spark: SparkSession, export: str, output: str
) -> dict[str, DataFrame]:
    """Write an export's invalid rows with their rejection reasons, so they can be fixed upstream."""
    raw, _ = read_export(spark, export)
    return write_tables(spark, {"rejected_hits": cleaning.rejected_hits(raw)}, output)


def _audit_and_validate(
    spark: SparkSession, export: str
) -> tuple[DataFrame, quality.AuditResult, ScreenedHits]:
    raw, path = read_export(spark, export)
    if delimited.is_csv(path):
        # The audits scan the export many times, so parse it once into a columnar, splittable format.
        raw = materialize(raw, "raw-hits")
    is_skewed = find_skewed_sessions(raw)
    tasks = {
        "audit": lambda: quality.audit_export(raw, path, is_skewed),
        "screen": lambda: ScreenedHits(
            materialize(judged_hits(ensure_parallelism(raw), is_skewed), "clean-hits")
        ),
    }
    return raw, *run_concurrently(spark, tasks).values()


def _write_quality_report(
    raw: DataFrame, audit: quality.AuditResult, validated: ScreenedHits, output: str
) -> DataFrame:
    findings = quality.prepend_summary(
        audit.findings + quality.cleaning_findings(raw, validated)
    )
    files.write_text(
        raw.sparkSession,
        files.join(output, "quality_report.md"),
        quality.render_report_markdown(findings),
    )
    return write_table(
        quality.build_report_table(findings, audit.shared_ids),
        files.join(output, "quality_report"),
    )


def report_quality(
    spark: SparkSession, export: str, output: str
) -> dict[str, DataFrame]:
    """Write only the data quality report for an export, as a table and as a Markdown file."""
    return {
        "quality_report": _write_quality_report(
            *_audit_and_validate(spark, export), output
        )
    }


def _build_table_writers(
    validated: ScreenedHits, rejected: DataFrame, output: str
) -> dict[str, Callable[[], DataFrame]]:
    events = validated.sound_hits()
    output_path = partial(files.join, output)
    return {
        "events": lambda: write_partitions(
            events, output_path("events"), "event_date", schemas.EVENT_KEY
        ),
        "sessions": lambda: write_table(
            session_features(events), output_path("sessions")
        ),
        "rejected_hits": lambda: write_table(rejected, output_path("rejected_hits")),
        "faulty_session_hits": lambda: write_table(
            validated.faulty_hits(), output_path("faulty_session_hits")
        ),
    }


def preprocess(
    spark: SparkSession, export: str, output: str, strict: bool = False
) -> dict[str, DataFrame]:
    """Audit, clean and validate an export, then write events, sessions, quarantine tables and the quality report.

    Sessions that fail an integrity check are quarantined with all their hits; with ``strict``, they fail the job
    before any table is written.
    """
    raw, audit, validated = _audit_and_validate(spark, export)
    if strict:
        integrity.require_no_violations(integrity.count_violations(validated.faults()))
    writers = _build_table_writers(validated, cleaning.rejected_hits(raw), output)
    return run_concurrently(
        spark,
        writers
        | {
            "quality_report": lambda: _write_quality_report(
                raw, audit, validated, output
            )
        },
    )


def load_landing_folder(
    spark: SparkSession, folder: str, output: str
) -> dict[str, DataFrame]:
    """Load a directory of CSV exports into ``events`` and ``sessions``, reconciling line counts in ``file_account``.

    Sessions may span files. Deduplication keeps the first copy of a hit, ordered by file name and line number.
    """
    loaded = load_exports(spark, folder, output)
    raw = loaded["raw_hits"]
    lineage_columns = ["file_name", "line_no"]
    flagged_hits = judged_hits(raw, find_skewed_sessions(raw), origin=["file_name"])
    validated = ScreenedHits(materialize(flagged_hits, "clean-hits"))
    rejected = cleaning.invalid_rows(
        cleaning.validate_hits(raw, lineage_columns), lineage_columns
    )
    written = loaded | run_concurrently(
        spark, _build_table_writers(validated, rejected, output)
    )
    reconciliation = landing.reconcile_by_file(
        written["export_files"],
        written["malformed_lines"],
        written["rejected_hits"],
        validated.clean,
    )
    return written | write_tables(spark, {"file_account": reconciliation}, output)


def build_sessions(
    spark: SparkSession, events: str, output: str, strict: bool = False
) -> dict[str, DataFrame]:
    """Aggregate stored events into ``sessions``, and report their ``integrity_checks``.

    Rows with violations are not dropped; with ``strict``, they fail the job before any table is written.
    """
    events_df = read_table(spark, events, schemas.EVENTS)
    tables = {
        "sessions": lambda: session_features(events_df),
        "integrity_checks": lambda: integrity.integrity_checks(events_df),
    }
    if strict:
        tables["integrity_checks"] = materialize(
            integrity.integrity_checks(events_df), "integrity-checks"
        )
        integrity.require_no_violations(tables["integrity_checks"])
    return write_tables(spark, tables, output)
