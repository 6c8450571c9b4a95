"""Build the data quality report, which combines export audits and cleaning metrics in one table of findings."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, lit, try_divide

from hitloom.concurrency import run_concurrently
from hitloom.operators import audit
from hitloom.operators.cleaning import cleaning_counts, select_export_columns
from hitloom.operators.integrity import count_violations
from hitloom.operators.reshape import create_literal_df
from hitloom.operators.screening import ScreenedHits
from hitloom.sources.scratch import materialize

SUMMARY_SECTION = "summary"

# Row reconciliation counts, each mapped to the (section, metric) it is copied from.
_SUMMARY_METRICS = {
    "raw_rows": ("cleaning", "raw_rows"),
    "raw_columns": ("input", "columns"),
    "raw_duplicate_rows": ("duplicates", "duplicate_rows"),
    "raw_sessions": ("hit_sequences", "total_sessions"),
    "shared_visit_ids": ("visit_ids", "shared"),
    "invalid_rows": ("cleaning", "invalid_rows"),
    "duplicates_removed": ("cleaning", "duplicates_removed"),
    "clean_rows": ("cleaning", "clean_rows"),
    "clean_users": ("clean_users", "users"),
    "clean_sessions": ("clean_sessions", "sessions"),
    "faulty_sessions": ("set_aside", "sessions"),
    "faulty_session_rows": ("set_aside", "hits"),
}


class Finding(NamedTuple):
    """A report metric with a string value. ``item`` names the column or value it describes, if any."""

    section: str
    item: str | None
    metric: str
    value: str | None


class AuditResult(NamedTuple):
    """An export's audit findings and shared visit ids. Only the ids grow with the size of the export."""

    findings: list[Finding]
    shared_ids: DataFrame


class _Section(NamedTuple):
    """A query returning a small, fixed number of rows, and the key columns that identify each row."""

    result: Callable[[], DataFrame]
    items: Sequence[str] = ()


def _collect_findings(
    spark: SparkSession, sections: Mapping[str, _Section]
) -> list[Finding]:
    def collect_section(name: str, section: _Section) -> list[Finding]:
        return [
            Finding(
                name,
                "=".join(row[item] for item in section.items) or None,
                metric,
                _as_text(value),
            )
            for row in section.result().collect()
            for metric, value in row.asDict().items()
            if metric not in section.items
        ]

    results = run_concurrently(
        spark,
        {
            name: partial(collect_section, name, section)
            for name, section in sections.items()
        },
    )
    return [
        finding for section_findings in results.values() for finding in section_findings
    ]


def _as_text(value: object) -> str | None:
    return None if value is None else str(value)


def audit_export(
    raw: DataFrame, source_name: str, is_skewed: Column | None
) -> AuditResult:
    """Profile the unfiltered export. ``is_skewed`` matches rows of sessions too large for a single task."""
    hits = select_export_columns(raw)
    summary_jobs = {
        "counts": lambda: materialize(audit.value_counts(hits), "value-counts"),
        "visits": lambda: materialize(audit.visit_details(hits, is_skewed), "visits"),
    }
    counts, visits = run_concurrently(raw.sparkSession, summary_jobs).values()
    shared_ids = audit.shared_visit_ids(visits)
    sections = {
        "duplicates": _Section(lambda: audit.duplicates(visits)),
        "hit_sequences": _Section(lambda: audit.hit_sequences(visits)),
        "date_coverage": _Section(lambda: audit.date_coverage(hits)),
        "session_quantiles": _Section(
            lambda: audit.session_quantiles(visits), ["quantile_name"]
        ),
        "attribute_conflicts": _Section(
            lambda: audit.attribute_conflicts(visits), ["column_name"]
        ),
        "visit_ids": _Section(lambda: shared_ids.agg(count("*").alias("shared"))),
        "column_profile": _Section(
            lambda: audit.column_profile(counts), ["column_name"]
        ),
        "top_categories": _Section(
            lambda: audit.top_categories(counts), ["column_name", "value"]
        ),
        "numeric_ranges": _Section(
            lambda: audit.numeric_ranges(counts), ["column_name"]
        ),
    }
    findings = [
        Finding("input", None, "name", source_name),
        Finding("input", None, "columns", str(len(raw.columns))),
        *(Finding("column_types", name, "type", dtype) for name, dtype in raw.dtypes),
        *_collect_findings(raw.sparkSession, sections),
    ]
    return AuditResult(findings, shared_ids)


def cleaning_findings(raw: DataFrame, screened: ScreenedHits) -> list[Finding]:
    """Collect metrics on how cleaning and session validation affected the export."""
    clean_hits = screened.clean

    def summarize_clean_sessions() -> DataFrame:
        sessions = clean_hits.groupBy("session_id").agg(
            count("*").alias("hits"),
            count("event_timestamp").alias("timed_hits"),
            (F.max("event_timestamp") >= F.min("event_timestamp"))
            .cast("int")
            .alias("runs_forward"),
        )
        return sessions.agg(
            count("*").alias("sessions"),
            try_divide(F.sum("timed_hits"), F.sum("hits")).alias(
                "parsed_timestamp_share"
            ),
            avg("runs_forward").alias("non_negative_duration_share"),
        )

    def count_quarantined() -> DataFrame:
        return screened.faulty_hits().agg(
            count_distinct("session_id").alias("sessions"), count("*").alias("hits")
        )

    sections = {
        "cleaning": _Section(lambda: cleaning_counts(raw, clean_hits)),
        "clean_users": _Section(
            lambda: clean_hits.agg(count_distinct("user_id").alias("users"))
        ),
        "clean_sessions": _Section(summarize_clean_sessions),
        "integrity": _Section(
            lambda: count_violations(screened.faults()), ["check_name"]
        ),
        "set_aside": _Section(count_quarantined),
    }
    return _collect_findings(raw.sparkSession, sections)


def prepend_summary(findings: Sequence[Finding]) -> list[Finding]:
    """Prepend the summary section to the audit and cleaning findings."""
    values = {(finding.section, finding.metric): finding.value for finding in findings}
    return [
        *(
            Finding(SUMMARY_SECTION, None, name, values[key])
            for name, key in _SUMMARY_METRICS.items()
        ),
        *findings,
    ]


def build_report_table(findings: Iterable[Finding], shared_ids: DataFrame) -> DataFrame:
    """Union the findings and the shared visit ids into one table."""
    unpivoted = shared_ids.unpivot("source_session_id", None, "metric", "value")
    id_rows = unpivoted.select(
        lit("shared_visit_ids"),
        "source_session_id",
        "metric",
        col("value").cast("string"),
    )
    schema_ddl = ", ".join(f"{name} string" for name in Finding._fields)
    return create_literal_df(shared_ids.sparkSession, findings, schema_ddl).union(
        id_rows
    )


def report_summary(report: DataFrame) -> DataFrame:
    """Return the twelve row reconciliation counts from a stored report."""
    summary = report.filter(col("section") == SUMMARY_SECTION)
    return summary.select("metric", col("value").cast("long").alias("value"))


def render_report_markdown(findings: Iterable[Finding]) -> str:
    """Render the findings as Markdown, with one table per section and one row per item."""

    def format_row(cells: Iterable[str | None]) -> str:
        escaped_cells = (repr(cell or "")[1:-1].replace("|", "\\|") for cell in cells)
        return f"| {' | '.join(escaped_cells)} |"

    lines = ["# Quality report"]
    for section, section_findings in groupby(
        findings, key=lambda finding: finding.section
    ):
        rows: dict[str | None, dict[str, str | None]] = {}
        for finding in section_findings:
            rows.setdefault(finding.item, {})[finding.metric] = finding.value
        if None in rows:
            rows = {metric: {"value": value} for metric, value in rows[None].items()}
        header = ["", *next(iter(rows.values()))]
        lines += [
            "",
            f"## {section.replace('_', ' ').capitalize()}",
            "",
            format_row(header),
            format_row(["---"] * len(header)),
        ]
        lines += [
            format_row([item, *metrics.values()]) for item, metrics in rows.items()
        ]
    return "\n".join(lines) + "\n"
