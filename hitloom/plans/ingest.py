"""Ingestion and export jobs for nested visits, CSV exports, landing directories and daily partitions."""

import logging
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_json
from pyspark.sql.types import AtomicType

from hitloom import schemas
from hitloom.operators import landing, reports
from hitloom.operators.visits import flatten_visits
from hitloom.sources import delimited, files
from hitloom.sources.tables import (
    conform_to_schema,
    read_landing,
    read_stored,
    read_table,
    write_partitions,
    write_table,
    write_tables,
)

log = logging.getLogger(__name__)


def export_visits(
    spark: SparkSession, visits: str, output: str
) -> dict[str, DataFrame]:
    """Flatten nested visits into the CSV hit export ``hits.csv``."""
    csv_path = files.join(output, "hits.csv")
    written_df = delimited.write_csv(
        flatten_visits(read_table(spark, visits, schemas.VISITS)), csv_path
    )
    return {"hits": conform_to_schema(written_df, schemas.EXPORTED_HITS, csv_path)}


def load_exports(spark: SparkSession, folder: str, output: str) -> dict[str, DataFrame]:
    """Load landing CSV exports into ``raw_hits``, reporting file statuses and quarantining malformed lines."""
    lines = read_landing(spark, folder)
    headers = write_table(
        landing.check_headers(lines), files.join(output, "export_files")
    )
    status_counts = dict(headers.groupBy("status").count().collect())
    log.info(
        "Export files by status: %s; export_files names the columns that each lacks",
        status_counts,
    )
    if "accepted" not in status_counts:
        raise ValueError(
            f"No export file in {folder} is accepted; files by status: {status_counts}"
        )
    hits, malformed = landing.parse_records(lines, headers)
    return {"export_files": headers} | write_tables(
        spark, {"raw_hits": hits, "malformed_lines": malformed}, output
    )


def export_csv(spark: SparkSession, table: str, output: str) -> dict[str, DataFrame]:
    """Export a stored table to CSV for other tools, serializing nested columns as JSON."""
    df = read_stored(spark, table)
    json_columns = {
        field.name: to_json(field.name)
        for field in df.schema
        if not isinstance(field.dataType, AtomicType)
    }
    name = PurePosixPath(table).stem
    return {
        name: delimited.write_csv(
            df.withColumns(json_columns), files.join(output, f"{name}.csv")
        )
    }


def hand_over_events(
    spark: SparkSession, events: str, output: str
) -> dict[str, DataFrame]:
    """Export cleaned hits to ``events.csv``."""
    csv_path = files.join(output, "events.csv")
    written_df = delimited.write_csv(
        read_table(spark, events, schemas.EVENTS), csv_path
    )
    return {"events": conform_to_schema(written_df, schemas.EVENTS, csv_path)}


def publish_events(
    spark: SparkSession, hand_over: str, output: str, lenient: bool = False
) -> dict[str, DataFrame]:
    """Load an event export into the typed ``events`` table, overwriting only the UTC date partitions in the input.

    An invalid value fails the job, or becomes null with ``lenient``. ``event_days`` summarizes every stored day.
    """
    events = read_table(spark, hand_over, schemas.EVENTS, lenient)
    published_df = write_partitions(
        events,
        files.join(output, "events"),
        "event_date",
        schemas.EVENT_KEY,
        keep_others=True,
    )
    return {"events": published_df} | write_tables(
        spark, {"event_days": reports.summarize_daily_events(published_df)}, output
    )
