"""Access the input tables in a data directory, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from hitloom import schemas
from hitloom.sources import files
from hitloom.sources.scratch import scratch_path
from hitloom.sources.tables import read_table

TABLE_SCHEMAS = {
    "visits": schemas.VISITS,
    "export_lines": schemas.EXPORT_LINES,
    "raw_hits": schemas.RAW_HITS,
    "late_hits": schemas.LATE_HITS,
    "processed_events": schemas.EVENTS,
    "session_history": schemas.SESSIONS,
    "score_log": schemas.SCORES,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return files.join(data_dir, f"{name}.parquet")


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return read_table(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])


def new_output_dir(spark: SparkSession) -> str:
    """Return a new scratch path for job output, so the data directory stays read-only."""
    return scratch_path(spark, "output")
