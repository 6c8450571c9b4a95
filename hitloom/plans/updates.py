"""Jobs that incrementally apply late-arriving data to stored tables.

On its first run, each job initializes a versioned table under ``output``; later runs write only the changes. An
interrupted run is safe to retry. Each stored hit records its ``delivered_at``, so applying deliveries is
idempotent and order-independent.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hitloom import schemas
from hitloom.concurrency import run_concurrently
from hitloom.operators import late
from hitloom.operators.integrity import faulty_sessions
from hitloom.operators.sessions import session_features
from hitloom.sources import files
from hitloom.sources.scratch import materialize
from hitloom.sources.tables import read_table, write_partitions, write_table
from hitloom.sources.versioned import VersionedTable


def _get_or_init_table(
    spark: SparkSession,
    path: str,
    keys: Sequence[str],
    build_initial_df: Callable[[], DataFrame],
) -> VersionedTable:
    table = VersionedTable(spark, path, keys)
    if table.next_version() == 0:
        table.replace(build_initial_df(), 0)
    return table


def merge_late_hits(
    spark: SparkSession, events: str, deliveries: str, output: str
) -> dict[str, DataFrame]:
    """Upsert late and corrected hits into a copy of the event table, and quarantine rejected hits."""

    def build_initial_df() -> DataFrame:
        return read_table(spark, events, schemas.EVENTS).selectExpr(
            "*", "CAST(NULL AS TIMESTAMP_NTZ) AS delivered_at"
        )

    output_path = partial(files.join, output)
    setup_tasks = {
        "table": lambda: _get_or_init_table(
            spark, output_path("merged_events"), schemas.EVENT_KEY, build_initial_df
        ),
        "deliveries": lambda: late.resolve_deliveries(
            read_table(spark, deliveries, schemas.LATE_HITS)
        ),
    }
    table, (accepted, rejected) = run_concurrently(spark, setup_tasks).values()
    quarantine_path = output_path("refused_late_hits")
    version = table.next_version()
    if version > 1:
        accepted = late.drop_superseded_hits(accepted, table.read())
    writers = {
        "changed_events": lambda: table.upsert(accepted, version),
        "refused_late_hits": lambda: write_partitions(
            rejected, quarantine_path, "delivered_at", keep_others=True
        ),
    }
    return run_concurrently(spark, writers) | {
        "merged_events": table.read().drop("delivered_at")
    }


def refresh_sessions(
    spark: SparkSession, events: str, deliveries: str, output: str
) -> dict[str, DataFrame]:
    """Merge late hits, then rebuild only the affected sessions.

    An affected session that now fails an integrity check is neither updated nor inserted, and is reported in
    ``held_sessions``. ``refresh_log`` records the refresh status of each affected stored session.
    """

    def build_initial_df() -> DataFrame:
        return session_features(read_table(spark, events, schemas.EVENTS))

    output_path = partial(files.join, output)
    setup_tasks = {
        "table": lambda: _get_or_init_table(
            spark, output_path("refreshed_sessions"), ["session_id"], build_initial_df
        ),
        "merged": lambda: merge_late_hits(spark, events, deliveries, output),
    }
    table, merged = run_concurrently(spark, setup_tasks).values()
    affected_ids = merged["changed_events"].select("session_id").distinct()
    hits = materialize(
        late.get_affected_session_events(merged["merged_events"], affected_ids),
        "touched-hits",
    )
    invalid_sessions = write_table(faulty_sessions(hits), output_path("held_sessions"))

    rebuilt = session_features(hits).join(invalid_sessions, "session_id", "left_anti")
    refresh_status = late.compute_refresh_status(
        affected_ids, invalid_sessions, table.read()
    )
    writers = {
        "changed_sessions": lambda: table.upsert(rebuilt, table.next_version()),
        "refresh_log": lambda: write_table(refresh_status, output_path("refresh_log")),
    }
    return run_concurrently(spark, writers) | {
        "refreshed_sessions": table.read(),
        "held_sessions": invalid_sessions,
    }


def compact_table(spark: SparkSession, table: str) -> dict[str, DataFrame]:
    """Compact a versioned table's upserts into a snapshot, so that reads become a plain scan."""
    versioned = VersionedTable.open(spark, table)
    if versioned is None:
        raise FileNotFoundError(f"No upserted table at {table}")
    versioned.compact()
    return {table: versioned.read()}
