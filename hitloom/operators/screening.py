"""Clean an export and validate its sessions in one shuffle, then split the result into valid and invalid hits."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, struct

from hitloom import schemas
from hitloom.concurrency import repartition_by_row_count
from hitloom.functions.text import strip
from hitloom.operators import cleaning, integrity
from hitloom.skew.heavy import Transform, apply_by_skew_condition, find_skewed_keys
from hitloom.skew.joins import lookup_join
from hitloom.sources.scratch import materialize

# Limits memory use: a task holds several copies of each hit (hash table and sorts), at over a kilobyte each.
HITS_PER_TASK = 200_000


def find_skewed_sessions(raw: DataFrame) -> Column | None:
    """Return a predicate matching raw rows of skewed sessions, ignoring id padding, or None if there are none."""
    session_key = cleaning.session_id(
        *(expr(f"nvl({strip(name)}, '')") for name in ("user_id", "source_session_id"))
    )
    return find_skewed_keys(cleaning.select_export_columns(raw), [session_key])


def _repartition_by_session(hits: DataFrame, rows: int) -> DataFrame:
    """Repartition by session, sizing by row count. Spark sizes by compressed bytes, which understate a hit's size."""
    if rows <= HITS_PER_TASK:
        return hits.repartition("session_id")
    return repartition_by_row_count(hits, ["session_id"], rows, HITS_PER_TASK)


def _clean_and_apply(
    raw: DataFrame,
    is_heavy: Column | None,
    regular_fn: Transform,
    skewed_fn: Transform,
    origin: Sequence[str] = (),
) -> DataFrame:
    """Clean an export, then transform regular sessions (partitioned by session) and skewed ones (materialized)."""

    def filter_valid(rows: DataFrame) -> DataFrame:
        return cleaning.valid_rows(cleaning.validate_hits(rows, origin))

    def process_regular(rows: DataFrame) -> DataFrame:
        return regular_fn(
            cleaning.deduplicate_events(
                _repartition_by_session(filter_valid(rows), raw.count()), origin
            )
        )

    def process_skewed(rows: DataFrame) -> DataFrame:
        return skewed_fn(
            materialize(
                cleaning.deduplicate_events(filter_valid(rows), origin),
                "heavy-sessions",
            )
        )

    return apply_by_skew_condition(
        cleaning.select_export_columns(raw, origin),
        is_heavy,
        process_regular,
        process_skewed,
    )


def find_invalid_export_sessions(raw: DataFrame) -> DataFrame:
    """Return the sessions in an export that fail an integrity check after cleaning."""
    session_checks = _clean_and_apply(
        raw, find_skewed_sessions(raw), integrity.check_whole, integrity.check_by_block
    )
    return session_checks.filter("reasons != ''")


def judged_hits(
    raw: DataFrame, is_heavy: Column | None = None, origin: Sequence[str] = ()
) -> DataFrame:
    """Return deduplicated events, each with its session's violation count per check and failure ``reasons``.

    ``is_heavy`` is the result of :func:`find_skewed_sessions`; for ``origin`` see :func:`cleaning.deduplicate_events`.
    """

    def join_session_checks(events: DataFrame) -> DataFrame:
        session_checks = materialize(integrity.check_by_block(events), "session-checks")
        return lookup_join(
            events, session_checks, "session_id", "inner", struct(*events.columns)
        )

    return _clean_and_apply(
        raw, is_heavy, integrity.check_in_place, join_session_checks, origin
    )


@dataclass(frozen=True)
class ScreenedHits:
    """Filtered views over the materialized output of :func:`judged_hits`."""

    clean: DataFrame

    def sound_hits(self) -> DataFrame:
        """Return the hits of sessions that pass every check."""
        return self.clean.filter("reasons = ''").selectExpr(*schemas.EVENTS.names)

    def faulty_hits(self) -> DataFrame:
        """Return all hits of invalid sessions with their failure ``reasons``. Conflicts are left unresolved."""
        return self.clean.filter("reasons > ''").selectExpr(
            *schemas.EVENTS.names, "reasons"
        )

    def faults(self) -> DataFrame:
        """Return one row of check results per invalid session."""
        return (
            self.clean.filter("reasons > ''")
            .select("session_id", *integrity.CHECKS, "reasons")
            .distinct()
        )
