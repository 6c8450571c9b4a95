"""Resolve late-arriving and corrected hits, and determine which events and sessions they change."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnull,
    lit,
    max_by,
    monotonically_increasing_id,
    struct,
    when,
)

from hitloom import schemas
from hitloom.operators.cleaning import (
    to_events,
    validate_hits,
    invalid_rows,
    valid_rows,
)
from hitloom.skew.blocks import hit_block
from hitloom.skew.joins import lookup_join, can_broadcast, estimate_table_bytes
from hitloom.sources.scratch import materialize

AMBIGUOUS_VERSION = "ambiguous_version"


class ResolvedDeliveries(NamedTuple):
    """The events to upsert, and the rejected raw rows with their ``reasons``; both include ``delivered_at``."""

    accepted: DataFrame
    refused: DataFrame


def resolve_deliveries(late_hits: DataFrame) -> ResolvedDeliveries:
    """Clean late-arriving hits and select the latest unambiguous version of each.

    A delivery is the set of rows with the same ``delivered_at``. If it contains conflicting versions of a hit,
    all of them are rejected. Of the remaining versions, the most recently delivered is kept.
    """
    validated = validate_hits(late_hits, keep=["delivered_at"]).withColumn(
        "row", monotonically_increasing_id()
    )
    validated = materialize(validated, "late-hits")
    valid_hits = valid_rows(validated).withColumn(
        "claim", struct(*schemas.EVENT_KEY, "delivered_at")
    )

    # A hit is unambiguous within a delivery if its minimum and maximum versions are equal.
    version = struct("session_id", *schemas.RAW_COLUMNS)
    versions = valid_hits.groupBy("claim").agg(
        F.max(version).alias("version"),
        (F.min(version) == F.max(version)).alias("is_clear"),
    )
    versions = materialize(versions, "late-claims")

    latest = (
        versions.filter("is_clear")
        .groupBy("claim.session_id", "claim.hit_number")
        .agg(
            max_by("version", "claim.delivered_at").alias("version"),
            F.max("claim.delivered_at").alias("at"),
        )
    )
    conflicts = versions.filter(~col("is_clear")).select(
        "claim", lit(AMBIGUOUS_VERSION).alias("reasons")
    )
    ambiguous = lookup_join(valid_hits, conflicts, "claim", "inner", "row")
    rejects = invalid_rows(validated, ["delivered_at"]).unionByName(
        invalid_rows(ambiguous, ["delivered_at"])
    )
    return ResolvedDeliveries(
        to_events(
            latest.selectExpr("version.*", "at AS delivered_at"), ["delivered_at"]
        ),
        rejects,
    )


def drop_superseded_hits(accepted: DataFrame, stored: DataFrame) -> DataFrame:
    """Drop accepted hits that already have a newer version stored. Only late-arriving stored rows are joined."""
    stored_late = stored.filter("delivered_at IS NOT NULL").selectExpr(
        *schemas.EVENT_KEY, "delivered_at AS stored_at"
    )
    joined = accepted.join(stored_late, list(schemas.EVENT_KEY), "left")
    return joined.filter("stored_at IS NULL OR stored_at <= delivered_at").select(
        *accepted.columns
    )


def get_affected_session_events(events: DataFrame, affected: DataFrame) -> DataFrame:
    """Return all events of the ``affected`` sessions.

    If ``affected`` is too large to broadcast, first find its event dates with a join on a two-column projection,
    so that only events from those dates are shuffled.
    """
    size_bytes = estimate_table_bytes(affected)
    if not can_broadcast(events.sparkSession, size_bytes):
        session_dates = (
            events.select("session_id", "event_date")
            .distinct()
            .join(affected, "session_id")
        )
        affected_dates = [
            row.event_date
            for row in session_dates.select("event_date").distinct().collect()
        ]
        events = events.filter(col("event_date").isin(affected_dates))
    return lookup_join(
        events, affected, "session_id", "left_semi", hit_block(), size_bytes
    )


def compute_refresh_status(
    affected: DataFrame, faulty: DataFrame, stored: DataFrame
) -> DataFrame:
    """Return the ``refresh_status`` of each affected session, omitting sessions that are both new and faulty."""

    def with_flag(sessions: DataFrame, flag: str) -> DataFrame:
        return sessions.select("session_id", lit(True).alias(flag))

    is_new = isnull("stored")
    is_valid = isnull("faulty")
    status = when(is_new, "inserted").when(is_valid, "updated").otherwise("held")
    return (
        affected.join(
            with_flag(stored.join(affected, "session_id", "left_semi"), "stored"),
            "session_id",
            "left",
        )
        .join(with_flag(faulty, "faulty"), "session_id", "left")
        .filter(is_valid | ~is_new)
        .select("session_id", status.alias("refresh_status"))
    )


def with_refresh_status(sessions: DataFrame, statuses: DataFrame) -> DataFrame:
    """Add the status from :func:`compute_refresh_status` to every session, defaulting to ``untouched``."""
    return sessions.join(statuses, "session_id", "left").fillna(
        {"refresh_status": "untouched"}
    )
