"""Checks that cleaned hits are safe to aggregate into sessions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    get,
    isnull,
    lag,
    lead,
    lit,
    size,
    sort_array,
    struct,
)

from hitloom import schemas
from hitloom.functions.aggregates import total, has_multiple_values
from hitloom.operators.reshape import add_pushdown_barrier, union_by_name
from hitloom.skew.blocks import count_adjacent_pairs, neighbour_pairs
from hitloom.skew.heavy import apply_by_key_skew, with_materialized_input

# Columns that must be constant within a session.
CONSTANT_COLUMNS = (
    "user_id",
    "source_session_id",
    "session_start_timestamp",
    "source_event_date",
    "device_type",
    "platform",
    "browser",
)
CHECKS = (
    "missing_session_id",
    "duplicate_hit_number",
    "decreasing_timestamp",
    *(f"conflicting_{name}" for name in CONSTANT_COLUMNS),
)


class IntegrityError(ValueError):
    """Raised in strict mode when hits violate a session check."""


def _attribute_checks() -> list[Column]:
    return [
        count_if(isnull("session_id")).alias("missing_session_id"),
        *(
            has_multiple_values(name).cast("long").alias(f"conflicting_{name}")
            for name in CONSTANT_COLUMNS
        ),
    ]


def _with_violation_reasons(
    counts: DataFrame, keep: Sequence[str] = ("session_id",)
) -> DataFrame:
    reasons_sql = ", ".join(f"if({check} > 0, '{check}', NULL)" for check in CHECKS)
    return counts.selectExpr(
        *keep, *CHECKS, f"concat_ws(',', {reasons_sql}) AS reasons"
    )


def check_whole(events: DataFrame) -> DataFrame:
    """Return violation counts and ``reasons`` per session. Each session's hit timestamps must fit in one row."""
    hits = sort_array(collect_list(struct("hit_number", "event_timestamp")))
    sessions = events.groupBy("session_id").agg(
        *_attribute_checks(), hits.alias("hits")
    )

    def has_duplicate_hit_number(hit: Column, index: Column) -> Column:
        return hit["hit_number"].isin(
            *(get("hits", index + offset)["hit_number"] for offset in (-1, 1))
        )

    def is_timestamp_decreasing(earlier: Column, later: Column) -> Column:
        return later["event_timestamp"] < earlier["event_timestamp"]

    order_checks = {
        "duplicate_hit_number": size(F.filter("hits", has_duplicate_hit_number)).cast(
            "long"
        ),
        "decreasing_timestamp": count_adjacent_pairs(
            col("hits"), is_timestamp_decreasing
        ),
    }
    return _with_violation_reasons(
        add_pushdown_barrier(sessions.withColumns(order_checks).drop("hits"))
    )


def check_in_place(events: DataFrame) -> DataFrame:
    """Add each session's :func:`check_whole` results to its hits using window functions, which can spill to disk."""
    session_window = Window.partitionBy("session_id").orderBy(
        "hit_number", "event_timestamp"
    )
    neighbours = {
        "before": lag(struct("hit_number", "event_timestamp", *CONSTANT_COLUMNS)).over(
            session_window
        ),
        "next_number": lead("hit_number").over(session_window),
    }
    check_exprs = {
        "missing_session_id": "count_if(session_id IS NULL)",
        "duplicate_hit_number": "count_if(hit_number IN (before.hit_number, next_number))",
        "decreasing_timestamp": "count_if(event_timestamp < before.event_timestamp)",
    } | {
        f"conflicting_{n}": f"max(bigint(before IS NOT NULL AND NOT {n} <=> before.{n}))"
        for n in CONSTANT_COLUMNS
    }
    unbounded_window = session_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    checks = {
        check: F.expr(expr).over(unbounded_window)
        for check, expr in check_exprs.items()
    }
    return _with_violation_reasons(
        events.withColumns(neighbours).withColumns(checks), events.columns
    )


def check_by_block(events: DataFrame) -> DataFrame:
    """Run the same checks as :func:`check_whole` on sessions of any size. Scans the events several times."""
    hit_stats = events.groupBy("session_id", "hit_number").agg(
        count("*").alias("hits"),
        F.min("event_timestamp").alias("earliest"),
        F.max("event_timestamp").alias("latest"),
    )
    duplicates = hit_stats.filter("hits > 1").select(
        "session_id", col("hits").alias("duplicate_hit_number")
    )
    # Hits with the same number are ordered by timestamp, so timestamps can only decrease between hit numbers.
    out_of_order = (
        neighbour_pairs(hit_stats, ["session_id"], ["earliest", "latest"])
        .filter(col("later.earliest") < col("earlier.latest"))
        .select("session_id", lit(1).alias("decreasing_timestamp"))
    )
    counts = union_by_name(
        [
            duplicates,
            out_of_order,
            events.groupBy("session_id").agg(*_attribute_checks()),
        ]
    )
    return _with_violation_reasons(
        counts.groupBy("session_id").agg(
            *(total(check).alias(check) for check in CHECKS)
        )
    )


def faulty_sessions(events: DataFrame) -> DataFrame:
    """Return the sessions that violate a check. Constant columns missing from the input never conflict."""
    schemas.require_columns(
        events, [*schemas.EVENT_KEY, "event_timestamp"], "the events"
    )
    defaults = dict.fromkeys(set(CONSTANT_COLUMNS) - set(events.columns), lit(0))
    by_block = with_materialized_input(
        check_by_block, [*schemas.EVENT_KEY, "event_timestamp", *CONSTANT_COLUMNS]
    )
    return apply_by_key_skew(
        events.withColumns(defaults), ["session_id"], check_whole, by_block
    ).filter("reasons != ''")


def count_violations(violations: DataFrame) -> DataFrame:
    """Aggregate the result of :func:`faulty_sessions` into one row per check."""
    totals = violations.agg(*(total(check).alias(check) for check in CHECKS))
    return totals.unpivot([], list(CHECKS), "check_name", "violations")


def integrity_checks(events: DataFrame) -> DataFrame:
    """Count ``violations`` per check. The first three checks count hits; the conflict checks count sessions."""
    return count_violations(faulty_sessions(events))


def require_no_violations(checks: DataFrame) -> None:
    """Enforce strict mode: if any check failed, raise :class:`IntegrityError` listing each one and its count."""
    failed_checks = checks.filter("violations > 0").collect()
    if failed_checks:
        details = ", ".join(
            f"{row.check_name} ({row.violations})" for row in failed_checks
        )
        raise IntegrityError(f"Hits violate session checks: {details}")
