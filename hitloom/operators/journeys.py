"""Build ordered session journeys, count their transitions and find frequent journey patterns."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    avg,
    col,
    count,
    flatten,
    isnotnull,
    size,
)

from hitloom import schemas
from hitloom.functions.aggregates import any_transaction
from hitloom.operators import sessions
from hitloom.skew.blocks import (
    collect_in_order,
    hit_block,
    neighbour_pairs,
    pairs_in_one_window,
)
from hitloom.skew.heavy import apply_by_key_skew
from hitloom.skew.joins import lookup_join, salt
from hitloom.sources.scratch import materialize

STEP_SEPARATOR = " → "
MIN_PATTERN_SESSIONS = 5


def _sequence_direct(events: DataFrame, step: str, also: Sequence[Column]) -> DataFrame:
    return events.groupBy("session_id").agg(
        collect_in_order("hit_number", step).alias("event_sequence"), *also
    )


def _sequence_by_block(
    events: DataFrame, step: str, also: Sequence[Column]
) -> DataFrame:
    """Sort blocks in parallel, then concatenate the per-block arrays into one row per session."""
    blocks = events.groupBy("session_id", hit_block()).agg(
        collect_in_order("hit_number", step).alias("steps")
    )
    sequences = blocks.groupBy("session_id").agg(
        flatten(collect_in_order("block", "steps")).alias("event_sequence")
    )
    return (
        sequences.join(events.groupBy("session_id").agg(*also), "session_id")
        if also
        else sequences
    )


def _journey_columns() -> list[Column]:
    return [
        col("event_sequence"),
        size("event_sequence").cast("long").alias("journey_length"),
        array_join("event_sequence", STEP_SEPARATOR, "").alias("journey_text"),
    ]


def _build_sequences(
    events: DataFrame, step: str, also: Sequence[Column] = ()
) -> DataFrame:
    schemas.require_columns(events, [*schemas.EVENT_KEY, step], "the events")
    plans = (
        partial(plan, step=step, also=also)
        for plan in (_sequence_direct, _sequence_by_block)
    )
    return apply_by_key_skew(events, ["session_id"], *plans)


def event_sequences(events: DataFrame, step: str = "event_name") -> DataFrame:
    """Return each session's ``step`` values as an array in hit order, with its length and text form."""
    return _build_sequences(events, step).select("session_id", *_journey_columns())


def session_journeys(events: DataFrame) -> DataFrame:
    """Build the journey table: each session's full event sequence with its timing, conversion, entry and exit."""
    schemas.require_columns(events, sessions.INPUT_COLUMNS, "the events")
    return _build_sequences(events, "event_name", sessions.hit_aggregates()).select(
        "session_id",
        *_journey_columns(),
        "user_id",
        "session_start",
        "session_end",
        "event_count",
        (col("transaction_count") > 0).alias("converted"),
        "transaction_count",
        "entry_page",
        "exit_page",
        "first_event",
        "last_event",
        "navigation_depth",
        size(array_distinct("event_sequence")).cast("long").alias("unique_events"),
    )


def get_candidate_journeys(events: DataFrame, min_sessions: int) -> DataFrame:
    """Return the journeys that could occur in at least ``min_sessions`` sessions, with their ``converted`` flag.

    Identical journeys have the same length. A skewed session that exceeds the longest length shared by
    ``min_sessions`` sessions can therefore be pruned before its hits are collected into one row.
    """
    conversion_aggs = [any_transaction().alias("converted")]

    def prune_and_collect(skewed: DataFrame) -> DataFrame:
        length_counts = (
            events.groupBy("session_id")
            .agg(count("*").alias("hits"))
            .groupBy("hits")
            .count()
        )
        max_length = (
            length_counts.filter(col("count") >= min_sessions)
            .agg(F.max("hits"))
            .scalar()
        )
        candidates = (
            skewed.groupBy("session_id")
            .count()
            .filter(col("count") <= max_length)
            .drop("count")
        )
        hits = lookup_join(
            skewed,
            materialize(candidates, "matched-sessions"),
            "session_id",
            "left_semi",
            hit_block(),
        )
        return _sequence_by_block(hits, "event_name", conversion_aggs)

    direct = partial(_sequence_direct, step="event_name", also=conversion_aggs)
    return apply_by_key_skew(events, ["session_id"], direct, prune_and_collect).select(
        *_journey_columns(), "converted"
    )


def count_patterns(
    journeys: DataFrame, min_sessions: int = MIN_PATTERN_SESSIONS
) -> DataFrame:
    """Return session counts and conversion rates for full journeys seen in at least ``min_sessions`` sessions."""
    return (
        journeys.groupBy(col("journey_text").alias("journey_pattern"), "journey_length")
        .agg(
            count("*").alias("sessions"),
            avg(col("converted").cast("int")).alias("conversion_rate"),
        )
        .filter(col("sessions") >= min_sessions)
    )


def journey_patterns(
    events: DataFrame, min_sessions: int = MIN_PATTERN_SESSIONS
) -> DataFrame:
    """Build candidate journeys from cleaned hits and apply :func:`count_patterns`."""
    return count_patterns(get_candidate_journeys(events, min_sessions), min_sessions)


def count_transitions(
    hits: DataFrame, step: str = "event_name", suffix: str = "event"
) -> DataFrame:
    """Count transitions between consecutive ``step`` values, keyed by ``from_<suffix>`` and ``to_<suffix>``."""
    schemas.require_columns(hits, [*schemas.EVENT_KEY, step], "the events")
    plans = (
        partial(plan, keys=["session_id"], columns=[step])
        for plan in (pairs_in_one_window, neighbour_pairs)
    )
    return (
        apply_by_key_skew(hits, ["session_id"], *plans)
        .groupBy(
            col("earlier")[step].alias(f"from_{suffix}"),
            col("later")[step].alias(f"to_{suffix}"),
        )
        .agg(count("*").alias("transition_count"))
    )


def transition_frequencies(events: DataFrame) -> DataFrame:
    """Return event transitions with their share of all transitions (a joint probability, not a conditional one)."""
    counts = count_transitions(events)
    total_transitions = counts.agg(F.sum("transition_count")).scalar()
    return counts.withColumn(
        "transition_probability", col("transition_count") / total_transitions
    )


def filter_page_views(events: DataFrame) -> DataFrame:
    """Return page view hits with a non-null page path."""
    return events.filter((col("event_type") == "PAGE") & isnotnull("page_path"))


def page_transitions(events: DataFrame) -> DataFrame:
    """Build the navigation graph: page transition counts and their share of the source page's outgoing total."""
    edges = count_transitions(
        filter_page_views(events), "page_path", "page"
    ).withColumn("salt", salt("to_page"))
    # Hub pages have unbounded fan-out, so totals are aggregated and joined back on a salted key to avoid skew.
    partial_sums = edges.groupBy("from_page", "salt").agg(
        F.sum("transition_count").alias("leaving")
    )
    totals = partial_sums.withColumn(
        "leaving", F.sum("leaving").over(Window.partitionBy("from_page"))
    )
    return edges.join(totals, ["from_page", "salt"]).select(
        "from_page",
        "to_page",
        "transition_count",
        (col("transition_count") / col("leaving")).alias("share_of_from_page"),
    )
