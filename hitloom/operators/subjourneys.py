"""Mine frequent sequential patterns, with gaps allowed, and measure their association with conversion.

Patterns are grown one step at a time from frequent prefixes (Pei et al., "PrefixSpan", 2001). Identical sequences
are mined once, and each match is represented by an offset into its sequence, so only counts are shuffled.
"""

import math
from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    col,
    count_distinct,
    count_if,
    explode,
    expr,
    isnotnull,
    lit,
    size,
    try_divide,
    when,
)

from hitloom.functions.aggregates import any_transaction
from hitloom.operators.journeys import MIN_PATTERN_SESSIONS, STEP_SEPARATOR
from hitloom.operators.reshape import union_by_name
from hitloom.skew.blocks import collect_in_order, hit_block
from hitloom.skew.heavy import apply_by_key_skew
from hitloom.skew.joins import (
    lookup_join,
    can_broadcast,
    estimate_table_bytes,
    salted_join,
)
from hitloom.sources.scratch import materialize

MAX_STEPS = 4


def _select_representative_hits(hits: DataFrame) -> DataFrame:
    """Reduce each session to a subset of hits that preserves all its patterns of up to four steps.

    If a session contains a, b, c, d, the pattern also matches its first a, the first b after that, its last d and
    the last c before that. The subset size is bounded by the distinct event names, not by the session length.
    """
    hit = col("hit_number")
    anchors = hits.groupBy("session_id", col("event_name").alias("anchor")).agg(
        F.min(hit).alias("first"), F.max(hit).alias("last")
    )
    selected_hits = array(
        F.min(hit),
        F.max(hit),
        F.min(when(hit > col("first"), hit)),
        F.max(when(hit < col("last"), hit)),
    )
    return (
        salted_join(hits, anchors, "session_id", "inner", hit_block())
        .groupBy("session_id", "anchor", "event_name")
        .agg(
            array_compact(selected_hits).alias("chosen"),
            F.max("transactions").alias("transactions"),
        )
        .select(
            "session_id",
            explode("chosen").alias("hit_number"),
            "event_name",
            "transactions",
        )
        .distinct()
    )


def _build_weighted_sequences(
    events: DataFrame, get_min_support: Callable[[int], int]
) -> DataFrame:
    """Return distinct event sequences (``rest``) with their ``sessions`` and ``converted_sessions`` counts."""
    hits = events.select("session_id", "hit_number", "event_name", "transactions")

    def reduce_skewed_sessions(skewed_hits: DataFrame) -> DataFrame:
        # Infrequent events cannot occur in a frequent pattern. Nulling them bounds the number of representative hits.
        support = hits.groupBy("event_name").agg(
            count_distinct("session_id").alias("sessions")
        )
        frequent = support.filter(
            col("sessions")
            >= get_min_support(hits.select("session_id").distinct().count())
        )
        joined = lookup_join(
            skewed_hits,
            materialize(frequent, "common-events"),
            "event_name",
            "left",
            hit_block(),
        )
        return _select_representative_hits(
            joined.withColumn(
                "event_name", when(isnotnull("sessions"), col("event_name"))
            )
        )

    steps = array_compact(collect_in_order("hit_number", "event_name"))
    return (
        apply_by_key_skew(hits, ["session_id"], lambda df: df, reduce_skewed_sessions)
        .groupBy("session_id")
        .agg(steps.alias("rest"), any_transaction().alias("converted"))
        .groupBy("rest")
        .agg(
            F.count("*").alias("sessions"),
            count_if("converted").alias("converted_sessions"),
        )
    )


def _index_sequences(sequences: DataFrame) -> DataFrame:
    """Replace ``rest`` with an inverted index: its distinct ``names`` and their ascending positions (``places``)."""
    sorted_hits = "sort_array(transform(rest, (name, place) -> struct(name, place)))"
    run_starts = "filter(transform(hits, (hit, at) -> if(hit.name = get(hits, at - 1).name, -1, at)), at -> at >= 0)"
    positions = "transform(opens, (at, run) -> slice(hits, at + 1, nvl(get(opens, run + 1), size(hits)) - at).place)"
    runs = sequences.withColumn("hits", expr(sorted_hits)).withColumn(
        "opens", expr(run_starts)
    )
    return runs.selectExpr(
        "sessions",
        "converted_sessions",
        "xxhash64(rest) AS origin",
        "transform(opens, at -> hits[at].name) AS names",
        f"{positions} AS places",
    )


def _extend_matches(matches: DataFrame) -> DataFrame:
    """Extend each match with every event name that occurs after its ``offset``."""
    candidates = matches.filter("size(names) > 0").withColumn(
        "name", expr("explode(sequence(0, size(names) - 1))")
    )
    extensions = candidates.filter("element_at(places[name], -1) > offset")
    return extensions.withColumn("steps", expr("array_append(steps, names[name])"))


def _advance_offsets(matches: DataFrame) -> DataFrame:
    """Advance each match's ``offset`` to the next occurrence of its last step."""
    occurrences = matches.selectExpr("*", "posexplode(places[name]) AS (nth, place)")
    next_occurrences = occurrences.filter(
        "place > offset AND nvl(get(places[name], nth - 1), -1) <= offset"
    )
    return next_occurrences.withColumn("offset", col("place")).drop(
        "name", "nth", "place"
    )


def _prune_infrequent(matches: DataFrame, frequent: DataFrame) -> DataFrame:
    """Keep matches of frequent patterns, materializing the matches only if the patterns are too large to broadcast."""
    size_bytes = estimate_table_bytes(frequent)
    if not can_broadcast(matches.sparkSession, size_bytes):
        matches = materialize(matches, "matches")
    return lookup_join(matches, frequent, "steps", "left_semi", "origin", size_bytes)


def frequent_subjourneys(
    events: DataFrame, min_sessions: int = MIN_PATTERN_SESSIONS, min_share: float = 0.01
) -> DataFrame:
    """Find sequential patterns of two to four events whose support meets both ``min_sessions`` and ``min_share``."""

    def get_min_support(session_count: int) -> int:
        return max(min_sessions, math.ceil(Fraction(str(min_share)) * session_count))

    count_aggs = [
        F.sum(name).alias(name) for name in ("sessions", "converted_sessions")
    ]
    sequences = materialize(
        _index_sequences(_build_weighted_sequences(events, get_min_support)),
        "sequences",
    )
    session_count, converted_count = (
        count or 0 for count in sequences.agg(*count_aggs).first()
    )

    empty_prefix = {"steps": array().cast("array<string>"), "offset": lit(-1)}
    matches = sequences.withColumns(empty_prefix)
    patterns_by_length = []
    for length in range(1, MAX_STEPS + 1):
        matches = _extend_matches(matches)
        frequent = (
            matches.groupBy("steps")
            .agg(*count_aggs)
            .filter(col("sessions") >= get_min_support(session_count))
        )
        if length < MAX_STEPS:
            frequent = materialize(frequent, "subjourneys")
            matches = _advance_offsets(
                _prune_infrequent(matches, frequent.select("steps"))
            )
        patterns_by_length.append(frequent)

    rate = col("converted_sessions") / col("sessions")
    return union_by_name(patterns_by_length[1:]).select(
        array_join("steps", STEP_SEPARATOR).alias("pattern"),
        size("steps").alias("pattern_length"),
        "sessions",
        "converted_sessions",
        rate.alias("conversion_rate"),
        try_divide(
            rate, lit(converted_count / session_count if session_count else 0.0)
        ).alias("lift"),
    )
