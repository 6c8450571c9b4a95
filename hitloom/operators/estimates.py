"""Sketch-based approximations of the exact reports, for data volumes where their shuffles are too expensive."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    explode,
    expr,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    sequence,
    struct,
    when,
    xxhash64,
)

from hitloom import schemas
from hitloom.operators.journeys import get_candidate_journeys
from hitloom.operators.outliers import FEATURES, Z_SCORE_THRESHOLD, robust_z
from hitloom.operators.reshape import explode_rows
from hitloom.operators.scaling import select_features

# Quantile sketches have a rank error of at most 1 / QUANTILE_ACCURACY of a group's rows.
QUANTILE_ACCURACY = 10_000
# Distinct-count sketches have 2^14 registers, for a standard error of 0.8%.
SKETCH_BITS = 14
TAIL_QUANTILES = {"p50": 0.5, "p90": 0.9, "p95": 0.95, "p99": 0.99}


def column_cardinality(raw: DataFrame) -> DataFrame:
    """Return the non-null count and a HyperLogLog distinct-count estimate for each export column."""

    def profile_column(name: str) -> Column:
        # Hash the values first because sketches ignore empty strings.
        sketch = hll_sketch_agg(when(isnotnull(name), xxhash64(name)), SKETCH_BITS)
        # The self-union makes the estimate depend only on the registers, so it is independent of row order.
        estimate = hll_sketch_estimate(hll_union(sketch, sketch)).alias(
            "approx_distinct"
        )
        return struct(
            lit(name).alias("column_name"), count(name).alias("non_null_rows"), estimate
        )

    return raw.agg(
        array(*map(profile_column, schemas.RAW_COLUMNS)).alias("rows")
    ).select(inline("rows"))


def active_users(
    sessions: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Estimate distinct users over trailing windows for each day with sessions, by merging daily sketches."""
    daily_sketches = sessions.groupBy("session_date").agg(
        count("*").alias("sessions"),
        hll_sketch_agg(xxhash64("user_id"), SKETCH_BITS).alias("visitors"),
    )
    age = col("age")
    user_counts = (
        hll_sketch_estimate(
            hll_union_agg(when(age < days, col("visitors")), True)
        ).alias(f"users_{days}d")
        for days in window_days
    )
    return (
        daily_sketches.withColumn(
            "age", explode(sequence(lit(0), lit(max(window_days) - 1)))
        )
        .groupBy(date_add("session_date", age).alias("session_date"))
        .agg(F.sum(when(age == 0, col("sessions"))).alias("sessions"), *user_counts)
        .filter(isnotnull("sessions"))
    )


def session_quantiles(
    sessions: DataFrame, levels: Mapping[str, float] = TAIL_QUANTILES
) -> DataFrame:
    """Estimate quantiles of session duration and hit count, overall and per device category."""
    metrics = ["session_duration_seconds", "event_count"]
    sketches = (
        percentile_approx(
            col(name).cast("double"), list(levels.values()), QUANTILE_ACCURACY
        ).alias(name)
        for name in metrics
    )
    scope = when(grouping("device_type") == 1, "all").otherwise("device")
    groups = sessions.rollup("device_type").agg(
        scope.alias("scope"), count("*").alias("sessions"), *sketches
    )
    rows = (
        {
            "metric": lit(metric),
            "quantile_name": lit(level),
            "sessions": col("sessions"),
            "approx_value": col(metric)[index],
        }
        for metric in metrics
        for index, level in enumerate(levels)
    )
    return explode_rows(groups, rows, keep=["scope", "device_type"])


def frequent_journeys(
    events: DataFrame, min_share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Return every full journey seen in at least ``min_share`` of sessions, and none below ``min_share - error``.

    A frequent-items sketch avoids shuffling all the journeys that occur only once.
    """
    session_count, hit_count = events.agg(
        count_distinct("session_id"), count("*")
    ).first()
    # The count error is below 4 / max_tracked of the sessions, i.e. half of `error` on either side of the threshold.
    max_tracked = math.ceil(8 / error)
    threshold = min_share - error / 2
    # A journey longer than hit_count / min_sessions cannot be frequent, which bounds string sizes in the sketch.
    min_sessions = math.ceil(threshold * session_count)
    journeys = get_candidate_journeys(events, min_sessions).filter(
        col("journey_length") * min_sessions <= hit_count
    )
    top_k = expr(
        f"approx_top_k(journey_text, {math.ceil(1 / (min_share - error))}, {max_tracked})"
    )
    return (
        journeys.agg(top_k.alias("leaders"))
        .select(inline("leaders").alias("journey_pattern", "approx_sessions"))
        .filter(col("approx_sessions") >= threshold * session_count)
        .withColumn("total_sessions", lit(session_count).cast("long"))
    )


def robust_baseline(
    sessions: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Estimate each feature's median and median absolute deviation, then count the resulting outliers exactly."""
    matrix = select_features(sessions, [], features)

    def estimate_medians(columns: list) -> list[float]:
        estimates = matrix.agg(
            *(percentile_approx(column, 0.5, QUANTILE_ACCURACY) for column in columns)
        ).first()
        return [estimate or 0.0 for estimate in estimates]

    medians = estimate_medians(list(features))
    mads = estimate_medians(
        [F.abs(col(name) - median) for name, median in zip(features, medians)]
    )
    rows = (
        struct(
            lit(name).alias("feature"),
            count("*").alias("sessions"),
            lit(median).alias("approx_median"),
            lit(mad).alias("approx_mad"),
            count_if(F.abs(robust_z(col(name), median, mad)) > Z_SCORE_THRESHOLD).alias(
                "outlier_sessions"
            ),
        )
        for name, median, mad in zip(features, medians, mads)
    )
    return (
        matrix.agg(array(*rows).alias("rows"))
        .select(inline("rows"))
        .filter("sessions > 0")
    )
