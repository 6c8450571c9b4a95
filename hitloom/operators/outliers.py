"""Detect outlier sessions using the modified z-score of Iglewicz and Hoaglin (1993)."""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    greatest,
    lit,
    stddev_samp,
    when,
)

from hitloom.functions.aggregates import REPORT_DECIMALS
from hitloom.operators.reshape import merge_summaries
from hitloom.operators.scaling import QUARTILES, select_features
from hitloom.skew.quantiles import (
    compute_column_quantiles,
    count_values,
    quantiles_of_counts,
)
from hitloom.skew.windows import with_rank
from hitloom.sources.scratch import materialize

FEATURE_DESCRIPTIONS = {
    "session_duration_seconds": "Seconds from first to last hit; crawlers and forgotten tabs stretch it.",
    "event_count": "Hits of any type.",
    "navigation_depth": "Page views; a sweep through the catalogue drives it up.",
    "unique_action_count": "Different actions taken.",
    "repeated_action_count": "Actions that repeat an earlier one, as scripted clicking produces.",
    "events_per_minute": "Hits per minute of duration, 0 for an instant session; people cannot click very fast.",
}
FEATURES = tuple(FEATURE_DESCRIPTIONS)
ID_COLUMNS = ("session_id", "user_id")

# The factor that makes the median absolute deviation comparable to a standard deviation, and the usual threshold.
MAD_FACTOR = 0.6745
Z_SCORE_THRESHOLD = 3.5


class FeatureStats(NamedTuple):
    """A feature's median, median absolute deviation (MAD) and interquartile range (IQR)."""

    median: float
    mad: float
    quartile_range: float


Baseline = dict[str, FeatureStats]


def anomaly_features(
    sessions: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Select each session's id columns and scoring features, filling null features with 0."""
    return select_features(sessions, ID_COLUMNS, features)


def feature_distributions(
    sessions: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute summary statistics and tail quantiles per feature. ``iqr`` spans the 5th to the 95th percentile."""
    matrix = select_features(sessions, [], features)
    tail_levels = {
        "quantile_01": 0.01,
        "quantile_05": 0.05,
        "quantile_95": 0.95,
        "quantile_99": 0.99,
    }
    quantiles = compute_column_quantiles(
        matrix, features, {"median": 0.5, "min": 0, "max": 1, **tail_levels}
    )
    values = matrix.unpivot([], list(features), "feature", "value")
    moments = values.groupBy("feature").agg(
        avg("value").alias("mean"), stddev_samp("value").alias("std")
    )
    summary = merge_summaries(quantiles, moments, keys=["feature"]).withColumn(
        "iqr", col("quantile_95") - col("quantile_05")
    )
    stat_columns = ["mean", "median", "std", "min", "max", *tail_levels, "iqr"]
    return summary.select(
        "feature",
        *(F.round(name, REPORT_DECIMALS).alias(name) for name in stat_columns),
    )


def fit_baseline(sessions: DataFrame, features: Sequence[str] = FEATURES) -> Baseline:
    """Compute each feature's exact median, MAD and IQR. Sessions are scanned once; both passes use value counts."""
    counts = materialize(
        count_values(select_features(sessions, [], features), features), "value-counts"
    )
    feature_quantiles = partial(quantiles_of_counts, key="feature", few_keys=True)
    quartiles = {
        row.feature: row
        for row in feature_quantiles(counts, levels=QUARTILES).collect()
    }
    if not quartiles:
        return dict.fromkeys(features, FeatureStats(0.0, 0.0, 0.0))
    median = coalesce(
        *(when(col("feature") == name, row.median) for name, row in quartiles.items())
    )
    deviations = counts.withColumn("value", F.abs(col("value") - median))
    mads = {
        row.feature: row.mad
        for row in feature_quantiles(deviations, levels={"mad": 0.5}).collect()
    }
    return {
        name: FeatureStats(
            quartiles[name].median,
            mads[name],
            quartiles[name].upper - quartiles[name].lower,
        )
        for name in features
    }


def robust_z(value: Column, median: float, mad: float) -> Column:
    """Return the modified z-score, or 0 if the MAD is zero."""
    return MAD_FACTOR * (coalesce(value, lit(0)) - median) / mad if mad else lit(0.0)


def with_robust_z(sessions: DataFrame, baseline: Baseline) -> DataFrame:
    """Add per-feature z-scores, the maximum absolute score, the count above the threshold and an outlier flag."""
    scores = {
        f"{name}_robust_z": robust_z(col(name), s.median, s.mad)
        for name, s in baseline.items()
    }
    abs_scores = [F.abs(name) for name in scores]
    max_abs_score = greatest(*abs_scores, lit(0.0))
    outlier_columns = {
        "robust_z_max": max_abs_score,
        "feature_count_flagged": sum(
            (score > Z_SCORE_THRESHOLD).cast("long") for score in abs_scores
        ),
        "statistical_outlier": max_abs_score > Z_SCORE_THRESHOLD,
    }
    return sessions.withColumns(scores).withColumns(outlier_columns)


def robust_z_scores(
    sessions: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Score every session against a baseline fitted on the same table."""
    return with_robust_z(
        anomaly_features(sessions, features), fit_baseline(sessions, features)
    ).drop(*features)


def outlier_users(sessions: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Return users with outlier sessions, ranked by outlier session count, then by total hits in those sessions."""
    is_outlier = col("statistical_outlier")
    users = (
        with_robust_z(sessions, fit_baseline(sessions, features))
        .groupBy("user_id")
        .agg(
            count("*").alias("sessions"),
            count_if(is_outlier).alias("outlier_sessions"),
            avg(is_outlier.cast("int")).alias("outlier_share"),
            F.sum(when(is_outlier, col("event_count"))).alias("outlier_events"),
            F.max("robust_z_max").alias("max_robust_z"),
        )
        .filter("outlier_sessions > 0")
    )
    return with_rank(
        users,
        [desc("outlier_sessions"), desc("outlier_events"), "user_id"],
        "review_rank",
    )
