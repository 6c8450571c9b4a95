"""Check sketch-based estimates against exact results."""

from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from hitloom import schemas
from hitloom.operators import estimates
from hitloom.queries import navigation, quality, traffic, unusual
from hitloom.queries.inputs import table


@pytest.fixture(params=["data_dir", "awkward_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_within_rank_tolerance(values, estimate, quantile):
    min_rank = (values < estimate).sum() + 1
    max_rank = (values <= estimate).sum()
    tolerance = 0.001 * len(values) + 1
    assert (
        min_rank <= max_rank
        and min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance
    )


def test_column_cardinality(spark, folder):
    raw_hits = table(spark, folder, "raw_hits").toPandas()
    rows = quality.approx_column_cardinality(spark, folder).collect()
    assert [row.column_name for row in rows] == list(raw_hits.columns)
    for name, n_non_null, n_distinct in rows:
        assert n_non_null == raw_hits[name].count() and n_distinct == pytest.approx(
            raw_hits[name].nunique(), rel=0.03
        )


def test_cardinality_ignores_row_order_and_duplicates(spark):
    def estimate_cardinality(ids_df):
        raw_df = ids_df.select(
            *(F.hex("id").alias(name) for name in schemas.RAW_COLUMNS)
        )
        return estimates.column_cardinality(raw_df).first()

    baseline = estimate_cardinality(
        spark.range(60_000, numPartitions=1)
    ).approx_distinct
    with_duplicates = estimate_cardinality(
        spark.range(59_999, -1, -1, numPartitions=5).union(spark.range(900))
    ).approx_distinct
    assert baseline == with_duplicates == pytest.approx(60_000, rel=0.03)


def test_active_users(spark, folder):
    sessions = table(spark, folder, "session_history").toPandas()
    rows = traffic.approx_active_users(spark, folder).collect()
    assert {row.session_date: row.sessions for row in rows} == sessions.groupby(
        "session_date"
    ).size().to_dict()
    for day, _, *active_users in rows:
        exact_counts = [
            sessions.user_id[
                sessions.session_date.between(day - timedelta(n), day)
            ].nunique()
            for n in (0, 6, 27)
        ]
        assert active_users == pytest.approx(exact_counts, rel=0.03)


def test_session_quantiles(spark, folder):
    sessions = table(spark, folder, "session_history").toPandas()
    rows = traffic.approx_session_quantiles(spark, folder).collect()
    assert len(rows) == 8 * (
        sessions.device_type.nunique(dropna=False) + (len(sessions) > 0)
    )
    for row in rows:
        group = (
            sessions
            if row.scope == "all"
            else sessions[sessions.device_type.isin([row.device_type])]
        )
        assert row.sessions == len(group)
        assert_within_rank_tolerance(
            group[row.metric],
            row.approx_value,
            estimates.TAIL_QUANTILES[row.quantile_name],
        )


def test_frequent_journeys(spark, folder):
    hits = table(spark, folder, "processed_events").toPandas().sort_values("hit_number")
    exact_counts = hits.groupby("session_id").event_name.agg(" → ".join).value_counts()
    rows = navigation.approx_frequent_journeys(spark, folder).collect()
    assert set(exact_counts.index[exact_counts >= 0.005 * exact_counts.sum()]) <= {
        row.journey_pattern for row in rows
    }
    for pattern, estimate, n_sessions in rows:
        assert (
            n_sessions == exact_counts.sum()
            and exact_counts[pattern] >= 0.004 * n_sessions
        )
        assert abs(estimate - exact_counts[pattern]) <= 0.001 * n_sessions


def test_robust_baseline(spark, folder):
    sessions = table(spark, folder, "session_history").toPandas()
    rows = unusual.approx_robust_baseline(spark, folder).collect()
    assert len(rows) == (6 if len(sessions) else 0)
    for feature, n_rows, median, mad, n_outliers in rows:
        values = np.nan_to_num(sessions[feature].to_numpy(float))
        assert_within_rank_tolerance(values, median, 0.5)
        assert_within_rank_tolerance(abs(values - median), mad, 0.5)
        assert (n_rows, n_outliers) == (
            len(values),
            (0.6745 * abs(values - median) / mad > 3.5).sum() if mad else 0,
        )
