import numpy as np
import pandas as pd
import pytest

from hitloom import schemas
from hitloom.operators import anomalies
from hitloom.operators.outliers import FEATURES
from hitloom.plans import analysis
from hitloom.queries import unusual
from hitloom.queries.inputs import table, table_path
from tests import builders
from tests.compare import assert_same_rows


def reference_path_lengths(points, n_trees=300):
    """Return each point's total path length in a recursive, in-memory isolation forest."""
    rng = np.random.default_rng(0)
    path_lengths = np.zeros(len(points))

    def split_node(sample, row_indices, depth):
        splittable_features = np.flatnonzero(np.ptp(sample, axis=0))
        if depth == 8 or not len(splittable_features):
            path_lengths[row_indices] += depth + 2 * sum(
                1 / n for n in range(2, len(sample) + 1)
            )
            return
        feature = rng.choice(splittable_features)
        threshold = rng.uniform(sample[:, feature].min(), sample[:, feature].max())
        for op in (np.less, np.greater_equal):
            split_node(
                sample[op(sample[:, feature], threshold)],
                row_indices[op(points[row_indices, feature], threshold)],
                depth + 1,
            )

    for _ in range(n_trees):
        split_node(
            rng.choice(points, min(256, len(points)), replace=False),
            np.arange(len(points)),
            0,
        )
    return path_lengths


def create_sessions_with_durations(spark, durations):
    rows = (
        builders.session(f"s{n:03}", "u", seconds=float(seconds))
        for n, seconds in enumerate(durations)
    )
    return builders.make_df(spark, rows, schemas.SESSIONS)


@pytest.fixture(scope="module")
def score_table(spark, folder):
    return unusual.detect_anomalies(spark, folder)


@pytest.fixture(scope="module")
def scores(spark, folder, score_table):
    features_df = unusual.anomaly_features(spark, folder).drop("user_id")
    return (
        score_table.join(features_df, "session_id")
        .toPandas()
        .sort_values("anomaly_rank", ignore_index=True)
    )


def test_scores_correlate_with_reference_isolation_forest(scores):
    reference_scores = pd.Series(
        -reference_path_lengths(scores[list(FEATURES)].to_numpy())
    )
    assert reference_scores.rank().corr(scores.anomaly_score.rank()) > 0.98
    assert (reference_scores.rank(ascending=False)[:10] <= 40).all()


def test_labels_scores_and_ranks_are_consistent(scores):
    decision = scores.isolation_decision
    assert list(scores.anomaly_rank) == list(range(1, len(scores) + 1))
    assert scores.equals(
        scores.sort_values(["anomaly_score", "session_id"], ascending=[False, True])
    )
    assert ((scores.anomaly_label == "anomaly") == (decision < 0)).all()
    assert abs((decision < 0).sum() - 0.02 * len(scores)) <= 1
    assert decision.quantile(0.02) == pytest.approx(0, abs=1e-12)
    np.testing.assert_allclose(
        scores.anomaly_score, (decision.max() - decision) / np.ptp(decision), atol=1e-12
    )
    assert scores.groupby(list(FEATURES)).anomaly_score.nunique().max() == 1


def test_score_table_includes_robust_z_scores(spark, folder, score_table):
    expected_df = unusual.robust_z_scores(spark, folder)
    assert_same_rows(score_table.select(*expected_df.columns), expected_df)


def test_summary_and_top_anomalies_are_reproducible(spark, folder, score_table, scores):
    top_df = unusual.top_anomalies(spark, folder)
    assert_same_rows(
        top_df,
        score_table.where("anomaly_label = 'anomaly' AND anomaly_rank <= 10").select(
            *top_df.columns
        ),
    )
    summary = (
        unusual.anomaly_summary(spark, folder)
        .toPandas()
        .set_index("anomaly_label")
        .sort_index()
    )
    mean_columns = ["anomaly_score", *FEATURES]
    np.testing.assert_allclose(
        summary[mean_columns], scores.groupby("anomaly_label")[mean_columns].mean()
    )
    assert list(summary.anomaly_count) == list(scores.groupby("anomaly_label").size())


def test_saved_model_reproduces_scores_and_reuses_threshold(
    spark, tmp_path, small_data_dir
):
    outputs = analysis.detect_anomalies(
        spark, table_path(small_data_dir, "session_history"), str(tmp_path)
    )
    model = anomalies.AnomalyModel.load(spark, str(tmp_path / analysis.ANOMALY_MODEL))
    sessions_df = table(spark, small_data_dir, "session_history")
    score_columns = [
        "session_id",
        "isolation_decision",
        "anomaly_label",
        "anomaly_rank",
    ]
    assert_same_rows(
        model.judge(sessions_df).select(score_columns),
        outputs["anomaly_scores"].select(score_columns),
    )
    with pytest.raises(ValueError, match="navigation_depth"):
        model.judge(sessions_df.drop("navigation_depth"))

    new_scores = (
        unusual.score_new_anomalies(spark, small_data_dir)
        .toPandas()
        .sort_values("anomaly_rank")
    )
    assert (
        len(new_scores)
        == table(spark, small_data_dir, "processed_events")
        .select("session_id")
        .distinct()
        .count()
    )
    assert (
        new_scores.isolation_score.is_monotonic_decreasing
        and (new_scores.cut == model.cut).all()
    )
    assert (
        (new_scores.anomaly_label == "anomaly")
        == (new_scores.isolation_score > model.cut)
    ).all()


def test_injected_outliers_rank_first(spark):
    sessions_df = create_sessions_with_durations(
        spark,
        [*np.random.default_rng(1).integers(60, size=396), 4000, 5000, 6000, 7000],
    )
    top_df = anomalies.top_anomalies(anomalies.score_sessions(sessions_df), limit=4)
    assert {row.session_id for row in top_df.collect()} == {
        "s396",
        "s397",
        "s398",
        "s399",
    }


def test_identical_sessions_are_labelled_normal(spark):
    ranked_df = anomalies.rank_sessions(
        anomalies.score_sessions(create_sessions_with_durations(spark, [5, 5]))
    )
    result_df = ranked_df.select(
        "session_id", "anomaly_label", "anomaly_score", "anomaly_rank", "robust_z_max"
    )
    assert sorted(result_df.collect()) == [
        ("s000", "normal", 0, 1, 0),
        ("s001", "normal", 0, 2, 0),
    ]


def test_score_sessions_rejects_invalid_input(spark):
    sessions_df = create_sessions_with_durations(spark, [1])
    for contamination in (0, 0.5):
        with pytest.raises(ValueError, match="between 0 and 0.5"):
            anomalies.score_sessions(sessions_df, anomaly_share=contamination)
    with pytest.raises(ValueError, match="two sessions"):
        anomalies.score_sessions(sessions_df)
    with pytest.raises(ValueError, match="Missing columns.*: navigation_depth "):
        anomalies.score_sessions(sessions_df.drop("navigation_depth"))
