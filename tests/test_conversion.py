from functools import partial

import numpy as np
import pandas as pd
import pytest

from hitloom import schemas
from hitloom.concurrency import run_concurrently
from hitloom.ml import dataset
from hitloom.queries import prediction
from tests import builders

CATEGORICAL_COLUMNS = [
    "device_type",
    "platform",
    "browser",
    "entry_page",
    "exit_page",
    "time_of_day",
]


def to_pandas_by_entity(table):
    return table.toPandas().set_index("entity_id").sort_index()


def roc_auc(scores):
    ranks = scores.predicted_probability.rank()
    is_positive = scores.target == 1
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def reference_encoding(rows):
    """Standardize numeric features and one-hot encode categoricals in pandas, fitting on the train split."""
    is_train = rows.split == "train"
    numeric = rows.drop(columns=[*CATEGORICAL_COLUMNS, "target", "split"]).astype(float)
    scaled = (numeric - numeric[is_train].mean()) / numeric[is_train].std(
        ddof=0
    ).replace(0, 1)
    one_hot = pd.get_dummies(rows[CATEGORICAL_COLUMNS], prefix_sep="=")
    return scaled, one_hot.loc[:, one_hot[is_train].any()]


@pytest.fixture(scope="module")
def table(spark, folder):
    return prediction.modeling_dataset(spark, folder)


@pytest.fixture(scope="module")
def rows(spark, folder, table):
    return to_pandas_by_entity(table).join(
        to_pandas_by_entity(prediction.stratified_split(spark, folder)).split
    )


@pytest.fixture(scope="module")
def optimum(rows):
    return fit_reference_logistic_regression(rows)


def fit_reference_logistic_regression(rows):
    """Fit logistic regression to its optimum with Newton's method and return coefficients and probabilities."""
    design = (
        pd.concat(reference_encoding(rows), axis=1).assign(intercept=1).astype(float)
    )
    x = design[rows.split == "train"].to_numpy()
    y = rows.target[rows.split == "train"].to_numpy()
    weight = len(y) / (2 * np.bincount(y)[y])
    ridge = np.diag(design.columns != "intercept").astype(float)
    beta = np.zeros(x.shape[1])
    for _ in range(15):
        p = 1 / (1 + np.exp(-x @ beta))
        beta -= np.linalg.solve(
            (x.T * weight * p * (1 - p)) @ x + ridge,
            x.T @ (weight * (p - y)) + ridge @ beta,
        )
    return pd.Series(beta, design.columns).drop("intercept"), 1 / (
        1 + np.exp(-design @ beta)
    )


def test_stratified_split_is_exact_unbiased_and_independent_of_row_order(table, rows):
    for _, class_rows in rows.groupby("target"):
        for split, fraction in {"train": 0.6, "validation": 0.2, "test": 0.2}.items():
            assert (
                abs((class_rows.split == split).sum() - fraction * len(class_rows)) < 2
            )
    assert abs(
        np.corrcoef(rows.split == "train", np.arange(len(rows)))[0, 1]
    ) < 3.5 / np.sqrt(len(rows))
    assert to_pandas_by_entity(dataset.with_split(table.repartition(7))).split.equals(
        rows.split
    )
    assert not to_pandas_by_entity(dataset.with_split(table, seed=1)).split.equals(
        rows.split
    )


def test_feature_encoding_matches_pandas(spark, tmp_path, either_plan):
    history = builders.make_edge_case_tables()["session_history"]
    history = [
        row | {"browser": f"rare {n}" if n % 9 == 0 else None}
        for n, row in enumerate(history)
    ]
    input_dir = builders.write_data_dir(tmp_path, session_history=history)
    encoded = to_pandas_by_entity(prediction.encode_features(spark, input_dir))
    scaled, one_hot = reference_encoding(
        to_pandas_by_entity(prediction.modeling_dataset(spark, input_dir)).join(
            encoded.split
        )
    )
    np.testing.assert_allclose(encoded[scaled.columns], scaled, atol=1e-9)
    assert list(map(list, encoded.active_levels)) == [
        list(one_hot.columns[row]) for row in one_hot.to_numpy()
    ]
    assert set(encoded.active_levels.map(len)) == {5, 6}


def test_logistic_scores_match_reference_fit(spark, folder, data_dir, rows, optimum):
    scores = to_pandas_by_entity(prediction.conversion_logistic(spark, folder))
    assert scores.split.equals(rows.split)
    assert (scores.predicted_probability - optimum[1]).abs().max() < 0.005
    held_out = scores[scores.split == "test"]
    assert roc_auc(held_out) == pytest.approx(
        roc_auc(held_out.assign(predicted_probability=optimum[1])), abs=0.001
    )
    if folder == data_dir:
        assert roc_auc(held_out) > 0.9


def test_top_coefficients_match_reference_fit(spark, folder, optimum):
    importance = (
        prediction.coefficient_importance(spark, folder)
        .toPandas()
        .sort_values("importance_rank")
    )
    np.testing.assert_allclose(
        importance.coefficient, optimum[0][importance.feature], atol=0.01
    )
    np.testing.assert_allclose(
        importance.abs_coefficient, optimum[0].abs().nlargest(10), atol=0.01
    )


def test_saved_model_scores_new_sessions(spark, data_dir):
    scores = to_pandas_by_entity(prediction.score_new_sessions(spark, data_dir))
    assert (
        len(scores)
        == pd.read_parquet(f"{data_dir}/processed_events.parquet").session_id.nunique()
    )
    assert roc_auc(scores) > 0.8 and scores.threshold.nunique() == 1
    assert (
        scores.predicted_label == (scores.predicted_probability >= scores.threshold)
    ).all()
    validation = to_pandas_by_entity(
        prediction.conversion_logistic(spark, data_dir)
    ).query("split == 'validation'")

    def f1(threshold):
        predicted_positive = validation.predicted_probability >= threshold
        return (
            2
            * validation.target[predicted_positive].sum()
            / (predicted_positive.sum() + validation.target.sum())
        )

    assert scores.threshold.iloc[0] == pytest.approx(
        max(sorted(validation.predicted_probability), key=f1)
    )


def test_backtest_matches_reference_fits_on_prior_months(spark, data_dir):
    features = to_pandas_by_entity(prediction.modeling_dataset_as_of(spark, data_dir))
    sessions = (
        pd.read_parquet(f"{data_dir}/session_history.parquet")
        .set_index("session_id")
        .loc[features.index]
    )
    months = sessions.session_start.dt.to_period("M")
    results = prediction.backtest_conversion(spark, data_dir).collect()
    assert len(results) == months.nunique()
    for result in results:
        month = pd.Period(result.month_start, "M")
        is_train = sessions.session_end < month.start_time
        is_test = months == month
        assert result[1:4] == (
            is_train.sum(),
            is_test.sum(),
            features.target[is_test].sum(),
        )
        if not is_train.any():
            assert result[4:] == (None, None, None)
            continue
        fold = features.assign(split=np.where(is_train, "train", "test"))[
            is_train | is_test
        ]
        scores = fold.assign(
            predicted_probability=fit_reference_logistic_regression(fold)[1]
        ).query("split == 'test'")
        assert result.mean_probability == pytest.approx(
            scores.predicted_probability.mean(), abs=0.002
        )
        assert result.roc_auc == pytest.approx(roc_auc(scores), abs=0.002)


def test_omits_history_features_missing_from_profiles(spark):
    sessions_df = builders.make_df(
        spark,
        [builders.session("a", "07"), builders.session("b", "7")],
        schemas.SESSIONS,
    )
    profiles_df = spark.sql(
        "SELECT '07' AS user_id, '3' AS session_count, 'spare' AS note"
    )
    features_df = dataset.dataset_from_profiles(sessions_df, profiles_df)
    assert dataset.feature_names(features_df) == [
        *dataset.SESSION_FEATURES,
        "session_count",
    ]
    assert dict(features_df.select("entity_id", "session_count").collect()) == {
        "a": 3,
        "b": 0,
    }
    no_history_df = dataset.dataset_from_profiles(sessions_df, profiles_df.limit(0))
    assert dataset.feature_names(no_history_df) == list(dataset.SESSION_FEATURES)


def create_high_cardinality_df(spark):
    return spark.range(6000).selectExpr(
        "string(id) AS entity_id",
        "id % 7 AS hour",
        "string(id % 1200) AS entry_page",
        "int(id % 10 = 0) AS target",
    )


def test_model_comparison_matches_individual_fits(spark, data_dir):
    queries = {
        "comparison": prediction.train_conversion_models,
        "logistic_regression": prediction.conversion_logistic,
        "random_forest": prediction.conversion_forest,
        "hist_gradient_boosting": prediction.conversion_boosting,
    }
    results = run_concurrently(
        spark,
        {name: partial(query, spark, data_dir) for name, query in queries.items()},
    )
    results = {name: result.toPandas() for name, result in results.items()}
    comparison = results.pop("comparison").set_index("model")
    assert list(comparison.query("is_best").index) == [
        comparison.validation_average_precision.idxmax()
    ]
    for model, scores in results.items():
        row = comparison.loc[model]
        held_out = scores[scores.split == "test"]
        predicted_positive = held_out.predicted_probability >= row.validation_threshold
        assert (
            row.test_roc_auc == pytest.approx(roc_auc(held_out))
            and row.test_roc_auc > 0.8
        )
        assert row.test_precision == pytest.approx(
            held_out.target[predicted_positive].mean()
        )
    boosting_scores = results["hist_gradient_boosting"].query("split == 'train'")
    assert boosting_scores.predicted_probability.mean() == pytest.approx(
        boosting_scores.target.mean(), abs=0.02
    )
