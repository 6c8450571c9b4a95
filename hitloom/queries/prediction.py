"""Conversion model queries: feature preparation, scoring and evaluation."""

from pyspark.sql import DataFrame, SparkSession

from hitloom.ml import conversion, dataset, evaluation
from hitloom.ml.encoding import TrainingData
from hitloom.operators.sessions import session_features
from hitloom.plans import analysis, modeling
from hitloom.queries.inputs import new_output_dir, table, table_path
from hitloom.sources import files
from hitloom.sources.tables import write_table


def _train_and_score(spark: SparkSession, data_dir: str, learner: str) -> DataFrame:
    training_data = TrainingData.prepare(modeling_dataset(spark, data_dir))
    return conversion.score_all_rows(
        conversion.LEARNERS[learner](training_data), training_data
    )


def _train_and_save_logistic_model(spark: SparkSession, data_dir: str) -> str:
    output_dir = new_output_dir(spark)
    modeling.train_models(
        spark,
        table_path(data_dir, "session_history"),
        output_dir,
        models=("logistic_regression",),
    )
    return files.join(output_dir, modeling.MODEL_FOLDER)


def modeling_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of features and target per session, excluding identifiers and outcomes from the features."""
    sessions_path = table_path(data_dir, "session_history")
    return modeling.build_modeling_table(spark, sessions_path, new_output_dir(spark))[
        "modeling_table"
    ]


def modeling_dataset_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the modeling table with point-in-time user history as of each session's start."""
    return dataset.modeling_dataset(
        table(spark, data_dir, "session_history"), history="prior"
    )


def modeling_dataset_from_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the modeling table from stored events, joined to user profiles computed from the session history."""
    output_dir = new_output_dir(spark)
    sessions_path = files.join(output_dir, "sessions")
    profiles_path = files.join(output_dir, "user_features")
    analysis.profile_users(spark, table_path(data_dir, "session_history"), output_dir)
    write_table(
        session_features(table(spark, data_dir, "processed_events")), sessions_path
    )
    return modeling.build_modeling_table(
        spark, sessions_path, output_dir, profiles=profiles_path
    )["modeling_table"]


def target_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and conversion rate of the modeling table."""
    return dataset.target_rate(
        dataset.modeling_dataset(table(spark, data_dir, "session_history"), "none")
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each session to the train, validation or test split, preserving the conversion rate in each."""
    labeled_df = dataset.modeling_dataset(
        table(spark, data_dir, "session_history"), history="none"
    )
    return dataset.with_split(labeled_df.select("entity_id", "target"))


def encode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return standardized numeric features and active one-hot levels, with the encoder fitted on the train split."""
    sessions_path = table_path(data_dir, "session_history")
    return modeling.encode_sessions(spark, sessions_path, new_output_dir(spark))[
        "encoded_features"
    ]


def conversion_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each session's conversion probability with class-balanced logistic regression."""
    return _train_and_score(spark, data_dir, "logistic_regression")


def conversion_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each session's conversion probability with a class-balanced random forest."""
    return _train_and_score(spark, data_dir, "random_forest")


def conversion_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each session's conversion probability with gradient-boosted trees."""
    return _train_and_score(spark, data_dir, "hist_gradient_boosting")


def train_conversion_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training job and return its comparison of the three classifiers on held-out sessions."""
    sessions_path = table_path(data_dir, "session_history")
    return modeling.train_models(spark, sessions_path, new_output_dir(spark))[
        "model_comparison"
    ]


def winner_heldout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training job and return the best classifier's scores and labels on the validation and test splits."""
    sessions_path = table_path(data_dir, "session_history")
    return modeling.train_models(spark, sessions_path, new_output_dir(spark))[
        "heldout_scores"
    ]


def backtest_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest logistic regression by month, retraining on the data available before each month."""
    sessions_path = table_path(data_dir, "session_history")
    return modeling.backtest_model(spark, sessions_path, new_output_dir(spark))[
        "backtest_months"
    ]


def coefficient_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 coefficients of the saved logistic regression model by magnitude."""
    model_path = _train_and_save_logistic_model(spark, data_dir)
    return modeling.explain_model(spark, model_path, new_output_dir(spark))[
        "coefficient_importance"
    ]


def score_new_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the sessions in the stored events with a saved logistic model trained on the session history."""
    model_path = _train_and_save_logistic_model(spark, data_dir)
    events_path = table_path(data_dir, "processed_events")
    return modeling.score_events(spark, model_path, events_path, new_output_dir(spark))[
        "session_scores"
    ]


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged model's validation precision and recall at every threshold."""
    return evaluation.precision_recall_curve(table(spark, data_dir, "score_log"))


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the threshold that maximizes validation F1 for each logged model."""
    return evaluation.best_thresholds(table(spark, data_dir, "score_log"))


def model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged model's ranking and threshold metrics on the validation and test splits."""
    return evaluation.model_metrics(table(spark, data_dir, "score_log"))


def prediction_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the false positives and false negatives of the best logged model."""
    return evaluation.winner_errors(table(spark, data_dir, "score_log"))
