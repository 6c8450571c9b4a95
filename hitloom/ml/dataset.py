"""Build the conversion modeling dataset and define which columns are allowed as features."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, count, lit, when

from hitloom import schemas
from hitloom.functions.chance import uniform
from hitloom.operators.reshape import create_literal_df
from hitloom.operators.users import prior_user_history, with_profile
from hitloom.skew.joins import lookup_join
from hitloom.skew.quantiles import quantiles_of_counts
from hitloom.sources.tables import conform_to_schema

UNKNOWN = "unknown"
SPLIT_ENDS = {"train": 0.6, "validation": 0.8}

SESSION_FEATURES = {
    "event_count": "Activity that accrues during the visit.",
    "unique_event_count": "Variety of activity during the visit.",
    "unique_page_count": "Breadth of browsing during the visit.",
    "unique_action_count": "Variety of deliberate actions during the visit.",
    "navigation_depth": "Pages viewed during the visit.",
    "repeated_action_count": "Persistence or friction during the visit.",
    "device_type": "Known from the first hit.",
    "platform": "Known from the first hit.",
    "browser": "Known from the first hit.",
    "entry_page": "Shows what the visitor came for.",
    "exit_page": "Shows how far the visit got. It can be the order page, so it is unfit for scoring live visits.",
    "session_duration_seconds": "Time spent during the visit.",
    "events_per_minute": "Pace of the visit.",
    "hour": "A recurring rhythm, known at the start.",
    "day_of_week": "A recurring rhythm, known at the start.",
    "is_weekend": "A recurring rhythm, known at the start.",
    "time_of_day": "A recurring rhythm, known at the start.",
}
HISTORY_FEATURES = {
    "session_count": "How often the visitor comes (sessions_per_user in the profile).",
    "avg_session_duration_seconds": "The visitor's usual time spent.",
    "events_per_session": "The visitor's usual activity.",
    "avg_navigation_depth": "The visitor's usual number of pages.",
    "avg_unique_event_count": "The visitor's usual variety of activity.",
    "return_frequency": "How often the visitor comes back within a day.",
    "repeated_action_frequency": "The visitor's usual repetition.",
}
EXCLUDED = {
    "session_id": "An identifier; it cannot generalise.",
    "user_id": "An identifier; a model would memorise who buys.",
    "source_session_id": "An identifier that also encodes the start time.",
    "transaction_count": "The outcome itself.",
    "converted": "The outcome itself.",
    "session_start": "An absolute time that never recurs; its hour and weekday are used instead.",
    "session_end": "An absolute time, fixed only after the outcome.",
    "session_date": "Would tie the model to the days it was trained on.",
    "week": "Would tie the model to the period it was trained on.",
    "month": "Would tie the model to the period it was trained on.",
    "first_event": "Follows the naming of events, which changes, more than behaviour.",
    "last_event": "Known only once the visit is over.",
}


def leakage_audit(spark: SparkSession) -> DataFrame:
    """List each candidate feature, whether it is included, and why."""
    rows = [
        *(
            (name, True, reason)
            for name, reason in (SESSION_FEATURES | HISTORY_FEATURES).items()
        ),
        *((name, False, reason) for name, reason in EXCLUDED.items()),
    ]
    return create_literal_df(
        spark, rows, "feature string, included boolean, reason string"
    )


def feature_names(dataset: DataFrame) -> list[str]:
    """Return the feature column names. Raise ``ValueError`` if there are none or any is in ``EXCLUDED``."""
    features = [
        name for name in dataset.columns if name not in ("entity_id", "target", "split")
    ]
    if leaky_features := [name for name in features if name in EXCLUDED]:
        raise ValueError(
            f"These columns must not be features: {', '.join(leaky_features)}"
        )
    if not features:
        raise ValueError("The modelling table has no features")
    return features


def _as_dataset(sessions: DataFrame, history_features: Iterable[str]) -> DataFrame:
    dtypes = dict(sessions.dtypes)
    fill_values = {"string": f"'{UNKNOWN}'", "boolean": "false"}
    features = [*SESSION_FEATURES, *history_features]
    return sessions.selectExpr(
        "session_id AS entity_id",
        *(
            f"coalesce({name}, {fill_values.get(dtypes[name], 0)}) AS {name}"
            for name in features
        ),
        "CAST(converted AS INT) AS target",
    )


def modeling_dataset(sessions: DataFrame, history: str = "all") -> DataFrame:
    """Build a dataset with one row per session: ``entity_id``, features with nulls filled, and ``target``.

    ``history`` selects which of a user's sessions feed the history features: ``all``, ``prior`` or ``none``.
    """
    schemas.require_columns(
        sessions, ["session_id", "converted", *SESSION_FEATURES], "the sessions"
    )
    if history == "all":
        sessions = with_profile(sessions, HISTORY_FEATURES)
    elif history == "prior":
        prior_cols = (col(f"prior_{name}").alias(name) for name in HISTORY_FEATURES)
        sessions = sessions.join(
            prior_user_history(sessions).select("session_id", *prior_cols),
            "session_id",
            "left",
        )
    elif history != "none":
        raise ValueError(f"Unknown history {history!r}; choose from all, prior, none")
    return _as_dataset(sessions, HISTORY_FEATURES if history != "none" else ())


def dataset_from_profiles(sessions: DataFrame, profiles: DataFrame) -> DataFrame:
    """Build a dataset like :func:`modeling_dataset`, joining history features from stored user profiles.

    Unmatched users get 0. History features missing from ``profiles`` are omitted; all are omitted if it is empty.
    """
    schemas.require_columns(
        sessions,
        ["session_id", "user_id", "converted", *SESSION_FEATURES],
        "the sessions",
    )
    schemas.require_columns(profiles, ["user_id"], "the visitor table")
    dtypes = {name: schemas.DOUBLE for name in HISTORY_FEATURES} | {
        "session_count": schemas.LONG
    }
    history_fields = {
        name: dtype for name, dtype in dtypes.items() if name in profiles.columns
    }
    if not history_fields or profiles.isEmpty():
        return _as_dataset(sessions, ())
    history_df = conform_to_schema(
        profiles,
        schemas.build_struct(user_id=schemas.TEXT, **history_fields),
        "the visitor table",
    )
    return _as_dataset(
        lookup_join(sessions, history_df, "user_id", "left", "session_id"),
        history_fields,
    )


def target_rate(dataset: DataFrame) -> DataFrame:
    """Return a single row with the dataset's session count and conversion rate."""
    return dataset.agg(
        count("*").alias("sessions"), avg("target").alias("conversion_rate")
    )


def with_split(dataset: DataFrame, seed: int = 42) -> DataFrame:
    """Add a ``split`` column with an exact 60/20/20 train/validation/test split, stratified by ``target``.

    Each row gets a pseudorandom value derived from its ``entity_id``, and each class is split at the exact
    quantiles of its values. The rows themselves are neither sorted nor shuffled.
    """
    random_value = uniform("entity_id", seed)
    random_values_df = dataset.select(
        "target", random_value.alias("value"), lit(1).alias("rows")
    )
    thresholds = quantiles_of_counts(
        random_values_df, "target", SPLIT_ENDS, few_keys=True
    ).collect()
    target = col("target")
    split_cases = (
        when((target == row.target) & (random_value <= row[name]), name)
        for row in thresholds
        for name in SPLIT_ENDS
    )
    return dataset.withColumn("split", coalesce(*split_cases, lit("test")))
