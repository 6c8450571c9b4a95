"""Detect anomalous sessions with an isolation forest, using robust z-scores as a cross-check."""

import io
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, desc, lit, when

from hitloom.concurrency import ensure_parallelism
from hitloom.ml.isolation import IsolationForest
from hitloom.operators.outliers import (
    FEATURES,
    ID_COLUMNS,
    anomaly_features,
    fit_baseline,
    with_robust_z,
)
from hitloom.operators.scaling import Scales
from hitloom.skew.quantiles import compute_column_quantiles
from hitloom.skew.windows import get_top_rows, with_rank
from hitloom.sources import files
from hitloom.sources.scratch import materialize

ANOMALY_SHARE = 0.02
METHOD = "Isolation Forest + robust z-score"
_PREDICTION_COLUMNS = ("anomaly_label", "anomaly_score", "isolation_decision")


@dataclass(frozen=True)
class AnomalyModel:
    """A fitted forest with its feature scaling. Scores above the ``cut`` threshold are anomalous."""

    forest: IsolationForest
    scales: Scales
    cut: float

    def judge(self, sessions: DataFrame) -> DataFrame:
        """Score, label and rank new sessions with the fitted model. Each session is scored independently."""
        features_df = ensure_parallelism(anomaly_features(sessions, list(self.scales)))
        scored_df = features_df.select(
            *ID_COLUMNS,
            self.forest.score(_scale_features(self.scales)).alias("isolation_score"),
        )
        predictions_df = materialize(scored_df, "isolation-scores").withColumns(
            {"cut": lit(self.cut), **self.verdict()}
        )
        return with_rank(
            predictions_df, [desc("isolation_score"), "session_id"], "anomaly_rank"
        )

    def verdict(self) -> dict[str, Column]:
        """Return the decision and label columns derived from ``isolation_score``."""
        score = col("isolation_score")
        label = when(score > self.cut, "anomaly").otherwise("normal")
        return {"isolation_decision": self.cut - score, "anomaly_label": label}

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a directory. Metadata is cleared first so a partially written model cannot be loaded."""
        metadata_path = files.join(path, "model.json")
        forest_buffer = io.BytesIO()
        np.savez_compressed(forest_buffer, **vars(self.forest))
        files.write_json(spark, metadata_path, {})
        files.write_bytes(
            spark, files.join(path, "forest.npz"), forest_buffer.getvalue()
        )
        files.write_json(spark, metadata_path, {"scales": self.scales, "cut": self.cut})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "AnomalyModel":
        """Load a model written by :meth:`save`."""
        metadata = files.read_json(spark, files.join(path, "model.json"))
        if not metadata:
            raise FileNotFoundError(f"No complete model at {path}")
        forest_arrays = np.load(
            io.BytesIO(files.read_bytes(spark, files.join(path, "forest.npz")))
        )
        return cls(
            IsolationForest(**forest_arrays), metadata["scales"], metadata["cut"]
        )


class DetectionResult(NamedTuple):
    """The output of :func:`score_sessions` and the model that produced it."""

    scored: DataFrame
    model: AnomalyModel


def _scale_features(scales: Scales) -> list[Column]:
    return [
        (col(name) - centre) / (scale or 1.0)
        for name, (centre, scale) in scales.items()
    ]


def detect(
    sessions: DataFrame,
    features: Sequence[str] = FEATURES,
    anomaly_share: float = ANOMALY_SHARE,
    seed: int = 42,
) -> DetectionResult:
    """Fit an isolation forest and set its score threshold to flag ``anomaly_share`` of the sessions."""
    if not 0 < anomaly_share < 0.5:
        raise ValueError(
            f"The anomaly share must lie strictly between 0 and 0.5, not {anomaly_share}"
        )
    features_df = anomaly_features(sessions, features)
    row_count = features_df.count()
    if row_count < 2:
        raise ValueError(
            f"Anomaly detection needs at least two sessions, not {row_count}"
        )

    baseline = fit_baseline(features_df, features)
    scales = {
        name: (stats.median, stats.quartile_range) for name, stats in baseline.items()
    }
    forest = IsolationForest.fit(
        features_df, "session_id", _scale_features(scales), row_count, seed=seed
    )
    scored_df = ensure_parallelism(features_df).withColumn(
        "isolation_score", forest.score(_scale_features(scales))
    )
    scored_df = materialize(scored_df, "isolation-scores")

    quantiles = compute_column_quantiles(
        scored_df, ["isolation_score"], {"low": 0, "cut": 1 - anomaly_share, "high": 1}
    ).first()
    model = AnomalyModel(forest, scales, quantiles.cut)
    normalized_score = (col("isolation_score") - quantiles.low) / (
        quantiles.high - quantiles.low or 1.0
    )
    predictions_df = scored_df.withColumns(
        {"anomaly_score": normalized_score, **model.verdict()}
    ).select(*ID_COLUMNS, *_PREDICTION_COLUMNS, *features)
    return DetectionResult(with_robust_z(predictions_df, baseline), model)


def score_sessions(
    sessions: DataFrame,
    features: Sequence[str] = FEATURES,
    anomaly_share: float = ANOMALY_SHARE,
    seed: int = 42,
) -> DataFrame:
    """Return every session with its features, anomaly prediction and robust z-scores.

    ``isolation_decision`` is negative for the highest-scoring ``anomaly_share`` of the sessions, and
    ``anomaly_score`` is the isolation score min-max scaled from 0 (least anomalous) to 1.
    """
    return detect(sessions, features, anomaly_share, seed).scored


def rank_sessions(
    scored_df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Rank the output of :func:`score_sessions` by descending anomaly score, dropping the feature columns."""
    ranked_df = with_rank(
        scored_df.drop(*features), [desc("anomaly_score"), "session_id"], "anomaly_rank"
    )
    leading_cols = [*ID_COLUMNS, *_PREDICTION_COLUMNS, "anomaly_rank"]
    return ranked_df.select(
        *leading_cols, *(name for name in ranked_df.columns if name not in leading_cols)
    )


def summarize_labels(
    scored_df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Return the session count, mean score and feature means for each anomaly label."""
    means = (avg(name).alias(name) for name in ("anomaly_score", *features))
    summary_df = scored_df.groupBy("anomaly_label").agg(
        count("*").alias("anomaly_count"), *means
    )
    return summary_df.withColumn("method", lit(METHOD))


def top_anomalies(scored_df: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most anomalous sessions and their supporting metrics without ranking the full dataset."""
    metric_cols = ["anomaly_score", "robust_z_max", "feature_count_flagged"]
    anomalies_df = scored_df.filter(col("anomaly_label") == "anomaly").select(
        *ID_COLUMNS, *metric_cols
    )
    return get_top_rows(
        anomalies_df, "anomaly_score", ["session_id"], limit, "anomaly_rank"
    ).select(*ID_COLUMNS, col("anomaly_rank").cast("long"), *metric_cols)
