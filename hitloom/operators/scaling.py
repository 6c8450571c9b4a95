"""Select and scale numeric features.

Spark ML's scalers use approximate quantiles and the sample standard deviation, and zero out features whose
interquartile range is 0. Most users have one session, so that would erase the outliers of interest.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hitloom import schemas
from hitloom.skew.quantiles import compute_column_quantiles

QUARTILES = {"lower": 0.25, "median": 0.5, "upper": 0.75}
SCALINGS = ("robust", "standard", "none")
# Scaled values this close to 0 are rounding noise.
_SPREAD_TOLERANCE = 1e-9

Scales = dict[str, tuple[float, float]]


def select_features(
    frame: DataFrame, passthrough_columns: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Select ``passthrough_columns`` and the features, cast to double with null or non-numeric values set to 0."""
    if not features:
        raise ValueError("At least one feature is needed")
    schemas.require_columns(
        frame, [*passthrough_columns, *features], "the feature table"
    )
    feature_exprs = (
        f"coalesce(nanvl(try_cast(`{name}` AS DOUBLE), NULL), 0D) AS `{name}`"
        for name in features
    )
    return frame.selectExpr(*passthrough_columns, *feature_exprs)


def robust_scales(frame: DataFrame, features: Sequence[str]) -> Scales:
    """Compute the exact median and interquartile range of each feature."""
    quartiles = compute_column_quantiles(frame, features, QUARTILES).collect()
    return {row.feature: (row.median, row.upper - row.lower) for row in quartiles}


def standard_scales(frame: DataFrame, features: Sequence[str]) -> Scales:
    """Compute each feature's mean and population standard deviation. Results are exact for constant features."""
    stats = frame.selectExpr(
        *(
            f"struct(avg(`{name}`), stddev_pop(`{name}`), min(`{name}`), max(`{name}`))"
            for name in features
        )
    ).first()
    return {
        name: (min_value or 0.0, 0.0) if min_value == max_value else (mean, stddev)
        for name, (mean, stddev, min_value, max_value) in zip(features, stats)
    }


def apply_scales(frame: DataFrame, scales: Scales) -> DataFrame:
    """Centre and scale each feature. A spread of 0 is treated as 1 to preserve outliers."""
    scaled = {
        name: expr(f"(double(`{name}`) - {centre}D) / {spread or 1.0}D")
        for name, (centre, spread) in scales.items()
    }
    return frame.withColumns(scaled)


def fit_scales(
    frame: DataFrame, features: Sequence[str], scaling: str = "robust"
) -> Scales:
    """Fit each feature's centre and spread on the output of :func:`select_features`, preserving feature order."""
    if scaling not in SCALINGS:
        raise ValueError(
            f"Unknown scaling {scaling!r}; choose from {', '.join(SCALINGS)}"
        )
    fit = {"robust": robust_scales, "standard": standard_scales}.get(scaling)
    return dict.fromkeys(features, (0.0, 1.0)) | (fit(frame, features) if fit else {})


def scale_features(
    frame: DataFrame, features: Sequence[str], scaling: str | Scales = "robust"
) -> DataFrame:
    """Scale the output of :func:`select_features` with given or newly fitted scales. Fitting adds a second scan."""
    scales = (
        fit_scales(frame, features, scaling) if isinstance(scaling, str) else scaling
    )
    denoised = {
        name: expr(f"if(abs(`{name}`) <= {_SPREAD_TOLERANCE}, 0D, `{name}`)")
        for name in features
    }
    return (
        frame
        if scaling == "none"
        else apply_scales(frame, scales).withColumns(denoised)
    )
