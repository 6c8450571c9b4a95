"""Detect skewed keys and process them with a separate plan.

Most sessions and visitors have few rows and are handled most efficiently by a single shuffle on the key.
Skewed keys are detected by sampling and use a multi-stage plan that never sends a whole key to one task. Both
plans are exact, so sampling affects only a query's cost, never its result.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc, lit, xxhash64

from hitloom.sources.scratch import materialize

SKEW_THRESHOLD_SETTING = "spark.hitloom.heavyKeyRows"
DEFAULT_SKEW_THRESHOLD_ROWS = 100_000
# A key below the threshold still counts as skewed if it reaches both this share of the table and this row count.
_DOMINANT_SHARE, _DOMINANT_ROWS = 0.08, 2048
# Expected number of sampled rows for the smallest skewed key; determines the sampling fraction.
_SAMPLES_PER_SKEWED_KEY = 16
_MAX_SKEWED_KEYS = 1024

Transform = Callable[[DataFrame], DataFrame]


def find_skewed_keys(df: DataFrame, keys: Sequence[Column | str]) -> Column | None:
    """Return a predicate matching all rows with skewed keys, or None if no skew is detected.

    This runs one job that reads the key columns, so ``df`` should be cheap to scan.
    """
    threshold = int(
        df.sparkSession.conf.get(
            SKEW_THRESHOLD_SETTING, str(DEFAULT_SKEW_THRESHOLD_ROWS)
        )
    )
    fraction = min(1.0, _SAMPLES_PER_SKEWED_KEY / min(threshold, _DOMINANT_ROWS))
    key_hash = xxhash64(*keys)
    sample_df = df.select(key_hash.alias("digest")).sample(fraction, seed=0)
    # The rollup's grand total row sorts first.
    counts = (
        sample_df.rollup("digest")
        .count()
        .orderBy(desc("count"), "digest")
        .take(_MAX_SKEWED_KEYS + 2)
    )
    if not counts:
        return None
    sample_threshold = min(
        threshold * fraction,
        max(_DOMINANT_ROWS * fraction, _DOMINANT_SHARE * counts[0]["count"]),
    )
    skewed_hashes = [
        row.digest for row in counts[1:] if row["count"] >= sample_threshold
    ]
    if len(skewed_hashes) > _MAX_SKEWED_KEYS:
        return lit(True)
    return key_hash.isin(skewed_hashes) if skewed_hashes else None


def apply_by_skew_condition(
    df: DataFrame, is_skewed: Column | None, default_fn: Transform, skew_fn: Transform
) -> DataFrame:
    """Like :func:`apply_by_key_skew`, but lets several steps reuse one :func:`find_skewed_keys` result."""
    if is_skewed is None:
        return default_fn(df)
    return default_fn(df.filter(~is_skewed)).unionByName(skew_fn(df.filter(is_skewed)))


def apply_by_key_skew(
    df: DataFrame,
    keys: Sequence[Column | str],
    default_fn: Transform,
    skew_fn: Transform,
) -> DataFrame:
    """Apply ``skew_fn`` to rows with skewed keys and ``default_fn`` to the rest, then union the results."""
    return apply_by_skew_condition(df, find_skewed_keys(df, keys), default_fn, skew_fn)


def with_materialized_input(
    transform: Transform, columns: Sequence[str] = ("*",)
) -> Transform:
    """Wrap a multi-pass skew transform to materialize its input, so the source table is scanned only once."""
    return lambda df: transform(
        materialize(df.select(*dict.fromkeys(columns)), "heavy-rows")
    )
