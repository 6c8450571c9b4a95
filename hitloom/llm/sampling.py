"""Deterministic, size-limited sampling for model training."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

_HASH_RANGE = 1 << 52


def bounded_sample(
    rows: DataFrame,
    sample_key: Column,
    fraction: Column | float,
    limit: int,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Sample about ``fraction`` of the distinct rows, up to ``limit``, ordered by a hash of ``sample_key``.

    Rows are filtered map-side. ``transform`` can replace their text with a compact representation before the
    sample is shuffled.
    """
    scaled_hash = pmod(xxhash64(sample_key), lit(_HASH_RANGE)) / _HASH_RANGE / fraction
    sampled = transform(
        rows.withColumn("_draw", scaled_hash).filter("_draw < 1")
    ).distinct()
    return (
        sampled.orderBy("_draw", xxhash64(*sampled.columns)).limit(limit).drop("_draw")
    )
