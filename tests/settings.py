"""Temporary config overrides that force specific query execution paths."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import SparkSession
from hitloom.skew import blocks
from hitloom.skew.heavy import SKEW_THRESHOLD_SETTING
from hitloom.skew.joins import BROADCAST_SETTING


@contextmanager
def setting(spark: SparkSession, key: str, value: object) -> Iterator[None]:
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, str(value))
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


@contextmanager
def plans_for_huge_data(spark: SparkSession, heavy_rows: int) -> Iterator[None]:
    """Set the skew threshold to ``heavy_rows`` rows per key, use four-hit blocks and disable broadcast joins."""
    with setting(spark, SKEW_THRESHOLD_SETTING, heavy_rows), setting(
        spark, BROADCAST_SETTING, -1
    ):
        with patch.object(blocks, "BLOCK_HITS", 4):
            yield
