"""Helpers that improve cluster utilization by running actions concurrently and repartitioning expensive work."""

import math
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar
from urllib.parse import unquote

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from hitloom.sources import files

_ROW_GROUP_BYTES = 128 << 20

Key = TypeVar("Key")
Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession,
    actions: Mapping[Key, Callable[[], Result]],
    max_workers: int = 8,
) -> dict[Key, Result]:
    """Run actions concurrently in the caller's job group. Errors are raised only after all actions finish."""
    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(action))
            for name, action in actions.items()
        }
    return {name: future.result() for name, future in futures.items()}


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Ensure there are enough partitions for a step whose per-row cost far exceeds that of a shuffle.

    Only inputs with a few small files are repartitioned; larger inputs already have a row group per core.
    """
    spark, paths = df.sparkSession, df.inputFiles()
    cores = spark.sparkContext.defaultParallelism
    if (
        len(paths) >= cores
        or sum(files.size_in_bytes(spark, unquote(p)) for p in paths)
        >= cores * _ROW_GROUP_BYTES
    ):
        return df
    return df.repartition(cores)


def repartition_by_row_count(
    df: DataFrame, keys: Sequence[str], rows: int, rows_per_task: int
) -> DataFrame:
    """Hash-partition by ``keys``, deriving the number of partitions from the row count ``rows``.

    Spark sizes partitions by compressed bytes, which is a poor estimate of memory use for repetitive data.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores * math.ceil(rows / (cores * rows_per_task)), *keys)
