"""Helpers for running the models' NumPy kernels on Spark partitions."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor

_FAN_IN = 32
_PARTIAL_SUMS = "part long, sums binary"


def as_matrix(points: pa.Array | pa.ChunkedArray, num_features: int) -> np.ndarray:
    """Convert an Arrow column of equal-length arrays to a matrix with one row per array."""
    if isinstance(points, pa.ChunkedArray):
        points = points.combine_chunks()
    return points.flatten().to_numpy().reshape(len(points), num_features)


def _sum_partials(partials: Iterable[tuple[int, bytes]]) -> np.ndarray:
    return sum(np.frombuffer(sums) for _, sums in sorted(partials))


def sum_batches(
    df: DataFrame, kernel: Callable[[pa.RecordBatch], np.ndarray]
) -> np.ndarray:
    """Sum the vectors that ``kernel`` returns per batch, in one pass over a materialized, non-empty DataFrame.

    Uses tree aggregation in partition order, so few partial sums reach the driver and reruns are bitwise identical.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = sum(map(kernel, batches))
        if isinstance(sums, np.ndarray):
            yield pa.record_batch(
                {"part": [TaskContext.get().partitionId()], "sums": [sums.tobytes()]}
            )

    def sum_group(key: tuple[pa.Scalar], group: pa.Table) -> pa.Table:
        sums = _sum_partials(zip(group["part"].to_pylist(), group["sums"].to_pylist()))
        return pa.table({"part": [key[0].as_py()], "sums": [sums.tobytes()]})

    partials_df = df.mapInArrow(sum_partition, _PARTIAL_SUMS)
    num_partials = df.rdd.getNumPartitions()
    while num_partials > _FAN_IN:
        partials_df = partials_df.groupBy(floor(col("part") / _FAN_IN)).applyInArrow(
            sum_group, _PARTIAL_SUMS
        )
        num_partials = -(-num_partials // _FAN_IN)
    return _sum_partials(partials_df.collect())
