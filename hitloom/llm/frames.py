"""Spark helpers shared by the corpus operators: row keys, materialization and Arrow kernels."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    col,
    count,
    count_distinct,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from hitloom.llm.arrays import find_run_offsets, to_structs
from hitloom.skew.windows import with_rank
from hitloom.sources.scratch import materialize

CHUNK_BYTES = 1 << 20

_STEP_SPARK_CONF = {
    # A step's shuffle files are never read again once it is materialized.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Hot keys are joined to materialized tables so that AQE can split the skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Limit the batch size, since kernels need several times the memory of their input batch.
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
}


@contextmanager
def _override_spark_conf(spark: SparkSession) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in _STEP_SPARK_CONF}
    try:
        for key, value in _STEP_SPARK_CONF.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` to shared storage with skew join optimization and shuffle file cleanup enabled."""
    with _override_spark_conf(df.sparkSession):
        return materialize(df, label)


def unused_column_name(df: DataFrame, base_name: str) -> str:
    """Return a column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def with_row_key(
    df: DataFrame, id_column: str, content_column: str
) -> tuple[DataFrame, str]:
    """Add a unique bigint key that increases with ``id_column``. Return the DataFrame and the key's column name.

    Unique integer ids are used directly. Otherwise rows are ranked by id (nulls last), then by a hash of
    ``content_column``, and are materialized so that keys are stable across task retries.
    """
    key = unused_column_name(df, "key")
    if dict(df.dtypes)[id_column] in ("int", "bigint"):
        row_count, distinct_id_count = df.agg(
            count("*"), count_distinct(id_column)
        ).first()
        if row_count == distinct_id_count:
            return df.withColumn(key, col(id_column).cast("long")), key
    wrapped = df.select(
        col(id_column).alias("id"),
        xxhash64(content_column).alias("content"),
        monotonically_increasing_id().alias("arrival"),
        struct("*").alias("whole"),
    )
    ranked = with_rank(
        stored(wrapped, "rows"), [asc_nulls_last("id"), "content", "arrival"], key
    )
    return ranked.select("whole.*", key), key


def join_row_results(df: DataFrame, key: str, results: DataFrame) -> DataFrame:
    """Left join ``results``, which has at most one row per ``row``, replacing columns with the same names.

    A shuffle hash join avoids sorting the text data in ``df``.
    """
    result_columns = [name for name in results.columns if name != "row"]
    return df.drop(*result_columns).join(
        results.withColumnRenamed("row", key).hint("shuffle_hash"), key, "left"
    )


def iter_text_chunks(
    batch: pa.RecordBatch, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices with about ``chunk_bytes`` of ``text`` each, to bound kernel memory. Texts are never split."""
    sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
    offsets = find_run_offsets(np.cumsum(sizes, dtype=np.int64) // chunk_bytes)
    for start, end in zip(offsets[:-1], offsets[1:]):
        yield batch.slice(start, end - start)


def map_text_chunks(
    df: DataFrame,
    kernel: Callable[[pa.RecordBatch], Mapping],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``kernel``, which returns arrays keyed by column name, to each chunk from :func:`iter_text_chunks`."""

    def apply_kernel(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_text_chunks(batch, chunk_bytes):
                yield pa.record_batch(kernel(chunk))

    return df.mapInArrow(apply_kernel, schema)


def map_groups(
    df: DataFrame, key: str, kernel: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Group by ``key`` and apply ``kernel`` to each group. The caller must keep group sizes bounded."""

    def apply_kernel(group: pa.Table) -> pa.Table:
        return kernel(group)

    return df.groupBy(key).applyInArrow(apply_kernel, schema)


def with_computed_columns(
    df: DataFrame,
    kernel: Callable[[pa.RecordBatch], Mapping],
    schema: str,
    **inputs: Column | str,
) -> DataFrame:
    """Add or replace the columns that ``kernel`` computes for each row from ``inputs``, which must include ``text``."""

    def apply_kernel(rows: pa.Array) -> pa.Array:
        chunks = iter_text_chunks(pa.RecordBatch.from_struct_array(rows))
        return pa.concat_arrays([to_structs(**kernel(chunk)) for chunk in chunks])

    # Mark the UDF nondeterministic so that Catalyst does not duplicate the call in every filter on its result.
    kernel_udf = arrow_udf(apply_kernel, schema).asNondeterministic()
    arguments = [
        (col(value) if isinstance(value, str) else value).alias(name)
        for name, value in inputs.items()
    ]
    result_column = unused_column_name(df, "computed")
    computed = df.withColumn(result_column, kernel_udf(struct(*arguments)))
    field_names = computed.schema[result_column].dataType.names
    return computed.withColumns(
        {name: col(result_column)[name] for name in field_names}
    ).drop(result_column)


class _PickledByValue:
    def __init__(self, value: object):
        self.pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self.pickled,)


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a bounded-size object with its class definition, so executors do not need this package installed."""
    return spark.sparkContext.broadcast(_PickledByValue(model))
