"""DataFrame reshaping helpers shared by the reports."""

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, from_json, inline, lit, struct
from pyspark.sql.types import ArrayType, StructType


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame from literal rows, avoiding the Python workers that ``createDataFrame`` needs."""
    schema = StructType.fromDDL(schema_ddl)
    rows_json = json.dumps([dict(zip(schema.names, row, strict=True)) for row in rows])
    return spark.range(1, numPartitions=1).select(
        inline(from_json(lit(rows_json), ArrayType(schema)))
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def merge_summaries(*dfs: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Merge summaries with disjoint value columns. Each must have at most one row per key, or one row if unkeyed."""
    rows = union_by_name(dfs)
    return rows.groupBy(*keys).agg(
        *(F.max(name).alias(name) for name in rows.columns if name not in keys)
    )


def explode_rows(
    df: DataFrame, rows: Iterable[Mapping[str, Column]], keep: Sequence[str] = ()
) -> DataFrame:
    """Explode each input row into one row per mapping of output column to expression."""
    structs = (
        struct(*(value.alias(name) for name, value in row.items())) for row in rows
    )
    return df.select(*keep, inline(array(*structs)))


def add_pushdown_barrier(df: DataFrame) -> DataFrame:
    """Return the same rows, preventing expensive columns from being inlined into downstream operators.

    Catalyst pushes a filter below a projection by copying the projected expressions into it, and fuses long
    projections into one method too large for the JVM to JIT-compile. A one-row generator prevents both.
    """
    return df.selectExpr("inline(array(struct(*)))")
