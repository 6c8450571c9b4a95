"""Running totals and ranks over groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    get,
    lit,
    log2,
    monotonically_increasing_id,
    rint,
    shiftright,
    signum,
)

from hitloom.sources.scratch import materialize

_SMALLEST_EXPONENT = -1075
# monotonically_increasing_id() stores the row position in this many low bits and the partition ID in the rest.
_POSITION_BITS = 33


def value_bucket(spark: SparkSession, value: Column) -> Column:
    """Map a number to a bucket ID that is monotonically non-decreasing in ``value``.

    Buckets are logarithmic, narrowing from 0.5% to 0.01% wide as the configured shuffle partition count grows.
    """
    buckets_per_doubling = min(
        max(8 * int(spark.conf.get("spark.sql.shuffle.partitions")), 128), 8192
    )
    magnitude = rint((log2(F.abs(value)) - _SMALLEST_EXPONENT) * buckets_per_doubling)
    return coalesce(signum(value) * magnitude, lit(0.0))


def with_running_totals(
    df: DataFrame,
    key: str,
    order_by: Sequence[Column | str],
    bucket_by: Column,
    sum_cols: Sequence[str],
) -> DataFrame:
    """Add an inclusive ``running_<col>`` sum and a ``total_<col>`` per non-null key for each of ``sum_cols``.

    ``bucket_by`` must be non-decreasing along ``order_by``. Each bucket is summed independently and then offset by
    the total of the preceding buckets, so the per-key window processes only one row per bucket.
    """
    bucketed_df = df.withColumn("_slice", bucket_by)
    key_window = Window.partitionBy(key)
    preceding_window = key_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = (
        bucketed_df.groupBy(key, "_slice")
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
        .select(
            key,
            "_slice",
            *(
                coalesce(F.sum(name).over(preceding_window), lit(0)).alias(
                    f"running_{name}"
                )
                for name in sum_cols
            ),
            *(F.sum(name).over(key_window).alias(f"total_{name}") for name in sum_cols),
        )
    )
    bucket_window = (
        Window.partitionBy(key, "_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_cols = {
        f"running_{name}": col(f"running_{name}") + F.sum(name).over(bucket_window)
        for name in sum_cols
    }
    return (
        bucketed_df.join(offsets_df, [key, "_slice"])
        .withColumns(running_cols)
        .drop("_slice")
    )


def with_rank(
    df: DataFrame, order_by: Sequence[Column | str], rank_col: str
) -> DataFrame:
    """Add a global 1-based row number without a single-partition sort. ``order_by`` must be a total order.

    Range boundaries come from a sample, so the sorted rows are materialized before partition sizes are counted.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = materialize(
        sorted_df.withColumn("_place", monotonically_increasing_id()), "ranked"
    )
    indexed_df = indexed_df.withColumn("_range", shiftright("_place", _POSITION_BITS))
    # One row per shuffle partition, which bounds both the collect and the lookup array.
    partition_sizes = dict(indexed_df.groupBy("_range").count().collect())
    offsets, preceding_rows = [], 0
    for partition_id in range(max(partition_sizes, default=0) + 1):
        offsets.append(f"{preceding_rows + 1 - (partition_id << _POSITION_BITS)}L")
        preceding_rows += partition_sizes.get(partition_id, 0)
    offset = get(expr(f"array({', '.join(offsets)})"), col("_range").cast("int"))
    return indexed_df.withColumn(rank_col, col("_place") + offset).drop(
        "_place", "_range"
    )


def get_top_rows(
    df: DataFrame,
    metric_col: str,
    tiebreakers: Sequence[str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the ``limit`` rows with the highest ``metric_col``, with a 1-based rank in ``rank_col``."""
    top_df = df.orderBy(desc(metric_col), *tiebreakers).limit(limit)
    sort_struct = f"struct(-{metric_col}, {', '.join(tiebreakers)}, struct(*) AS whole)"
    sorted_array_df = top_df.selectExpr(
        f"sort_array(collect_list({sort_struct})).whole AS entries"
    )
    return sorted_array_df.selectExpr("posexplode(entries)").selectExpr(
        "col.*", f"pos + 1 AS {rank_col}"
    )
