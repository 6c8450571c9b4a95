"""Exact quantiles computed without collecting a group's values in a single task.

Spark's ``percentile`` keeps every distinct value of a group in the memory of one task. Here values are
counted, the counts are aggregated into narrow buckets, and only the buckets that contain a requested quantile
position are sorted.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, isnotnull, struct

from hitloom.skew.windows import value_bucket


def count_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the ``rows`` for each non-null ``value`` of each numeric column, with the column name in ``feature``."""
    numeric_df = df.selectExpr(*(f"double(`{name}`) AS `{name}`" for name in columns))
    values_df = numeric_df.unpivot([], None, "feature", "value").filter(
        isnotnull("value")
    )
    return values_df.groupBy("feature", "value").agg(count("*").alias("rows"))


def quantiles_of_counts(
    counts: DataFrame, key: str, levels: Mapping[str, float], few_keys: bool = False
) -> DataFrame:
    """Return one row per ``key`` (including null) with its count in ``rows`` and a column per named quantile.

    ``counts`` has the columns ``value`` and ``rows``. Quantile q lies at zero-based position q(n - 1) of the
    sorted values and is interpolated linearly. Set ``few_keys`` only if the keys come from a fixed list; the
    target buckets, at most two per key and level, are then broadcast.
    """
    # Wrap the key in a struct to make the join below null-safe: structs compare equal on null fields.
    bucketed_df = counts.select(
        struct(key).alias("part"),
        value_bucket(counts.sparkSession, col("value")).alias("slice"),
        "value",
        "rows",
    )
    positions = {
        name: f"((size - 1) * {float(level)}D)" for name, level in levels.items()
    }
    targets_df = (
        bucketed_df.groupBy("part", "slice")
        .agg(F.sum("rows").alias("rows"))
        .selectExpr(
            "*",
            "sum(rows) OVER (PARTITION BY part) AS size",
            "sum(rows) OVER (PARTITION BY part ORDER BY slice) - rows AS start",
        )
        .filter(
            " OR ".join(
                f"{position} > start - 1 AND {position} < start + rows"
                for position in positions.values()
            )
        )
        .drop("rows")
    )
    ranked_df = bucketed_df.join(
        broadcast(targets_df) if few_keys else targets_df, ["part", "slice"]
    ).selectExpr(
        "part.*",
        "size",
        "value",
        "start + sum(rows) OVER (PARTITION BY part, slice ORDER BY value ROWS UNBOUNDED PRECEDING) - rows AS start",
    )
    quantiles = (
        _interpolate(position).alias(name) for name, position in positions.items()
    )
    return ranked_df.groupBy(key).agg(F.max("size").alias("rows"), *quantiles)


def _interpolate(position: str) -> Column:
    low, high = (
        f"max(if(start <= {round_fn}({position}), value, NULL))"
        for round_fn in ("floor", "ceil")
    )
    return expr(
        f"if({low} = {high}, {low}, {low} + ({high} - {low}) * max({position} - floor({position})))"
    )


def compute_column_quantiles(
    df: DataFrame, columns: Sequence[str], levels: Mapping[str, float]
) -> DataFrame:
    """Compute quantiles of several columns in one scan, returning one row per ``feature`` with non-null values."""
    return quantiles_of_counts(
        count_values(df, columns), "feature", levels, few_keys=True
    )


def compute_group_medians(
    df: DataFrame, key: str, value_col: str, output_col: str
) -> DataFrame:
    """Compute the median of ``value_col`` per ``key``. Supports high-cardinality keys."""
    values_df = df.select(key, col(value_col).cast("double").alias("value")).filter(
        isnotnull("value")
    )
    counts_df = values_df.groupBy(key, "value").agg(count("*").alias("rows"))
    return quantiles_of_counts(counts_df, key, {output_col: 0.5}).drop("rows")
