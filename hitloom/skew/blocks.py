"""Order-dependent operations on sessions of any length.

Each session is split into blocks of consecutive hit numbers. Blocks are processed in parallel, and only a
small summary of each is combined at the session level. Nearly all sessions fit into one block.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    floor,
    get,
    isnotnull,
    lag,
    lead,
    lit,
    size,
    sort_array,
    struct,
)

BLOCK_HITS = 1024


def hit_block() -> Column:
    """Return the block index for a row's ``hit_number``."""
    return floor(col("hit_number") / BLOCK_HITS).alias("block")


def collect_in_order(position: str, value: Column | str) -> Column:
    """Aggregate a group's values into an array, ordered by the ``position`` column."""
    item = (col(value) if isinstance(value, str) else value).alias("item")
    return sort_array(collect_list(struct(position, item)))["item"]


def count_adjacent_pairs(
    array_col: Column, condition: Callable[[Column, Column], Column]
) -> Column:
    """Count the array elements that satisfy ``condition(previous, current)``."""
    matches = F.filter(
        array_col, lambda item, index: condition(get(array_col, index - 1), item)
    )
    return size(matches).cast("long")


def neighbour_pairs(
    hits: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return each pair of consecutive rows in a session as the structs ``earlier`` and ``later``.

    ``hit_number`` must be unique within ``keys``; nulls sort last. The structs contain ``columns``.
    """
    hit_order = col("hit_number").asc_nulls_last()
    block_window = Window.partitionBy(*keys, "block").orderBy(hit_order)
    block_hits_df = hits.select(
        *keys, "hit_number", hit_block(), struct(*columns).alias("later")
    )
    lagged_df = block_hits_df.withColumns(
        {
            "earlier": lag("later").over(block_window),
            "ends_block": lead(lit(False), 1, True).over(block_window),
        }
    )
    is_block_start = col("earlier").isNull()
    cross_block_pairs_df = (
        lagged_df.filter(is_block_start | col("ends_block"))
        .withColumn(
            "before_block",
            lag("later").over(Window.partitionBy(*keys).orderBy(hit_order)),
        )
        .filter(is_block_start & col("before_block").isNotNull())
        .select(*keys, col("before_block").alias("earlier"), "later")
    )
    return (
        lagged_df.filter(~is_block_start)
        .select(*keys, "earlier", "later")
        .unionByName(cross_block_pairs_df)
    )


def pairs_in_one_window(
    hits: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute :func:`neighbour_pairs` with a single window, for sessions small enough to sort in one task."""
    window = Window.partitionBy(*keys).orderBy(col("hit_number").asc_nulls_last())
    lagged_df = hits.withColumn("later", struct(*columns)).withColumn(
        "earlier", lag("later").over(window)
    )
    return lagged_df.filter(isnotnull("earlier")).select(*keys, "earlier", "later")
