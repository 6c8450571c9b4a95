"""Best-fit bin packing of token pieces into training sequences, pairing large pieces first."""

import math
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator
from functools import partial
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from hitloom.llm.frames import join_row_results, map_groups, unused_column_name, stored


def _pair_large_pieces(
    lengths: list[int], large_indices: list[int], capacity: int
) -> Iterator[list[int]]:
    """Greedily pair the longest unmatched piece with the longest one that fits, producing a maximum matching."""
    while large_indices:
        longest = large_indices.pop()
        num_fitting = bisect_right(
            large_indices, capacity - lengths[longest], key=lengths.__getitem__
        )
        yield (
            [longest, large_indices.pop(num_fitting - 1)] if num_fitting else [longest]
        )


def pack_bins(lengths: list[int], capacity: int) -> list[list[int]]:
    """Pack pieces into bins, returned as lists of indices into ``lengths``, which must be sorted ascending.

    A bin holds at most two pieces longer than a third of its capacity, so those are paired first. The remaining
    pieces are packed using best-fit decreasing.
    """
    num_small = bisect_right(lengths, capacity // 3)
    bins = list(
        _pair_large_pieces(lengths, list(range(num_small, len(lengths))), capacity)
    )
    free_space = sorted(
        (capacity - sum(lengths[piece] for piece in pieces), bin_index)
        for bin_index, pieces in enumerate(bins)
    )
    for piece in reversed(range(num_small)):
        best_fit = bisect_left(free_space, (lengths[piece], 0))
        if best_fit == len(free_space):
            free_space.append((capacity, len(bins)))
            bins.append([])
        remaining, bin_index = free_space.pop(best_fit)
        bins[bin_index].append(piece)
        insort(free_space, (remaining - lengths[piece], bin_index))
    return bins


def _pack_pool(capacity: int, pools: int, pool: pa.Table) -> pa.Table:
    pool = pool.sort_by([("length", "ascending"), ("row", "ascending")])
    lengths = pool["length"].to_pylist()
    bins = pack_bins(lengths, capacity)
    offsets = (
        accumulate((lengths[piece] for piece in pieces[:-1]), initial=0)
        for pieces in bins
    )
    return pa.table(
        {
            "row": pool["row"].take(list(chain.from_iterable(bins))),
            "sequence_id": np.repeat(np.arange(len(bins)), list(map(len, bins))) * pools
            + pool["pool"][0].as_py(),
            "offset": list(chain.from_iterable(offsets)),
        }
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, pool_pieces: int = 16_384
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and a contiguous ``offset``, overwriting existing columns of those names.

    Pieces are hash-partitioned into pools of about ``pool_pieces``, each reflecting the corpus's length distribution,
    and packed by :func:`pack_bins`. Pools receive lengths rather than tokens, and no id or source can skew them.

    Equal and duplicate rows are all packed, in stored order; empty input returns no rows. Raises ValueError for a
    ``length`` that is null or outside 1 to ``capacity``; :func:`hitloom.llm.tokens.tokenize_into_pieces` emits neither.
    """
    key = unused_column_name(pieces, "key")
    keyed = stored(pieces.withColumn(key, monotonically_increasing_id()), "pieces")
    num_pieces, num_valid = keyed.agg(
        count("*"), count_if(col("length").between(1, capacity))
    ).first()
    if num_valid < num_pieces:
        raise ValueError(
            f"{num_pieces - num_valid} pieces have no length from 1 to {capacity}"
        )
    pools = max(1, math.ceil(num_pieces / pool_pieces))
    pooled = keyed.select(
        col(key).alias("row"), "length", pmod(xxhash64(key), lit(pools)).alias("pool")
    )
    assignments = map_groups(
        pooled,
        "pool",
        partial(_pack_pool, capacity, pools),
        "row long, sequence_id long, offset long",
    )
    return join_row_results(keyed, key, assignments).drop(key)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids``, plus ``doc_ids`` and ``offsets`` for the attention mask."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(
        aggregate(
            sorted_pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)
        ).alias("ids"),
        sorted_pieces["doc_id"].alias("doc_ids"),
        sorted_pieces["offset"].alias("offsets"),
    )
