"""Blockwise cosine similarity of embeddings, with exact link counts for groups too dense to materialize every link."""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, count, explode, lit

from hitloom.llm.frames import map_groups, stored

SLICE_VECTORS = 1024
PART_VECTORS = 4096


def normalize_vectors(vectors: pa.ListArray) -> np.ndarray:
    """L2-normalize same-dimension vectors into a matrix, scaling by the largest component first to avoid overflow."""
    matrix = vectors.flatten().to_numpy().reshape(len(vectors), -1).astype(np.float64)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.sqrt(np.einsum("ij,ij->i", matrix, matrix))[:, None]


def batch_by_dimension(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield bounded, order-preserving slices of rows with the same ``vector`` dimension, with their unit vectors."""
    for batch in batches:
        dimensions = batch["vector"].value_lengths().to_numpy()
        for dimension in np.unique(dimensions):
            same_dim_rows = batch.filter(dimensions == dimension)
            for start in range(0, len(same_dim_rows), SLICE_VECTORS):
                rows = same_dim_rows.slice(start, SLICE_VECTORS)
                yield rows, normalize_vectors(rows["vector"])


def _iter_similarity_blocks(
    threshold: float, tile: pa.Table
) -> Iterator[tuple[pa.RecordBatch, pa.RecordBatch, np.ndarray]]:
    """Yield a tile's (queries, candidates, similarities) blocks. Self-pairs and pairs below ``threshold`` are NaN."""
    is_query = tile["asks"].to_numpy()
    query_batches, candidate_batches = (
        list(batch_by_dimension(tile.filter(mask).combine_chunks().to_batches()))
        for mask in (is_query, ~is_query)
    )
    for queries, query_vectors in query_batches:
        for candidates, candidate_vectors in candidate_batches:
            similarities = query_vectors @ candidate_vectors.T
            similarities[
                (similarities < threshold)
                | (queries["node"].to_numpy()[:, None] == candidates["node"].to_numpy())
            ] = np.nan
            yield queries, candidates, similarities


def _count_tile_links(threshold: float, tile: pa.Table) -> pa.Table:
    counts = [np.zeros((3, 0), np.int64)]
    for queries, candidates, similarities in _iter_similarity_blocks(threshold, tile):
        is_linked = ~np.isnan(similarities)
        counts.append(
            [
                queries["node"].to_numpy(),
                is_linked.sum(axis=1),
                is_linked @ candidates["copies"].to_numpy(),
            ]
        )
    return pa.table(list(np.hstack(counts)), names=["node", "links", "linked_rows"])


def _list_tile_links(threshold: float, tile: pa.Table) -> pa.Table:
    schema = pa.schema(
        {"node": pa.int64(), "other": pa.int64(), "cosine": pa.float64()}
    )
    link_batches = []
    for queries, candidates, similarities in _iter_similarity_blocks(threshold, tile):
        query_idx, candidate_idx = np.nonzero(~np.isnan(similarities))
        endpoints = queries["node"].take(query_idx), candidates["node"].take(
            candidate_idx
        )
        link_batches.append(
            pa.record_batch(
                [*endpoints, similarities[query_idx, candidate_idx]], schema=schema
            )
        )
    return pa.Table.from_batches(link_batches, schema)


class DenseGroups:
    """All-pairs comparison of materialized (``root``, ``node``, ``copies``, ``vector``) rows within each root.

    Each group is hash-partitioned, and each pair of partitions forms a tile. A group of n vectors still requires
    n * n dot products, but no task holds more than one tile.
    """

    def __init__(self, points: DataFrame, threshold: float):
        partition_counts = points.groupBy("root").agg(
            ceil(count("*") / PART_VECTORS).alias("parts")
        )
        partitioned = points.join(
            stored(partition_counts, "dense-groups"), "root"
        ).selectExpr(
            "*",
            "pmod(xxhash64(node), parts) AS part",
            "explode(sequence(0L, parts - 1)) AS partner",
        )
        tile_expr = "concat_ws(':', root, if(asks, part, partner), if(asks, partner, part)) AS tile"
        replicated = partitioned.withColumn("asks", explode(lit([True, False])))
        self._tiles = replicated.selectExpr(
            tile_expr, "asks", "node", "copies", "vector"
        )
        self._threshold = threshold

    def counts(self) -> DataFrame:
        """Return partial counts per ``node`` of ``links`` and ``linked_rows`` (links weighted by ``copies``)."""
        count_links = partial(_count_tile_links, self._threshold)
        return map_groups(
            self._tiles, "tile", count_links, "node long, links long, linked_rows long"
        )

    def links(self) -> DataFrame:
        """Return every link in both directions as ``node``, ``other`` and ``cosine``."""
        list_links = partial(_list_tile_links, self._threshold)
        return map_groups(
            self._tiles, "tile", list_links, "node long, other long, cosine double"
        )
