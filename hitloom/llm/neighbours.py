"""Near-duplicate detection for embeddings using NN-descent (Dong, Charikar and Li, WWW 2011).

Each vector keeps a list of its nearest neighbours; a link is a pair whose cosine similarity meets the threshold.
Lists are initialized from blocks of vectors sorted by random projection, then refined by comparing each vector's
neighbours with one another. A list doubles in capacity when it fills with links. A brute-force recall audit on a
sample of the vectors determines whether more projections are needed.

List length is capped to avoid materializing every pair in a very large cluster of near-duplicates. Members of such a
cluster keep a random sample of their links, and the links among them are counted exactly afterwards. Sampling does not
affect connected components: each local join assigns linked vectors a common anchor before any list is truncated.
"""

import warnings
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    expr,
    greatest,
    least,
    lit,
    log2,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from hitloom.functions.chance import uniform
from hitloom.llm.arrays import (
    sizes_to_offsets,
    from_lists,
    concat_ranges,
    find_run_offsets,
    to_lists,
    to_structs,
)
from hitloom.llm.components import with_components, with_canonical_row
from hitloom.llm.frames import share, stored, with_row_key
from hitloom.llm.vectors import (
    SLICE_VECTORS,
    DenseGroups,
    batch_by_dimension,
    normalize_vectors,
)

PROJECTIONS = 12
BLOCK_VECTORS = 256
LONGEST_LIST = 128
AUDIT_BLOCK_VECTORS = 8192
# NN-descent has converged when a pass adds at most this fraction of the links.
CONVERGED = 0.001

# A projection code has _SYMBOLS symbols, each the index of the nearest of _DIRECTIONS random vectors or their negations.
_SYMBOLS, _DIRECTIONS = 6, 32
# ``distance`` is the negated cosine similarity; ``anchor`` is the smallest node id reachable within the same local join.
_PROPOSALS = (
    "node long, neighbours array<struct<distance: double, other: long>>, anchor long"
)


def _compute_projection_codes(
    projections: range, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows, unit_vectors in batch_by_dimension(batches):
        for projection in projections:
            directions = np.random.default_rng(projection).standard_normal(
                (unit_vectors.shape[1], _SYMBOLS * _DIRECTIONS)
            )
            projected = (unit_vectors @ directions).reshape(
                len(unit_vectors), _SYMBOLS, _DIRECTIONS
            )
            symbols = np.concatenate([projected, -projected], axis=2).argmax(axis=2)
            code = (
                symbols @ (2 * _DIRECTIONS) ** np.arange(_SYMBOLS)
                + projection * (2 * _DIRECTIONS) ** _SYMBOLS
            )
            yield rows.append_column("code", pa.array(code))


def _find_local_roots(nodes: np.ndarray, adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest node id in each node's connected component, for a batch of equal-sized groups."""
    group_size, nodes = nodes.shape[1], nodes.ravel()
    src, dst = np.divmod(np.flatnonzero(adjacency), group_size)
    dst += src - src % group_size
    labels = np.arange(len(nodes))
    while (unmerged := labels[src] != labels[dst]).any():
        src, dst = src[unmerged], dst[unmerged]
        np.minimum.at(labels, labels[src], labels[dst])
        while (labels != labels[labels]).any():
            labels = labels[labels]
    min_nodes = nodes.copy()
    np.minimum.at(min_nodes, labels, nodes)
    return min_nodes[labels]


def _local_join(
    nodes: np.ndarray, unit_vectors: np.ndarray, threshold: float, size: int
) -> pa.RecordBatch:
    """Compare all pairs within equal-sized groups and propose each node's links and ``size`` nearest neighbours."""
    group_size = nodes.shape[1]
    cosines = unit_vectors @ unit_vectors.transpose(0, 2, 1)
    cosines = np.maximum(cosines, cosines.transpose(0, 2, 1))
    cosines[nodes[:, :, None] == nodes[:, None, :]] = -np.inf
    kth_cosine = np.partition(cosines, max(group_size - size, 0), axis=2)[
        :, :, [max(group_size - size, 0)]
    ]
    is_candidate = cosines >= np.clip(kth_cosine, -2, threshold)
    neighbours = np.broadcast_to(nodes[:, None, :], cosines.shape)[is_candidate]
    entries = to_structs(distance=-cosines[is_candidate], other=neighbours)
    offsets = sizes_to_offsets(is_candidate.sum(axis=2).ravel())
    anchors = _find_local_roots(nodes, cosines >= threshold)
    return pa.record_batch(
        {
            "node": nodes.ravel(),
            "neighbours": to_lists(entries, offsets),
            "anchor": anchors,
        }
    )


def _join_blocks(
    threshold: float, size: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows, unit_vectors in batch_by_dimension(batches):
        nodes = rows["node"].to_numpy()
        for start in range(0, len(nodes), BLOCK_VECTORS):
            block = slice(start, start + BLOCK_VECTORS)
            yield _local_join(
                nodes[None, block], unit_vectors[None, block], threshold, size
            )


def _join_neighbourhoods(
    threshold: float, size: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        members, offsets = from_lists(batch["members"])
        nodes = members.field("node").to_numpy()
        vectors = members.field("vector")
        sizes = np.diff(offsets)
        dimensions = vectors.value_lengths().to_numpy()[offsets[:-1]]
        order = np.lexsort([sizes, dimensions])
        for same_shape in np.split(
            order, find_run_offsets(sizes[order], dimensions[order])[1:-1]
        ):
            groups_per_slice = max(SLICE_VECTORS // sizes[same_shape[0]], 1)
            for groups in np.split(
                same_shape,
                np.arange(groups_per_slice, len(same_shape), groups_per_slice),
            ):
                indices = concat_ranges(offsets[groups], sizes[groups])
                unit_vectors = normalize_vectors(vectors.take(indices)).reshape(
                    len(groups), sizes[groups[0]], -1
                )
                yield _local_join(
                    nodes[indices].reshape(len(groups), -1),
                    unit_vectors,
                    threshold,
                    size,
                )


def _count_links(
    probes: Broadcast, threshold: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows, unit_vectors in batch_by_dimension(batches):
        for nodes, probe_vectors in probes.value:
            if probe_vectors.shape[1] == unit_vectors.shape[1]:
                is_link = (probe_vectors @ unit_vectors.T >= threshold) & (
                    nodes[:, None] != rows["node"].to_numpy()
                )
                yield pa.record_batch(
                    {"node": nodes, "links": is_link.sum(axis=1)}
                ).filter(is_link.any(axis=1))


@dataclass(frozen=True)
class _RecallAudit:
    """Exact ``true_links`` counts for each audited ``node`` with links. ``complete`` means every node was audited."""

    truth: DataFrame
    complete: bool

    def recall(
        self, link_counts: DataFrame, max_links: int | None = None
    ) -> float | None:
        """Return the lower of overall recall and mean per-node recall on the audited links.

        Expected links per node are capped at ``max_links``. If the audit has no links, recall is unknown and None is
        returned, unless the audit is complete, which proves there were no links to miss and gives 1.0.
        """
        links = coalesce("links", lit(0))
        expected = least("true_links", lit(max_links))
        recall_exprs = F.sum(links) / F.sum(expected), avg(links / expected)
        recall = (
            self.truth.join(link_counts, "node", "left")
            .agg(least(*recall_exprs))
            .first()[0]
        )
        return 1.0 if recall is None and self.complete else recall


@dataclass(frozen=True)
class _NNDescent:
    """NN-descent on materialized ``points`` (``node``, ``vector``). Graphs hold ``neighbours`` and ``links`` per node."""

    points: DataFrame
    threshold: float
    list_size: int

    def merge(self, graph: DataFrame | None, proposals: DataFrame) -> DataFrame:
        """Merge proposals and keep each node's top neighbours, doubling list capacity until it exceeds the link count.

        Links sort first, in random order, so a truncated list is not biased towards its closest links.
        Both endpoints of every proposed link share one of their ``anchors``, even if truncation drops that link.
        """
        neighbour_lists = (
            proposals
            if graph is None
            else proposals.union(graph.select("node", "neighbours", lit(None)))
        )
        edges = neighbour_lists.repartition("node").selectExpr(
            "node", "inline(neighbours)", "anchor"
        )
        unique_edges = edges.groupBy("node", "other").agg(
            *(F.min(name).alias(name) for name in ("distance", "anchor"))
        )
        is_link = col("distance") <= -self.threshold
        priority = when(is_link, uniform(struct("node", "other")) - 3).otherwise(
            col("distance")
        )
        entry = struct(priority, struct("distance", "other").alias("entry"))
        ranked = unique_edges.groupBy("node").agg(
            sort_array(collect_list(entry))["entry"].alias("neighbours"),
            least(count_if(is_link), lit(LONGEST_LIST)).cast("int").alias("links"),
            collect_set(when(is_link, col("anchor"))).alias("anchors"),
        )
        doublings = greatest(ceil(log2((col("links") + 1) / self.list_size)), lit(0))
        capacity = least(self.list_size * F.pow(2, doublings), lit(LONGEST_LIST)).cast(
            "int"
        )
        return stored(
            ranked.withColumn("neighbours", F.slice("neighbours", 1, capacity)),
            "neighbour-graph",
        )

    def project(self, attempt: int) -> DataFrame:
        """Propose neighbours from blocks sorted by projection code. Range partitioning avoids skew in dense regions."""
        projections = range(attempt * PROJECTIONS, (attempt + 1) * PROJECTIONS)
        encoded = self.points.mapInArrow(
            partial(_compute_projection_codes, projections),
            f"{self.points.schema.toDDL()}, code long",
        )
        sort_keys = F.size("vector"), col("code"), xxhash64("code", "node")
        sorted_points = encoded.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        return sorted_points.mapInArrow(
            partial(_join_blocks, self.threshold, self.list_size), _PROPOSALS
        )

    def _neighbourhoods(self, graph: DataFrame, step: int) -> DataFrame:
        """Return (``centre``, ``node``) rows for each centre, its neighbours, and a sample of its reverse neighbours.

        Nodes in a dense cluster have long, mostly identical lists, so only a sample of them is expanded per pass.
        """
        list_length = greatest(F.size("neighbours"), lit(1))
        active_nodes = graph.filter(
            pmod(xxhash64("node", lit(step)), list_length) < self.list_size
        )
        forward = active_nodes.selectExpr(
            "node AS centre", "explode(array_append(neighbours.other, node)) AS node"
        )
        reverse = graph.filter(col("links") < self.list_size).selectExpr(
            "explode(neighbours.other) AS centre", "node"
        )
        sample_rank = row_number().over(
            Window.partitionBy("centre").orderBy(xxhash64("centre", "node", lit(step)))
        )
        reverse_sample = reverse.withColumn("draw", sample_rank).filter(
            col("draw") <= self.list_size
        )
        return forward.union(reverse_sample.select("centre", "node"))

    def refine(self, graph: DataFrame, step: int) -> DataFrame:
        """Propose new neighbours by comparing each node's neighbours with one another."""
        member_vectors = (
            self._neighbourhoods(graph, step)
            .join(self.points, "node")
            .repartition("centre")
        )
        groups = member_vectors.groupBy("centre").agg(
            collect_list(struct("node", "vector")).alias("members")
        )
        join_fn = partial(_join_neighbourhoods, self.threshold, self.list_size)
        return groups.select("members").mapInArrow(join_fn, _PROPOSALS)

    def audit(self, audit_vectors: int, audit_share: float) -> _RecallAudit:
        """Count links by brute force, in blocks, for an ``audit_share`` sample of at least ``audit_vectors`` nodes."""
        node_hash = xxhash64("node")
        smallest_hashes = (
            self.points.select(node_hash.alias("draw"))
            .orderBy("draw")
            .limit(audit_vectors)
        )
        fraction_cutoff = lit(min(int(audit_share * 2**64), 2**64 - 1) - 2**63)
        is_sampled = (
            node_hash
            <= smallest_hashes.agg(greatest(F.max("draw"), fraction_cutoff)).first()[0]
        )
        num_audited, num_points = self.points.agg(
            count_if(is_sampled), count("*")
        ).first()
        num_blocks = num_audited // AUDIT_BLOCK_VECTORS + 1
        counts = (
            self._true_links(is_sampled & (pmod(node_hash, lit(num_blocks)) == block))
            for block in range(num_blocks)
        )
        return _RecallAudit(
            reduce(lambda acc, df: acc.union(df), counts), num_audited == num_points
        )

    def _true_links(self, condition: Column) -> DataFrame:
        """Count links exactly against all points for nodes matching ``condition``, omitting nodes with no links."""
        sample = self.points.filter(condition).toArrow().combine_chunks()
        probes = [
            (rows["node"].to_numpy(), unit_vectors)
            for rows, unit_vectors in batch_by_dimension(sample.to_batches())
        ]
        broadcast_probes = share(self.points.sparkSession, probes)
        counts = self.points.mapInArrow(
            partial(_count_links, broadcast_probes, self.threshold),
            "node long, links long",
        )
        ground_truth = stored(
            counts.groupBy("node").agg(F.sum("links").alias("true_links")),
            "audited-links",
        )
        broadcast_probes.unpersist()
        return ground_truth


def _descend(
    descent: _NNDescent, audit: _RecallAudit, target_recall: float, max_passes: int
) -> tuple[DataFrame, DataFrame]:
    """Return the final graph and anchor edges (``node``, ``other``) with the same connectivity as all passes' links."""
    graph = descent.merge(None, descent.project(0))
    node_anchors = graph.select("node", "anchors")
    num_links = graph.agg(F.sum("links")).first()[0] or 0
    converged = False
    for step in range(1, max_passes + 1):
        proposals = descent.refine(graph, step)
        graph = descent.merge(
            graph, proposals.union(descent.project(step)) if converged else proposals
        )
        node_anchors = node_anchors.union(graph.select("node", "anchors"))
        prev_num_links = num_links
        num_links = graph.agg(F.sum("links")).first()[0] or 0
        converged = num_links - prev_num_links <= CONVERGED * num_links
        if converged and (audit.recall(graph, LONGEST_LIST) or 0) >= target_recall:
            break
    return graph, node_anchors.selectExpr("node", "explode(anchors) AS other")


def _explode_links(graph: DataFrame) -> DataFrame:
    entries = graph.selectExpr("node", "inline(slice(neighbours, 1, links))")
    return entries.selectExpr("node", "other", "-distance AS cosine")


def _all_links(
    descent: _NNDescent, graph: DataFrame, nodes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return all links in both directions and per-node counts. ``nodes`` supplies ``copies`` and component ``root``.

    A list below the length cap holds all of its node's links, so only links between full lists need to be computed.
    """
    known_links = _explode_links(graph.filter(col("links") < LONGEST_LIST))
    symmetric_links = known_links.union(known_links.select("other", "node", "cosine"))
    links = symmetric_links.groupBy("node", "other").agg(
        F.max("cosine").alias("cosine")
    )
    duplicate_counts = nodes.filter("copies > 1").selectExpr("node AS other", "copies")
    counts = links.join(duplicate_counts, "other", "left").selectExpr(
        "node", "1L AS links", "nvl(copies, 1) AS linked_rows"
    )
    full_lists = graph.filter(col("links") == LONGEST_LIST)
    if not full_lists.isEmpty():
        points = nodes.join(full_lists, "node", "left_semi").join(
            descent.points, "node"
        )
        dense_groups = DenseGroups(stored(points, "dense-points"), descent.threshold)
        links = links.union(dense_groups.links())
        counts = counts.union(dense_groups.counts())
    sum_exprs = (F.sum(name).alias(name) for name in ("links", "linked_rows"))
    return links, stored(counts.groupBy("node").agg(*sum_exprs), "link-counts")


@dataclass(frozen=True)
class NearDuplicateResult:
    """Result of :func:`find_near_duplicates`.

    ``vectors`` has one row per input row: its id, ``n_links`` (number of directly linked rows), ``component_id`` (the
    smallest id in its connected component) and ``kept`` (true for the first row of each component). ``pairs`` has
    ``id_a``, ``id_b`` and ``cosine``, with exact duplicates represented by their first row. ``recall`` is the audited
    recall, or None if the audit covered only a sample and no sampled vector has a link.
    """

    vectors: DataFrame
    pairs: DataFrame
    recall: float | None


def _members(embeddings: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """Map exact duplicates to a canonical row. Invalid vectors and those of non-canonical rows are set to null."""
    keyed, key = with_row_key(
        embeddings.select(id_column, vector_column), id_column, vector_column
    )
    rows = keyed.select(key, id_column, vector_column).toDF("row", "id", "vector")
    is_valid = expr(
        "forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x != 0)"
    )
    digest = when(is_valid, struct(xxhash64("vector"), xxhash64(lit(1), "vector")))
    members = with_canonical_row(rows.withColumn("digest", digest))
    vector = expr("if(row = node AND digest IS NOT NULL, vector, NULL)")
    return stored(members.withColumn("vector", vector).drop("digest"), "vector-members")


def find_near_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.9,
    list_size: int = 8,
    target_recall: float = 0.98,
    audit_vectors: int = 2048,
    max_passes: int = 12,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    audit_share: float = 0.02,
) -> NearDuplicateResult:
    """Link vectors whose double-precision cosine similarity is at least ``threshold``, with no false positives.

    Passes run until the link count converges and audited recall reaches ``target_recall``. The audit compares an
    ``audit_share`` fraction of the vectors (at least ``audit_vectors``) against all rows, so its cost is quadratic on
    large tables. If the target is not met within ``max_passes``, a warning reports the recall achieved. If recall
    cannot be measured, all passes run and a warning is issued. Exact duplicates are searched once, and row and task
    sizes stay bounded regardless of cluster size.

    Vectors that are null, empty or zero, or that contain a null or non-finite element, are never linked; neither are
    vectors of different dimensions. Rows with duplicate ids are treated as separate vectors, and null ids sort last.
    Distance ties are broken by id. Other columns are ignored, and empty input produces empty results.
    """
    members = _members(embeddings, id_column, vector_column)
    descent = _NNDescent(
        members.filter("vector IS NOT NULL").select("node", "vector"),
        threshold,
        list_size,
    )
    audit = descent.audit(audit_vectors, audit_share)
    graph, anchor_edges = _descend(descent, audit, target_recall, max_passes)
    components = stored(
        with_components(members.drop("vector"), anchor_edges), "vector-groups"
    )
    links, counts = _all_links(
        descent, graph, components.filter("row = node").select("node", "copies", "root")
    )
    if (recall := audit.recall(counts)) is None:
        warnings.warn(
            "Recall is unmeasured: no audited vector has a link", stacklevel=2
        )
    elif recall < target_recall:
        warnings.warn(
            f"Audited recall is {recall:.3f} after {max_passes} passes", stacklevel=2
        )

    with_counts = components.join(counts, "node", "left").withColumn(
        "n_links", expr("copies - 1 + nvl(linked_rows, 0)")
    )
    pairs = links.filter("node < other")
    for join_key, suffix in (("node", "a"), ("other", "b")):
        pairs = pairs.join(
            members.selectExpr(f"row AS {join_key}", f"id AS id_{suffix}"), join_key
        )
    vectors = with_counts.select(
        col("id").alias(id_column), "n_links", "component_id", "kept"
    )
    return NearDuplicateResult(vectors, pairs.select("id_a", "id_b", "cosine"), recall)
