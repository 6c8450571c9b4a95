"""K-means that shares each pass over the data across all initializations and values of k.

Spark ML fits one run at a time, so ten runs for each of seven k values would scan the data about a thousand times.
Here a few passes sample well-spread candidates (Bahmani et al., "Scalable K-Means++", 2012). Each run is
initialized and pre-fitted on that fixed-size summary, then refined with Lloyd's iterations over all points.
"""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    arrow_udf,
    col,
    count,
    desc,
    expr,
    get,
    log,
    sqrt,
)

from hitloom.functions.chance import uniform
from hitloom.ml.arrays import as_matrix, sum_batches
from hitloom.sources.scratch import materialize

STARTS = 10
_DRAWS, _CANDIDATES_PER_DRAW = 3, 200
_MAX_ITERATIONS = 300
# A run has converged when another iteration would reassign at most this fraction of the points.
_SETTLED_SHARE = 0.002

# The centres used to assign points in the current iteration and in the previous one, if any.
_Step = tuple[np.ndarray, np.ndarray | None]


@dataclass(frozen=True)
class Clustering:
    """The ``centres``, ``sizes`` and ``inertia`` obtained by assigning each point to the nearest of ``anchors``."""

    anchors: np.ndarray
    centres: np.ndarray
    sizes: np.ndarray
    inertia: float

    def largest_first(self) -> "Clustering":
        """Reorder clusters by descending size so that labels do not depend on the initialization."""
        order = np.lexsort([*self.centres.T[::-1], -self.sizes])
        return Clustering(
            self.anchors[order], self.centres[order], self.sizes[order], self.inertia
        )

    def label(self, features: Sequence[str]) -> Column:
        """Return the cluster label of each row."""
        return find_nearest_centre(features, self.anchors)[0]

    def distance(self, features: Sequence[str], label: Column) -> Column:
        """Return the Euclidean distance from each row to the centre of cluster ``label``."""
        return sqrt(get(_squared_distance_array(features, self.centres), label))


def _squared_distance_array(features: Sequence[str], centres: np.ndarray) -> Column:
    diffs_by_centre = (
        [f"(`{name}` - {coord!r}D)" for name, coord in zip(features, centre)]
        for centre in centres.tolist()
    )
    return array(
        *(
            expr(" + ".join(f"{diff} * {diff}" for diff in diffs))
            for diffs in diffs_by_centre
        )
    )


def find_nearest_centre(
    features: Sequence[str], centres: np.ndarray
) -> tuple[Column, Column]:
    """Return the index of each row's nearest centre and the Euclidean distance to it. Ties use the lowest index."""
    sq_distances = _squared_distance_array(features, centres)
    return (array_position(sq_distances, array_min(sq_distances)) - 1).cast(
        "int"
    ), sqrt(array_min(sq_distances))


def _squared_distance_matrix(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return squared distances with one row per centre and one column per point."""
    return sum(
        (point_coords - centre_coords[:, None]) ** 2
        for point_coords, centre_coords in zip(points.T, centres.T)
    )


def _compute_cluster_stats(
    points: np.ndarray, weight: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return point labels and each cluster's total weight and weighted sums of squared distances and coordinates."""
    sq_distances = _squared_distance_matrix(points, centres)
    labels = sq_distances.argmin(axis=0)
    terms = (1, sq_distances.min(axis=0), *points.T)
    return labels, np.column_stack(
        [np.bincount(labels, weight * term, len(centres)) for term in terms]
    )


def _build_clustering(anchors: np.ndarray, stats: np.ndarray) -> Clustering:
    sizes = stats[:, 0]
    centres = np.divide(
        stats[:, 2:], sizes[:, None], out=anchors.copy(), where=sizes[:, None] > 0
    )
    cluster_inertia = stats[:, 1] - sizes * ((centres - anchors) ** 2).sum(axis=1)
    return Clustering(
        anchors,
        centres,
        sizes.astype(np.int64),
        float(np.maximum(cluster_inertia, 0).sum()),
    )


def _update_centres(model: Clustering, candidates: np.ndarray) -> np.ndarray:
    """Return the centres, relocating each empty cluster to the candidate farthest from its nearest centre."""
    centres = model.centres.copy()
    for empty_cluster in np.flatnonzero(model.sizes == 0):
        centres[empty_cluster] = candidates[
            _squared_distance_matrix(candidates, centres).min(axis=0).argmax()
        ]
    return centres


def _assign_clusters(
    points_df: DataFrame, steps: list[_Step]
) -> list[tuple[Clustering, float]]:
    """Compute each step's clustering and the total weight of its reassigned points in a single pass."""
    num_features = steps[0][0].shape[1]

    def compute_batch_stats(batch: pa.RecordBatch) -> np.ndarray:
        matrix = np.asfortranarray(as_matrix(batch["point"], num_features))
        weight = batch["weight"].to_numpy()
        step_stats = []
        for centres, prev_centres in steps:
            labels, stats = _compute_cluster_stats(matrix, weight, centres)
            reassigned_weight = (
                0
                if prev_centres is None
                else weight[
                    labels
                    != _squared_distance_matrix(matrix, prev_centres).argmin(axis=0)
                ].sum()
            )
            step_stats.append(np.append(stats, reassigned_weight))
        return np.concatenate(step_stats)

    end_offsets = np.cumsum(
        [len(centres) * (num_features + 2) + 1 for centres, _ in steps]
    )
    return [
        (_build_clustering(centres, stats[:-1].reshape(len(centres), -1)), stats[-1])
        for (centres, _), stats in zip(
            steps, np.split(sum_batches(points_df, compute_batch_stats), end_offsets)
        )
    ]


def _sample_candidate_centres(
    points_df: DataFrame, num_features: int, sample_size: int, seed: int
) -> np.ndarray:
    """Sample distinct points in rounds, in proportion to weight times squared distance to earlier candidates."""
    candidates = np.empty((0, num_features))
    for round_id in range(_DRAWS):
        sampling_weight = col("weight") * (
            _min_squared_distance(candidates) if len(candidates) else 1
        )
        priorities_df = points_df.select(
            "point",
            (sampling_weight / -log(uniform("point", seed, round_id))).alias("lot"),
        )
        sampled_points = [
            row.point
            for row in priorities_df.orderBy(desc("lot")).limit(sample_size).collect()
            if row.lot > 0
        ]
        candidates = np.vstack([candidates, *sampled_points])
        if len(sampled_points) < sample_size:
            break
    return candidates


def _min_squared_distance(centres: np.ndarray) -> Column:
    @arrow_udf("double")
    def min_sq_distance_udf(points: pa.Array) -> pa.Array:
        return pa.array(
            _squared_distance_matrix(as_matrix(points, centres.shape[1]), centres).min(
                axis=0
            )
        )

    return min_sq_distance_udf("point")


def _start(
    points: np.ndarray, weight: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Initialize one run's centres with greedy k-means++ and Lloyd's iterations on the weighted summary."""
    centres = points[rng.choice(len(points), 1, p=weight / weight.sum())]
    while len(centres) < k:
        sq_distances = _squared_distance_matrix(points, centres).min(axis=0)
        candidates = points[
            rng.choice(
                len(points),
                2 + int(math.log(k)),
                p=weight * sq_distances / (weight @ sq_distances),
            )
        ]
        centres = np.vstack(
            [
                centres,
                candidates[
                    (
                        np.minimum(
                            _squared_distance_matrix(points, candidates), sq_distances
                        )
                        @ weight
                    ).argmin()
                ],
            ]
        )
    for _ in range(_MAX_ITERATIONS):
        model = _build_clustering(
            centres, _compute_cluster_stats(points, weight, centres)[1]
        )
        centres = _update_centres(model, points)
        if np.array_equal(centres, model.anchors):
            break
    return centres[np.lexsort(centres.T)]


def fit_kmeans(
    df: DataFrame,
    features: Sequence[str],
    cluster_counts: Iterable[int],
    starts: int = STARTS,
    seed: int = 42,
) -> list[Clustering]:
    """Return the best clustering for each k in ascending order, capping k at the number of distinct points."""
    cluster_counts = list(cluster_counts)
    weighted_df = df.groupBy(*features).agg(count("*").alias("weight"))
    points_df = materialize(
        weighted_df.select(array(*features).alias("point"), "weight"), "points"
    )
    candidates = _sample_candidate_centres(
        points_df, len(features), max(_CANDIDATES_PER_DRAW, *cluster_counts), seed
    )
    if not len(candidates):
        return []
    [(summary, _)] = _assign_clusters(points_df, [(candidates, None)])

    k_values = sorted({min(k, len(candidates)) for k in cluster_counts})
    initial_centres = (
        _start(
            summary.centres, summary.sizes, k, np.random.default_rng([seed, k, run_id])
        )
        for k in k_values
        for run_id in range(starts)
    )
    unique_steps = {centres.tobytes(): (centres, None) for centres in initial_centres}
    active, converged = [
        model for model, _ in _assign_clusters(points_df, list(unique_steps.values()))
    ], []

    def select_best_model(k: int) -> Clustering:
        models = (model for model in converged + active if len(model.sizes) == k)
        return min(models, key=lambda model: (not model.sizes.all(), model.inertia))

    for _ in range(_MAX_ITERATIONS):
        if not active:
            break
        results = _assign_clusters(
            points_df,
            [(_update_centres(model, candidates), model.anchors) for model in active],
        )
        updates, active = zip(active, results), []
        for model, (updated_model, reassigned_weight) in updates:
            if (
                model.sizes.all()
                and reassigned_weight <= _SETTLED_SHARE * model.sizes.sum()
            ):
                converged.append(model)
            else:
                active.append(updated_model)
    return [select_best_model(k).largest_first() for k in k_values]
