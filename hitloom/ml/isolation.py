"""Isolation forest (Liu, Ting and Zhou, 2008) with training and scoring on the executors.

Only the per-tree samples are shuffled and only the fitted trees are collected, so the cost beyond two
scans is independent of table size.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, col, explode, floor, lit, sequence

from hitloom.functions.chance import uniform
from hitloom.ml.arrays import as_matrix

TREES = 300
SAMPLE_ROWS = 256


def average_path_length(rows: int) -> float:
    """Return the expected number of random splits needed to isolate one of ``rows`` distinct points."""
    if rows <= 2:
        return rows - 1.0
    return 2 * (math.log(rows - 1) + np.euler_gamma) - 2 * (rows - 1) / rows


def _grow_tree(points: np.ndarray, rng: np.random.Generator) -> dict[str, np.ndarray]:
    """Build a tree in heap order: node n has children 2n and 2n + 1. Leaves before max depth route all points left."""
    max_depth = math.ceil(math.log2(len(points)))
    num_leaves = 2**max_depth
    feature = np.zeros(num_leaves, np.int32)
    threshold = np.full(num_leaves, np.inf)
    path = np.zeros(num_leaves)
    stack = [(1, 0, points)]
    while stack:
        node, depth, node_points = stack.pop()
        low = node_points.min(axis=0)
        high = node_points.max(axis=0)
        splittable_features = np.flatnonzero(high > low)
        if depth == max_depth or not len(splittable_features):
            path[(node << (max_depth - depth)) - num_leaves] = (
                depth + average_path_length(len(node_points))
            )
            continue
        feature[node] = axis = splittable_features[
            rng.integers(len(splittable_features))
        ]
        threshold[node] = min(
            rng.uniform(low[axis], high[axis]), np.nextafter(high[axis], -np.inf)
        )
        right_mask = node_points[:, axis] > threshold[node]
        stack += [
            (2 * node, depth + 1, node_points[~right_mask]),
            (2 * node + 1, depth + 1, node_points[right_mask]),
        ]
    return {
        "feature": feature,
        "threshold": threshold,
        "path": path / average_path_length(len(points)),
    }


@dataclass(frozen=True)
class IsolationForest:
    """A fitted forest stored as split features, split thresholds and normalized path lengths, one row per tree."""

    feature: np.ndarray
    threshold: np.ndarray
    path: np.ndarray

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        key: str,
        features: Sequence[Column],
        rows: int,
        num_trees: int = TREES,
        sample_size: int = SAMPLE_ROWS,
        seed: int = 42,
    ) -> "IsolationForest":
        """Fit each tree on its own uniform sample of ``df``, given its unique ``key`` and row count ``rows``."""
        # Assign rows to random buckets safely larger than the sample size, repeating until every tree has a bucket.
        num_buckets = max(rows // (2 * sample_size + 64), 1)
        round_id = col("deal")
        bucketed_df = (
            df.withColumn(
                "deal", explode(sequence(lit(0), lit((num_trees - 1) // num_buckets)))
            )
            .withColumn(
                "tree",
                round_id * num_buckets
                + floor(uniform(key, seed, round_id) * num_buckets),
            )
            .filter(col("tree") < num_trees)
            .select(
                "tree",
                uniform(key, seed, round_id).alias("luck"),
                array(*features).alias("point"),
            )
        )
        num_features = len(features)

        def fit_tree(bucket: pa.Table) -> pa.Table:
            tree_id = bucket["tree"][0].as_py()
            points = as_matrix(bucket.sort_by("luck")["point"], num_features)[
                :sample_size
            ]
            nodes = _grow_tree(points, np.random.default_rng([seed, tree_id]))
            return pa.table(
                {
                    "tree": [tree_id],
                    **{name: [values] for name, values in nodes.items()},
                }
            )

        tree_schema = (
            "tree long, feature array<int>, threshold array<double>, path array<double>"
        )
        num_partitions = min(num_trees, df.sparkSession.sparkContext.defaultParallelism)
        tree_rows = (
            bucketed_df.repartition(num_partitions, "tree")
            .groupBy("tree")
            .applyInArrow(fit_tree, tree_schema)
            .collect()
        )
        _, *fields = zip(*sorted(tree_rows))
        return cls(*map(np.array, fields))

    def score(self, features: Sequence[Column]) -> Column:
        """Return an anomaly score column between 0 and 1. Rows isolated in fewer splits score higher."""
        num_features = len(features)

        @arrow_udf("double")
        def isolation_score(points: pa.Array) -> pa.Array:
            return pa.array(self.score_points(as_matrix(points, num_features)))

        return isolation_score(array(*features))

    def score_points(self, points: np.ndarray) -> np.ndarray:
        """Compute anomaly scores for a batch of points."""
        num_trees, num_leaves = self.path.shape
        flat_points = points.ravel()
        row_offsets = np.arange(len(points)) * points.shape[1]
        total_path_length = np.zeros(len(points))
        for feature, threshold, path in zip(self.feature, self.threshold, self.path):
            node = np.ones(len(points), dtype=np.intp)
            for _ in range(num_leaves.bit_length() - 1):
                node += node + (
                    flat_points.take(row_offsets + feature.take(node))
                    > threshold.take(node)
                )
            total_path_length += path.take(node - num_leaves)
        return np.exp2(-total_path_length / num_trees)
