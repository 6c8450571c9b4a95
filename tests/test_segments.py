import numpy as np
import pyarrow as pa
import pytest

from hitloom import schemas
from hitloom.ml import arrays, kmeans
from hitloom.operators import scaling, segments, users
from hitloom.queries import unusual, visitors
from hitloom.queries.inputs import table
from tests import builders


def create_feature_matrix(spark, **columns):
    num_rows = len(next(iter(columns.values())))
    profiles = spark.createDataFrame(
        pa.table({"user_id": [str(n) for n in range(num_rows)], **columns})
    )
    return scaling.select_features(profiles, ["user_id"], list(columns))


def reference_inertia(points, k):
    """Return the lowest inertia from ten in-memory k-means runs with k-means++ initialization."""
    rng, inertias = np.random.default_rng(0), []
    for _ in range(10):
        centroids = points[rng.integers(len(points), size=1)]
        while len(centroids) < k:
            sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2).min(axis=1)
            centroids = np.vstack(
                [
                    centroids,
                    points[
                        rng.choice(len(points), p=sq_distances / sq_distances.sum())
                    ],
                ]
            )
        for _ in range(40):
            sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            centroids = np.array(
                [
                    points[sq_distances.argmin(axis=1) == label].mean(axis=0)
                    for label in range(k)
                ]
            )
        inertias.append(sq_distances.min(axis=1).sum())
    return min(inertias)


@pytest.fixture(scope="module")
def points(spark, folder):
    return (
        visitors.user_matrix_robust(spark, folder)
        .toPandas()
        .set_index("user_id")
        .sort_index()
    )


@pytest.fixture(scope="module")
def members(spark, folder):
    return (
        visitors.user_segments(spark, folder)
        .toPandas()
        .set_index("user_id")
        .sort_index()
    )


def test_scaling_preserves_outliers_when_iqr_is_zero(spark):
    matrix = create_feature_matrix(
        spark, spike=[5, 5, 5, 5, 9], flat=[0.1] * 5, gaps=[None, 0, 0, 0, 0]
    )
    robust = scaling.scale_features(matrix, ["spike", "flat", "gaps"], "robust")
    assert sorted(robust.drop("user_id").collect()) == [(0, 0, 0)] * 4 + [(4, 0, 0)]
    standard = scaling.scale_features(matrix, ["spike", "flat"], "standard").toPandas()
    assert (
        list(standard.spike) == pytest.approx([-0.5] * 4 + [2])
        and not standard.flat.any()
    )


def test_invalid_arguments_raise_value_error(spark):
    sessions = builders.make_df(spark, [builders.session("s", "u")], schemas.SESSIONS)
    with pytest.raises(
        ValueError, match=r"shoe_size \(available: user_id, session_count"
    ):
        segments.user_matrix(sessions, ["shoe_size"])
    with pytest.raises(ValueError, match="robust, standard, none"):
        segments.user_matrix(sessions, scaling="minmax")
    with pytest.raises(ValueError, match="two visitors"):
        segments.fit_segments(create_feature_matrix(spark, x=[1.0]))
    with pytest.raises(ValueError, match="two segments"):
        segments.fit_segments(create_feature_matrix(spark, x=[1.0, 2.0]), segments=1)


def test_segment_count_is_capped_at_distinct_point_count(spark):
    matrix = create_feature_matrix(spark, x=[1.0, 1.0, 1.0, -7.0])
    assignments, fit = segments.fit_segments(matrix)
    assert sorted(assignments.collect()) == [
        ("0", 0, 0.0),
        ("1", 0, 0.0),
        ("2", 0, 0.0),
        ("3", 1, 0.0),
    ]
    assert fit.centres.tolist() == [[1.0], [-7.0]]
    assert segments.sweep_segment_counts(matrix).collect() == [(2, 4, 48.0, 0.0, 1, 3)]


def test_clustering_converges_near_reference_inertia(points, members):
    centroids = points.groupby(members.segment_label).mean()
    distances = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assigned_distances = distances[np.arange(len(points)), members.segment_label]
    assert list(centroids.index) == [0, 1, 2]
    np.testing.assert_allclose(
        members.distance_to_center, assigned_distances, atol=1e-9
    )
    assert np.mean(assigned_distances <= distances.min(axis=1)) >= 0.99
    assert (assigned_distances**2).sum() <= 1.05 * reference_inertia(
        points.to_numpy(), 3
    )


def test_segment_count_sweep_matches_in_memory_fits(spark, folder, points):
    sweep = visitors.segment_count_sweep(spark, folder).toPandas()
    assert list(sweep.k) == list(range(2, 9)) and sweep.inertia.is_monotonic_decreasing
    assert list(sweep.total_inertia) == pytest.approx(
        [((points - points.mean()) ** 2).sum().sum()] * 7
    )
    assert (sweep.users == len(points)).all() and (sweep.smallest_segment >= 1).all()
    for fit in sweep.itertuples():
        assert fit.inertia <= 1.05 * reference_inertia(points.to_numpy(), fit.k)


def test_summary_and_conversion_metrics_match_segment_assignments(
    spark, folder, members
):
    unscaled = (
        visitors.user_matrix_raw(spark, folder)
        .toPandas()
        .set_index("user_id")
        .groupby(members.segment_label)
    )
    summary = (
        visitors.segment_users(spark, folder)
        .toPandas()
        .set_index("segment_label")
        .sort_index()
    )
    assert list(summary.pop("users")) == list(unscaled.size())
    np.testing.assert_allclose(summary, unscaled.mean())

    flags = unusual.robust_z_scores(spark, folder).select(
        "session_id", "statistical_outlier"
    )
    sessions = (
        table(spark, folder, "session_history")
        .join(flags, "session_id")
        .toPandas()
        .join(members, "user_id")
    )
    assert sorted(visitors.segment_conversion(spark, folder).collect()) == [
        (
            label,
            group.user_id.nunique(),
            group.user_id[group.converted].nunique(),
            len(group),
            group.converted.sum(),
        )
        + (group.converted.mean(), group.statistical_outlier.sum())
        for label, group in sessions.groupby("segment_label")
    ]


def test_kmeans_selects_best_run_despite_high_initial_inertia(spark, monkeypatch):
    # Splitting the points on y converges immediately; splitting on x starts with higher inertia but ends lower.
    initial_centroids = iter(
        [np.array([[9.5, 0.0], [9.5, 9.0]]), np.array([[0.0, 4.5], [1.0, 4.5]])]
    )
    monkeypatch.setattr(kmeans, "_start", lambda *_: next(initial_centroids))
    matrix = create_feature_matrix(
        spark, x=np.repeat(np.arange(20.0), 2), y=[0.0, 9.0] * 20
    )
    [fit] = kmeans.fit_kmeans(matrix, ["x", "y"], [2], starts=2)
    assert fit.centres[:, 1].tolist() == [4.5, 4.5]


def test_sum_batches_tree_aggregates_partial_sums(spark, monkeypatch):
    monkeypatch.setattr(arrays, "_FAN_IN", 2)
    df = spark.range(100, numPartitions=7).where("id >= 20")
    sums = arrays.sum_batches(
        df, lambda batch: np.array([len(batch), batch["id"].to_numpy().sum()], float)
    )
    assert sums.tolist() == [80, sum(range(20, 100))]
