import numpy as np
import pytest
from pyspark.sql.functions import lit

from hitloom.llm import neighbours, queries
from hitloom.llm.neighbours import find_near_duplicates
from tests.llm.brute_force import component_ids
from tests.llm.corpus import CONFLICTING_COLUMNS, in_order, read_table_rows


def embeddings(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def true_links(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return set(
        map(
            tuple,
            np.argwhere(np.triu(unit_vectors @ unit_vectors.T >= 0.9, 1)).tolist(),
        )
    )


def generate_clustered_vectors(cluster_sizes, noise, seed=0):
    rng = np.random.default_rng(seed)
    centroids = np.repeat(
        rng.standard_normal((len(cluster_sizes), 32)), cluster_sizes, axis=0
    )
    return rng.permutation(centroids + noise * rng.standard_normal(centroids.shape))


def test_near_duplicate_embeddings_matches_brute_force(spark, data_dir):
    ids, vectors = zip(*read_table_rows(data_dir, "embeddings", "vec_id", "embedding"))
    edges = true_links(np.array(vectors))
    assert in_order(
        queries.near_duplicate_embeddings(spark, data_dir).collect()
    ) == in_order(
        (ids[node], sum(node in edge for edge in edges), root, ids[node] == root)
        for node, root in enumerate(component_ids(ids, edges))
    )


def test_finds_pairs_near_threshold_without_false_positives(spark):
    vectors = generate_clustered_vectors(
        [1] * 1000 + [2] * 300 + [12] * 20 + [150], noise=0.32
    )
    result = find_near_duplicates(embeddings(spark, list(enumerate(vectors.tolist()))))
    actual = {(a, b) for a, b, _ in result.pairs.collect()}
    expected = true_links(vectors)
    assert actual <= expected
    assert len(actual) >= 0.98 * len(expected) and result.recall >= 0.98
    degrees = np.bincount(np.ravel(list(actual)), minlength=len(vectors))
    roots = component_ids(range(len(vectors)), actual)
    assert in_order(result.vectors.collect()) == in_order(
        (node, int(degrees[node]), root, node == root)
        for node, root in enumerate(roots)
    )


def test_nn_descent_and_neighbour_list_growth_recover_from_poor_projections(
    spark, monkeypatch
):
    for name, value in {
        "PROJECTIONS": 2,
        "BLOCK_VECTORS": 12,
        "LONGEST_LIST": 256,
    }.items():
        monkeypatch.setattr(neighbours, name, value)
    vectors = generate_clustered_vectors([1] * 100 + [200], noise=0.1)
    embeddings_df = embeddings(spark, list(enumerate(vectors.tolist())))
    with pytest.warns(UserWarning, match="Audited recall"):
        assert find_near_duplicates(embeddings_df, max_passes=0).recall < 0.2
    assert {
        (a, b) for a, b, _ in find_near_duplicates(embeddings_df).pairs.collect()
    } == true_links(vectors)


def test_degrees_are_exact_for_clusters_exceeding_neighbour_list_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "LONGEST_LIST", 32)
    monkeypatch.setattr("hitloom.llm.vectors.PART_VECTORS", 100)
    vectors = generate_clustered_vectors(
        [1] * 50 + [20, 90, 300], noise=np.resize([0.1, 0.3, 0.5, 0.6], (460, 1))
    )
    vectors = np.vstack([vectors, vectors[:40]])
    result = find_near_duplicates(embeddings(spark, list(enumerate(vectors.tolist()))))
    expected = true_links(vectors)
    degrees = np.bincount(np.ravel(list(expected)), minlength=len(vectors))
    assert ((degrees > 0) & (degrees < 32)).sum() > 50 < (degrees > 100).sum()
    assert in_order(result.vectors.collect()) == in_order(
        (node, int(degrees[node]), root, node == root)
        for node, root in enumerate(component_ids(range(len(vectors)), expected))
    )
    assert sorted(pair[:2] for pair in result.pairs.collect()) == sorted(
        pair for pair in expected if pair[1] < 460
    )


@pytest.mark.parametrize("size", [600, 1000])
def test_bridge_edge_connects_two_clusters_exceeding_neighbour_list_limit(spark, size):
    angles = np.radians([0] * size + [60] * size + [21, 39])
    noise = 0.002 * np.random.default_rng(0).standard_normal((len(angles), 30))
    vectors = np.column_stack([np.cos(angles), np.sin(angles), noise])
    edges = true_links(vectors)
    in_first_cluster = angles < np.radians(30)
    assert [(a, b) for a, b in edges if in_first_cluster[a] != in_first_cluster[b]] == [
        (2 * size, 2 * size + 1)
    ]
    rows = find_near_duplicates(
        embeddings(spark, list(enumerate(vectors.tolist())))
    ).vectors.collect()
    assert {row.component_id for row in rows} == {0}
    degrees = np.bincount(np.ravel(list(edges))).tolist()
    assert in_order(rows) == in_order(
        (node, degree, 0, node == 0) for node, degree in enumerate(degrees)
    )


def test_search_continues_with_unmeasured_recall_when_audit_sample_has_no_pairs(
    spark, monkeypatch
):
    attempts = []
    project = neighbours._NNDescent.project
    monkeypatch.setattr(
        neighbours._NNDescent,
        "project",
        lambda self, step: attempts.append(step) or project(self, step),
    )
    vectors = generate_clustered_vectors([1] * 200 + [2], noise=0.1)
    with pytest.warns(UserWarning, match="unmeasured"):
        embeddings_df = embeddings(spark, list(enumerate(vectors.tolist())))
        result = find_near_duplicates(embeddings_df, audit_vectors=4, max_passes=2)
    assert (result.recall, attempts) == (None, [0, 2])
    assert {(a, b) for a, b, _ in result.pairs.collect()} == true_links(vectors)


def test_audit_sample_scales_with_table_size_and_is_exact_across_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "AUDIT_BLOCK_VECTORS", 32)
    rows = list(enumerate(generate_clustered_vectors([3] * 1000, noise=0.01).tolist()))
    vectors_df = spark.createDataFrame(rows, "node long, vector array<double>")
    audit = neighbours._NNDescent(vectors_df, 0.9, 8).audit(
        audit_vectors=4, audit_share=0.02
    )
    nodes, degrees = zip(*audit.truth.collect())
    assert 40 <= len(set(nodes)) == len(nodes) <= 80
    assert set(degrees) == {2} and not audit.complete


def test_edge_case_vectors_and_large_exact_duplicate_cluster(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ] * 2
    exact_duplicates = [(100 + index, [0.0, -1.0]) for index in range(2000)]
    near_duplicates = [
        (21, [1.0, 0.1]),
        (21, [1.0, 0.1]),
        (None, [1e300, 0.0]),
        (20, [1e-320, 0.0]),
    ]
    rows = [
        *enumerate(invalid_vectors),
        *near_duplicates,
        (21, [-1.0, 0.0]),
        (22, [1.0, 0.1, 0.0]),
        *exact_duplicates,
    ]
    assert in_order(
        find_near_duplicates(embeddings(spark, rows)).vectors.collect()
    ) == in_order(
        [
            *((vec_id, 0, vec_id, True) for vec_id in (*range(12), 21, 22)),
            *((vec_id, 3, 20, vec_id == 20) for vec_id, _ in near_duplicates),
            *((vec_id, 1999, 100, vec_id == 100) for vec_id, _ in exact_duplicates),
        ]
    )


def test_empty_table(spark):
    result = find_near_duplicates(embeddings(spark, []))
    assert (result.vectors.collect(), result.pairs.collect(), result.recall) == (
        [],
        [],
        1.0,
    )
