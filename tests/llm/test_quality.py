import zlib

import numpy as np
import pytest
from pyspark.sql.functions import expr, struct

from hitloom.llm import queries
from hitloom.llm.boosting import sigmoid
from hitloom.llm.lasso import lasso_logistic
from hitloom.llm.quality import fit_quality_rules, fit_rules, score_quality
from hitloom.llm.text_statistics import STATISTICS, with_statistics
from tests.llm.corpus import (
    create_docs_df,
    in_order,
    make_edge_case_docs,
    read_table_rows,
)


def test_computes_statistics_for_short_text(spark):
    row = (
        with_statistics(create_docs_df(spark, [(1, "Go Go now.\nab#1\nab#1")]))
        .first()
        .statistics
    )
    expected = [
        5,
        3.2,
        0.4,
        0.6,
        0.4,
        0.4,
        2 / 16,
        2 / 16,
        1 / 16,
        2 / 16,
        5 / 3,
        2 / 3,
        1 / 3,
    ]
    assert list(row) == pytest.approx(expected)


def test_lasso_satisfies_optimality_conditions():
    rng = np.random.default_rng(0)
    design = np.column_stack([np.ones(500), rng.random((500, 8)) < 0.4])
    labels = rng.random(500) < sigmoid(3 * design[:, 1] - 2 * design[:, 2])
    penalties = np.array([0, *[10.0] * 8])
    weights = lasso_logistic(design, labels, penalties)
    gradient = (sigmoid(design @ weights) - labels) @ design
    assert weights[1] > 0 > weights[2] and (weights[3:] == 0).sum() >= 5
    assert (
        np.where(
            weights == 0,
            abs(gradient) - penalties,
            abs(gradient + penalties * np.sign(weights)),
        ).max()
        < 0.1
    )


def test_fit_rules_learns_conjunction_and_compiled_scores_match_numpy(spark):
    features = np.random.default_rng(1).random((2000, len(STATISTICS)))
    labels = (features[:, 2] > 0.4) & (features[:, 7] <= 0.6)
    rules = fit_rules(features[:1500], labels[:1500].astype(int))
    margins = rules.intercept + sum(
        weight * np.all([condition.holds(features) for condition in rule], axis=0)
        for rule, weight in rules.weights.items()
    )
    stats_df = spark.createDataFrame(features.tolist(), list(STATISTICS)).select(
        struct("*").alias("statistics")
    )
    assert [
        score for score, in stats_df.select(rules.compile()).collect()
    ] == pytest.approx(sigmoid(margins))
    assert ((margins > 0) == labels)[1500:].mean() > 0.97
    assert len(rules.weights) < 25


def test_accuracy_on_held_out_docs(spark, data_dir):
    labels = dict(read_table_rows(data_dir, "labels", "doc_id", "quality"))
    rows = queries.document_quality(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    is_correct = [
        row.predicted == labels[row.doc_id]
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    assert np.mean(is_correct) >= 0.93


def test_held_out_labels_do_not_leak_into_training(spark, small_data_dir, tmp_path):
    flipped_label = expr("if(crc32(string(doc_id)) % 4 = 2, 1 - quality, quality)")
    labels_df = queries.read(spark, small_data_dir, "labels")
    labels_df.withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    queries.read(spark, small_data_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    original_rows, flipped_rows = (
        queries.document_quality(spark, input_dir).collect()
        for input_dir in (small_data_dir, str(tmp_path))
    )
    assert in_order(original_rows) == in_order(flipped_rows)


@pytest.mark.parametrize(
    ("labels", "low", "high"),
    [
        ([], 0.5, 0.5),
        ([(9004, 1), (9005, 1)], 0.9, 1),
        (
            [
                (9001, 0),
                (9002, 0),
                (9004, 1),
                (9004, 1),
                (9004, 0),
                (9005, 1),
                (None, 1),
                (9006, None),
                (7, 0),
            ],
            0,
            1,
        ),
    ],
)
def test_handles_edge_case_docs_and_labels(spark, labels, low, high):
    docs_df = create_docs_df(spark, make_edge_case_docs())
    rules = fit_quality_rules(
        docs_df, spark.createDataFrame(labels, "doc_id long, quality int")
    )
    rows = score_quality(docs_df, rules).collect()
    assert len(rows) == len(make_edge_case_docs())
    assert all(low <= row.score <= high for row in rows)
    assert len({(row.text or "", row.score) for row in rows}) == len(
        {row.text or "" for row in rows}
    )
    assert score_quality(create_docs_df(spark, []), rules).collect() == []
