import pytest
from pyspark.sql.functions import col, when

import corpus_pipeline
from hitloom.llm.frames import stored
from hitloom.llm.queries import read
from tests.llm import brute_force
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    create_docs_df,
    in_order,
    make_edge_case_docs,
    read_table_rows,
)


def run_pipeline_stages(spark, docs_df, data_dir):
    """Run the pipeline and return each stage's input and output rows, keyed by stage name."""
    dfs = [docs_df]
    for name, stage in corpus_pipeline.STAGES:
        dfs.append(stored(stage(spark, dfs[-1], data_dir), name))
    assert all(df.dtypes == docs_df.dtypes for df in dfs[:-1])
    rows = [df.collect() for df in dfs]
    return {
        name: pair
        for (name, _), pair in zip(corpus_pipeline.STAGES, zip(rows, rows[1:]))
    }


def rows_to_docs(rows):
    return in_order((row.doc_id, row.text) for row in rows)


@pytest.fixture(scope="module")
def stages(spark, data_dir):
    return run_pipeline_stages(spark, read(spark, data_dir, "documents"), data_dir)


def test_language_id_stage_keeps_prose_unchanged(stages):
    before, after = stages["language_id"]
    assert set(after) <= set(before)
    assert len(after) >= 0.98 * len(before)


def test_line_dedup_stage_removes_duplicate_lines_and_drops_emptied_docs(stages):
    before, after = stages["line_dedup"]
    deduped = brute_force.remove_duplicate_lines(rows_to_docs(before))
    assert rows_to_docs(after) == in_order(
        (doc_id, text)
        for doc_id, text, n_lines, n_removed in deduped
        if n_removed < n_lines
    )
    assert all(row.n_chars == len(row.text) for row in after)


def test_near_duplicates_stage_keeps_first_doc_per_cluster(stages):
    before, after = stages["near_duplicates"]
    similar_pairs = brute_force.find_similar_pairs(
        [brute_force.shingle_set(row.text) for row in before], 75
    )
    roots = brute_force.component_ids([row.doc_id for row in before], similar_pairs)
    assert similar_pairs
    assert in_order(after) == in_order(
        row for row, root in zip(before, roots) if row.doc_id == root
    )


def test_decontamination_stage_drops_or_trims_only_contaminated_docs(stages, data_dir):
    (before, after), items = stages["decontamination"], read_table_rows(
        data_dir, "benchmark", "item_id", "text"
    )
    match_counts = [
        len(matches)
        for matches, _ in brute_force.find_benchmark_matches(
            [row.text for row in before], items
        )
    ]
    assert {row.doc_id for row in after} == {
        row.doc_id
        for row, count in zip(before, match_counts)
        if not count or 20 * count < len(brute_force.tokenize_normalized(row.text))
    }
    assert {row for row, count in zip(before, match_counts) if not count} <= set(after)
    assert not any(
        matches
        for matches, _ in brute_force.find_benchmark_matches(
            [row.text for row in after], items
        )
    )


def test_pipeline_packs_all_retained_docs(spark, stages, data_dir):
    before, after = stages["packing"]
    assert sorted(row.doc_id for row in after if row.piece == 0) == sorted(
        row.doc_id for row in before
    )
    pieces = (
        corpus_pipeline.run(spark, data_dir).select("doc_id", "piece", "ids").collect()
    )
    assert in_order(pieces) == in_order(
        (row.doc_id, row.piece, row.ids) for row in after
    )


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("line_dedup", 2),
        ("near_duplicates", 3),
        ("decontamination", 0),
        ("language_id", 4),
    ],
)
def test_filter_stages_handle_edge_case_docs_and_preserve_extra_columns(
    spark, data_dir, name, dropped
):
    docs_df = create_docs_df(spark, make_edge_case_docs()).withColumn(
        "lang", when(col("doc_id") > 0, "xx")
    )
    filtered_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, data_dir)
    assert filtered_df.dtypes == docs_df.dtypes
    assert filtered_df.select(*CONFLICTING_COLUMNS).collect() == [
        ("extra",) * len(CONFLICTING_COLUMNS)
    ] * (len(make_edge_case_docs()) - dropped)


def test_packing_stage_handles_edge_case_docs(spark, data_dir):
    packed_df = corpus_pipeline.pack_sequences(
        spark, create_docs_df(spark, make_edge_case_docs()), data_dir
    )
    assert in_order(
        packed_df.filter("piece = 0").select("doc_id").collect()
    ) == in_order(doc[:1] for doc in make_edge_case_docs())


def test_all_stages_handle_empty_input(spark, data_dir):
    assert run_pipeline_stages(
        spark, read(spark, data_dir, "documents").limit(0), data_dir
    )["packing"] == ([], [])
