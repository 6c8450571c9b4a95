from hashlib import sha256
from random import Random

from hitloom.llm import queries
from hitloom.llm.lines import remove_repeated_lines
from tests.llm.brute_force import remove_duplicate_lines
from tests.llm.corpus import (
    create_docs_df,
    in_order,
    make_edge_case_docs,
    read_table_rows,
)


def test_repeated_lines_matches_brute_force(spark, data_dir):
    expected = remove_duplicate_lines(
        read_table_rows(data_dir, "documents", "doc_id", "text")
    )
    assert in_order(queries.repeated_lines(spark, data_dir).collect()) == in_order(
        (doc_id, n_lines, n_removed, sha256(text.encode()).hexdigest())
        for doc_id, text, n_lines, n_removed in expected
    )


def test_merges_overlapping_windows_and_keeps_first_occurrence(spark):
    docs = [(2, "x\na\nb\nc\nd\ny\nb\nc\nd"), (1, "a\nb\nc\nd"), (3, "a\nb\nz\nc\nd")]
    result = remove_repeated_lines(create_docs_df(spark, docs)).select(
        "doc_id", "text", "removed_lines", "_key"
    )
    assert in_order(result.collect()) == [
        (1, "a\nb\nc\nd", [], "extra"),
        (2, "x\ny", [(1, 5), (6, 9)], "extra"),
        (3, "a\nb\nz\nc\nd", [], "extra"),
    ]


def test_edge_case_docs_and_low_cardinality_lines(spark):
    rng = Random(1)
    docs = [
        (doc_id, "\n".join(rng.choices(["a", "b", "c", "ab", ""], k=rng.randrange(12))))
        for doc_id in range(60)
    ]
    docs += [
        *make_edge_case_docs(),
        (100, "\n".join(f"line {index % 20_000}" for index in range(50_000))),
    ]
    result = remove_repeated_lines(create_docs_df(spark, docs)).select(
        "doc_id", "text", "n_lines", "n_removed_lines"
    )
    assert in_order(result.collect()) == in_order(remove_duplicate_lines(docs))


def test_empty_table(spark):
    assert remove_repeated_lines(create_docs_df(spark, [])).collect() == []
