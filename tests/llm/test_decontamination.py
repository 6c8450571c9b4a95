from hashlib import sha256
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hitloom.llm import queries
from hitloom.llm.automaton import SuffixAutomaton
from hitloom.llm.decontamination import decontaminate
from tests.llm.brute_force import find_benchmark_matches, tokenize_normalized
from tests.llm.corpus import (
    create_docs_df,
    in_order,
    make_edge_case_docs,
    generate_words,
    read_table_rows,
)


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def assert_matches_reference(spark, docs, items, window_words=13, **options):
    rows = decontaminate(
        create_docs_df(spark, docs), benchmark(spark, items), window_words, **options
    ).collect()
    matches = find_benchmark_matches([text for _, text in docs], items, window_words)
    assert in_order(
        (row.doc_id, row.n_hit, row.item_ids, tokenize_normalized(row.text))
        for row in rows
    ) == in_order(
        (
            doc_id,
            len(positions),
            ids,
            [
                word
                for i, word in enumerate(tokenize_normalized(text))
                if i not in positions
            ],
        )
        for (doc_id, text), (positions, ids) in zip(docs, matches)
    )
    return {row.doc_id: row for row in rows}


@settings(deadline=None, database=None)
@given(st.lists(st.text("abc", max_size=12), max_size=5), st.text("abcd", max_size=30))
def test_suffix_automaton_tracks_longest_match(items, text):
    lengths = [
        length
        for _, length in SuffixAutomaton(map(str.encode, items)).stream(text.encode())
    ]
    assert lengths == [
        sum(any(text[start:end] in item for item in items) for start in range(end))
        for end in range(1, len(text) + 1)
    ]


def test_benchmark_overlap_matches_brute_force(spark, data_dir):
    docs = read_table_rows(data_dir, "documents", "doc_id", "text")
    matches = find_benchmark_matches(
        [text for _, text in docs],
        read_table_rows(data_dir, "benchmark", "item_id", "text"),
    )
    sizes = [len(tokenize_normalized(text)) for _, text in docs]
    assert any(positions for positions, _ in matches)
    assert in_order(queries.benchmark_overlap(spark, data_dir).collect()) == in_order(
        (
            doc_id,
            size,
            len(positions),
            len(ids),
            sha256(",".join(ids).encode()).hexdigest(),
            20 * len(positions) >= size > 0,
        )
        for (doc_id, _), size, (positions, ids) in zip(docs, sizes, matches)
    )


def test_edge_case_inputs_and_contamination_threshold(spark):
    item = [f"word{index}" for index in range(20)]
    items = [
        (10, " ".join(item)),
        (9, " ".join(item[:13])),
        (9, "Other; words"),
        (None, "again"),
        (3, None),
        (4, "?"),
    ]
    docs = make_edge_case_docs() + [
        (1, "Before: " + ", ".join(item[:15]).upper() + "! After."),
        (2, " ".join(item[3:15])),
        (3, " ".join(item[7:] + generate_words(1, 247))),
        (4, " ".join(item[7:] + generate_words(1, 248))),
    ]
    rows = assert_matches_reference(spark, docs, items + items)
    assert (rows[1].text, rows[1].item_ids, rows[1].longest_match) == (
        "Before: After.",
        ["10", "9"],
        15,
    )
    assert [rows[doc].contaminated for doc in (1, 2, 3, 4, 9001, 9002)] == [
        True,
        False,
        True,
        False,
        False,
        False,
    ]
    assert (rows[9001].text, rows[9007].n_hit, rows[1]["_cut_text"]) == (
        None,
        500,
        "extra",
    )


@pytest.mark.parametrize("automaton_bytes", [1 << 20, 100])
def test_matches_nested_and_overlapping_items_in_single_or_multiple_passes(
    spark, automaton_bytes
):
    rng = Random(2)
    items, docs = (
        [
            (row_id, " ".join(rng.choices("abcde", k=rng.randint(2, max_words))))
            for row_id in range(count)
        ]
        for count, max_words in ((25, 9), (80, 40))
    )
    assert_matches_reference(spark, docs, items, 5, automaton_bytes=automaton_bytes)


def test_removes_span_that_meets_item_coverage_threshold(spark):
    docs = create_docs_df(spark, [(1, "x b c d y"), (2, "x b c y")])
    items = benchmark(spark, [(1, "a b c d e f")])
    assert dict(
        decontaminate(docs, items, item_coverage=0.5).select("doc_id", "text").collect()
    ) == {
        1: "x y",
        2: "x b c y",
    }


def test_empty_tables(spark):
    assert assert_matches_reference(spark, [], [(1, "a b")]) == {}
    assert assert_matches_reference(spark, [(1, "A b")], [])[1].text == "A b"
