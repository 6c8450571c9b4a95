from hashlib import sha256
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hitloom.llm import queries
from hitloom.llm.arrays import sizes_to_offsets
from hitloom.llm.fm_index import FMIndex, WaveletTree
from hitloom.llm.substrings import remove_repeated_passages
from tests.llm.brute_force import remove_duplicate_spans, windows, words_of
from tests.llm.corpus import (
    replace_random_words,
    create_docs_df,
    in_order,
    make_edge_case_docs,
    generate_words,
    read_table_rows,
)


def assert_matches_reference(spark, docs, window_words=35, **options):
    result = remove_repeated_passages(
        create_docs_df(spark, docs), window_words, **options
    ).collect()
    deduped = remove_duplicate_spans([text for _, text in docs], window_words)
    assert in_order(
        (row.doc_id, row.n_words, row.n_removed, words_of(row.text)) for row in result
    ) == in_order(
        (
            doc_id,
            len(words_of(text)),
            len(words_of(text)) - len(remaining_words),
            remaining_words,
        )
        for (doc_id, text), remaining_words in zip(docs, deduped)
    )
    return result


@pytest.mark.parametrize("size", [1, 64, 200])
def test_wavelet_ranks_count_occurrences(size):
    symbols = np.random.default_rng(size).integers(11, size=size)
    tree = WaveletTree(symbols, 11)
    for symbol in range(11):
        assert (
            tree.rank(np.full(size + 1, symbol), np.arange(size + 1))
            == sizes_to_offsets(symbols == symbol)
        ).all()


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.lists(st.integers(1, 3), min_size=1, max_size=20), st.integers(1, 2)
        ),
        min_size=1,
    )
)
def test_matching_statistics_return_longest_repeated_phrase_lengths(entries):
    def count_occurrences(phrase):
        return sum(
            copies * windows(sequence, len(phrase)).count(tuple(phrase))
            for sequence, copies in entries
        )

    sequences, copies = zip(*entries)
    symbols = np.concatenate(sequences)
    offsets = sizes_to_offsets(list(map(len, sequences)))
    assert FMIndex(symbols, offsets, np.array(copies)).matching_statistics(
        symbols, offsets
    ).tolist() == [
        sum(
            count_occurrences(sequence[start:end]) > 1
            for end in range(start + 1, len(sequence) + 1)
        )
        for sequence in sequences
        for start in range(len(sequence))
    ]


def test_repeated_passages_matches_brute_force(spark, data_dir):
    docs = read_table_rows(data_dir, "documents", "doc_id", "text")
    assert in_order(queries.repeated_passages(spark, data_dir).collect()) == in_order(
        (
            doc_id,
            len(words_of(text)),
            len(words_of(text)) - len(remaining_words),
            sha256(" ".join(remaining_words).encode()).hexdigest(),
        )
        for (doc_id, text), remaining_words in zip(
            docs, remove_duplicate_spans([text for _, text in docs], 35)
        )
    )


def test_handles_edge_case_docs_and_window_length_boundary(spark):
    full_window = generate_words(1, 35)
    short_passage = generate_words(2, 34)
    docs = make_edge_case_docs() + [
        (1, "First\nline " + " ".join(full_window) + " last\tline"),
        (2, "\n".join(full_window)),
        (3, " ".join([*short_passage, "between", *short_passage])),
    ]
    rows = {row.doc_id: row for row in assert_matches_reference(spark, docs)}
    assert (rows[1].text, rows[1].removed_spans) == (
        "First\nline last\tline",
        [(2, 37)],
    )
    assert (rows[3].n_removed, rows[9001].text, rows[9007].text, rows[1].row) == (
        0,
        None,
        "",
        "extra",
    )


def test_deduplicates_frequent_passage_across_shards(spark):
    passage = generate_words(3, 50)
    texts = [
        generate_words(100 + seed, 30)
        + replace_random_words(passage, seed, seed % 2)
        + generate_words(500 + seed, 30)
        for seed in range(150)
    ]
    assert_matches_reference(
        spark,
        [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)],
        shard_words=4000,
    )


def test_short_windows_with_two_word_vocabulary(spark):
    rng = Random(4)
    assert_matches_reference(
        spark,
        [
            (doc_id, " ".join(rng.choices("ab", k=rng.randrange(60))))
            for doc_id in range(40)
        ],
        15,
    )


def test_handles_empty_input(spark):
    assert_matches_reference(spark, [])
