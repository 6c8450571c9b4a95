from collections import Counter
from random import Random
from unittest.mock import patch

import numpy as np
import pytest

from hitloom.llm import queries
from hitloom.llm.jaccard import ShingleJoin, choose_required_matches
from tests.llm.brute_force import component_ids, shingle_set, find_similar_pairs
from tests.llm.corpus import (
    replace_random_words,
    create_docs_df,
    in_order,
    make_edge_case_docs,
    generate_words,
    read_table_rows,
)


def expected_components(docs, threshold_percent=75, shingle_size=5):
    ids = [doc_id for doc_id, _ in docs]
    sets = [shingle_set(text, shingle_size) for _, text in docs]
    return in_order(
        zip(
            ids,
            map(len, sets),
            component_ids(ids, find_similar_pairs(sets, threshold_percent)),
        )
    )


def collect_components(components):
    return in_order(components.select("doc_id", "n_shingles", "component_id").collect())


def test_near_duplicate_texts_matches_brute_force(spark, data_dir):
    docs = read_table_rows(data_dir, "documents", "doc_id", "text")
    assert collect_components(
        queries.near_duplicate_texts(spark, data_dir)
    ) == expected_components(docs)


def test_edge_case_docs_and_similarity_at_threshold(spark):
    words = generate_words(1, 12)
    at_threshold = [(1, " ".join(words)), (2, " ".join(words[:10]))]
    below_threshold = [(3, " ".join(words[3:]))]
    docs = make_edge_case_docs() + at_threshold + below_threshold
    docs_df = create_docs_df(spark, docs)
    join = ShingleJoin(docs_df)
    result = collect_components(join.components())
    assert result == expected_components(docs)
    assert {
        (2, 6, 1),
        (3, 5, 3),
        (9004, 1, -5),
        (None, 56, 9004),
        (None, 0, None),
        (9002, 0, 9002),
    } <= set(result)
    deduplicated_df = join.deduplicated()
    assert deduplicated_df.columns == docs_df.columns
    assert (
        deduplicated_df.filter("row = 'extra' AND _key = 'extra'").count()
        == len(docs) - 4
    )


@pytest.mark.parametrize("percent", [50, 75])
def test_finds_all_similar_pairs_among_randomly_overlapping_sets(spark, percent):
    rng = Random(percent)
    vocabulary = generate_words(2, 26)
    texts = {
        " ".join(sorted(set(rng.sample(vocabulary, rng.randint(1, 20)))))
        for _ in range(300)
    }
    docs = list(enumerate(sorted(texts)))
    join = ShingleJoin(create_docs_df(spark, docs), percent, shingle_words=1)
    expected = find_similar_pairs([shingle_set(text, 1) for _, text in docs], percent)
    assert {
        (a, b): similarity for a, b, similarity in join.pairs().collect()
    } == expected
    assert collect_components(join.components()) == expected_components(
        docs, percent, 1
    )


def test_connects_large_near_duplicate_clusters_without_verifying_all_pairs(spark):
    base = generate_words(3, 150)
    shared_prefix = generate_words(4, 60)
    variant = replace_random_words(base, 999, 6)
    texts = [replace_random_words(base, seed, 1) for seed in range(400)] + [
        replace_random_words(base, seed, 5) for seed in range(400, 406)
    ]
    texts += [base, variant] + [
        replace_random_words(variant, seed, 1 + seed % 7) for seed in range(500, 800)
    ]
    texts += [generate_words(5, 80)] * 200 + [
        shared_prefix + generate_words(1000 + seed, 40) for seed in range(200)
    ]
    docs = [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]
    join = ShingleJoin(create_docs_df(spark, docs))
    with patch.object(join, "_verified", wraps=join._verified) as verify_spy:
        assert collect_components(join.components()) == expected_components(docs)
    assert sum(call.args[0].count() for call in verify_spy.call_args_list) < 10 * 400


def test_reports_equivalence_class_and_degree_for_every_document(spark):
    base = generate_words(6, 100)
    texts = (
        [base] * 3
        + [replace_random_words(base, seed % 6, 1 + seed % 3) for seed in range(9)]
        + [generate_words(7, 30)] * 2
    )
    docs = list(enumerate(map(" ".join, texts))) + make_edge_case_docs()
    docs.sort(key=lambda doc: (doc[0] is None, doc[0] or 0))
    ids = [doc_id for doc_id, _ in docs]
    sets = [shingle_set(text) for _, text in docs]
    degrees = Counter(node for pair in find_similar_pairs(sets, 75) for node in pair)
    expected = [
        (ids[i], ids[sets.index(shingles) if shingles else i], degrees[i])
        for i, shingles in enumerate(sets)
    ]
    assert len(set(degrees.values())) > 3
    assert in_order(
        ShingleJoin(create_docs_df(spark, docs)).classes().collect()
    ) == in_order(expected)


def test_extends_prefix_only_while_cost_is_low():
    def get_required_matches(frequencies, max_matches=16):
        count = len(frequencies)
        return choose_required_matches(
            *map(np.array, ([3], [max_matches], [0, count], range(count), frequencies))
        )[0]

    assert get_required_matches([1, 1, 1, 1, 900, 900]) == 1
    assert get_required_matches([9, 9, 9, 9, 9, 9, 9, *[9000] * 20]) == 4
    assert get_required_matches([9] * 30, max_matches=2) == 2


def test_empty_table(spark):
    join = ShingleJoin(create_docs_df(spark, []))
    assert join.components().collect() == join.classes().collect() == []
