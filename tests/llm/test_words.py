import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from hitloom.llm.words import Words
from tests.llm.brute_force import windows, words_of

TEXTS_STRATEGY = st.lists(st.none() | st.text("ab\x00é😀 \n", max_size=40), max_size=6)


@settings(deadline=None, database=None)
@given(TEXTS_STRATEGY)
def test_words_and_phrase_hashes_match_reference_tokenization(texts):
    words = Words(pa.array(["skipped", *texts], pa.string())[1:])
    expected_words = [word for text in texts for word in words_of(text)]
    assert words.strings().to_pylist() == expected_words
    assert words.counts.tolist() == [len(words_of(text)) for text in texts]
    for size in (1, 3):
        phrases = windows(expected_words, size)
        hashes = words.phrase_hashes(np.arange(len(phrases)), size).tolist()
        assert len(set(hashes)) == len(set(phrases)) == len(set(zip(hashes, phrases)))


@settings(deadline=None, database=None)
@given(TEXTS_STRATEGY, st.integers(0, 99))
def test_removes_only_masked_words_and_mask_round_trips_through_spans(texts, seed):
    words = Words(pa.array(texts, pa.string()))
    mask = np.random.default_rng(seed).random(len(words)) < 0.5
    assert (words.flags_of(words.spans_of(mask)) == mask).all()
    filtered_texts = words.without(mask).to_pylist()
    mask_iter = iter(mask)
    assert list(map(words_of, filtered_texts)) == [
        [word for word in words_of(text) if not next(mask_iter)] for text in texts
    ]
    assert [text is None for text in filtered_texts] == [text is None for text in texts]
