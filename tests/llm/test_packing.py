import math
import os
import zlib
from collections import defaultdict
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hitloom.llm import queries, tokens
from hitloom.llm.packing import assemble_sequences, pack_bins, pack_pieces
from hitloom.llm.tokens import tokenize_into_pieces
from tests.llm.corpus import (
    create_docs_df,
    in_order,
    make_edge_case_docs,
    read_table_rows,
)


def tokenizer_path(name=queries.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def expected_pieces(docs, capacity, path):
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text in docs:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece, start in enumerate(range(0, len(ids), capacity)):
            yield doc_id, piece, start, len(ids[start : start + capacity]), ids[
                start : start + capacity
            ].tobytes()


def count_gapless_sequences(rows, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def test_pack_bins_pairs_large_pieces_and_uses_best_fit_for_small_pieces():
    lengths = [1, 2, 3, 4, 5, 5, 6, 7, 9, 12]
    bins = [[lengths[piece] for piece in pieces] for pieces in pack_bins(lengths, 12)]
    assert bins == [[12], [9, 3], [7, 5], [6, 5, 1], [4, 2]]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 30)).map(sorted))
def test_pack_bins_assigns_each_piece_once_and_leaves_no_mergeable_bins(lengths):
    bins = pack_bins(lengths, 30)
    loads = sorted(sum(lengths[piece] for piece in pieces) for pieces in bins)
    assert sorted(piece for pieces in bins for piece in pieces) == list(
        range(len(lengths))
    )
    assert max(loads, default=0) <= 30
    assert len(loads) < 2 or loads[0] + loads[1] > 30


def test_packed_pieces_match_tokenizer_ids_with_near_optimal_sequence_count(
    spark, data_dir
):
    rows = queries.packed_pieces(spark, data_dir).collect()
    pieces = expected_pieces(
        read_table_rows(data_dir, "documents", "doc_id", "text"), 4096, tokenizer_path()
    )
    assert in_order(row[:5] for row in rows) == in_order(
        (*piece, zlib.crc32(ids)) for *piece, ids in pieces
    )
    assert count_gapless_sequences(rows, 4096) <= 1.01 * math.ceil(
        sum(row.length for row in rows) / 4096
    )


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_edge_case_docs_round_trip_through_multi_pool_packing(spark, monkeypatch, name):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 10)
    docs = [(doc_id, text and text[:60_000]) for doc_id, text in make_edge_case_docs()]
    docs += [
        (1, "a " * 255),
        (2, "a " * 256),
        (3, "He'll<|endoftext|>go é ́ ΟΔΟΣ x\x1cy\x85z"),
    ]
    packed_df = pack_pieces(
        tokenize_into_pieces(create_docs_df(spark, docs), tokenizer_path(name), 256, 1),
        256,
        pool_pieces=50,
    )
    rows = packed_df.collect()
    sequences = dict(
        assemble_sequences(packed_df).select("sequence_id", "ids").collect()
    )
    assert count_gapless_sequences(rows, 256) == len(sequences)
    unpacked = [
        (
            *row[:4],
            sequences[row.sequence_id][4 * row.offset : 4 * (row.offset + row.length)],
        )
        for row in rows
    ]
    assert in_order(unpacked) == in_order(
        expected_pieces(docs, 256, tokenizer_path(name))
    )


def test_pack_pieces_rejects_invalid_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(
            spark.createDataFrame([(0,), (None,), (9,), (8,)], "length long"), 8
        )


def test_handles_empty_input(spark):
    assert (
        pack_pieces(queries.training_pieces(create_docs_df(spark, [])), 4096).collect()
        == []
    )


def test_per_word_tokenization_matches_whole_text_tokenization():
    encoder = tokens._CachingEncoder(Path(tokenizer_path()).read_text())
    rng = Random(0)
    fragments = [
        *"aesAEJ.,.,  '\n1ßÉéİςΣǰµж\xa0\x1ć̌ͅ",
        "'s",
        "'ll",
        "<|endoftext|>",
        "<|Endoftext|>",
    ]
    texts = pa.array(
        ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(20_000)]
    )
    (ids, offsets), (expected_ids, expected_offsets) = encoder.encode(
        texts
    ), encoder._whole_texts(texts)
    assert (
        encoder.works_by_word
        and ids == expected_ids
        and (offsets == expected_offsets).all()
    )
