"""Tokenize documents into pieces that fit in a training sequence."""

import os
import string
import unicodedata
from collections.abc import Iterator
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from hitloom.llm.arrays import (
    sizes_to_offsets,
    from_lists,
    offsets_to_segment_ids,
    concat_ranges,
    to_binary,
)
from hitloom.llm.frames import CHUNK_BYTES, map_text_chunks, share
from hitloom.llm.words import Words, byte_mask, slice_strings

_REMEMBERED_WORDS = 800_000
_CALL_TEXTS = 512
# Code points up to the end of the Latin, Greek and Cyrillic blocks.
_ALPHABETS = range(0x530)
_PROBE = (
    " It's 42,\tThe plain größe Unheardofword, e.g.\v\"Zoë\"\f&  we'll co.\r\n\nend "
)
_STOPS = list(b".,")
_CAPITALS = list(string.ascii_uppercase.encode())


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return words and per-text offsets, splitting off trailing periods and commas and lowercasing initial capitals.

    Both changes apply only next to a lowercase ASCII letter, where Unicode normalization cannot interfere.
    """
    words = Words(texts)
    data = np.frombuffer(words.data, np.uint8).copy()
    is_lower = byte_mask(words.data, string.ascii_lowercase.encode())
    is_multibyte = words.ends - words.starts > 1
    first_idx = words.starts[is_multibyte]
    last_idx = words.ends[is_multibyte] - 1
    data[
        first_idx[np.isin(data[first_idx], _CAPITALS) & is_lower[first_idx + 1]]
    ] += ord("a") - ord("A")
    punctuation_idx = last_idx[np.isin(data[last_idx], _STOPS) & is_lower[last_idx - 1]]
    starts, ends = (
        np.sort(np.append(offsets, punctuation_idx), kind="stable")
        for offsets in (words.starts, words.ends)
    )
    return slice_strings(data, starts, ends), np.searchsorted(starts, words.byte_bounds)


class _CachingEncoder:
    """Encode texts as token ids, using a per-word cache to reduce tokenizer calls.

    Each distinct pre-tokenized word is tokenized once and cached. Words made up of plain lowercase letters are passed
    directly to the tokenizer's model. If a probe shows that this would change the ids, whole texts are encoded instead.
    """

    def __init__(self, definition: str):
        self.definition = definition
        self.words = pa.array([], pa.large_string())
        self.word_ids = pa.array([], pa.list_(pa.uint32()))

    @cached_property
    def tokenizer(self) -> Tokenizer:
        # Avoid CPU oversubscription: Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def works_by_word(self) -> bool:
        added_tokens = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        probes = pa.array([_PROBE, *added_tokens, *map(str.capitalize, added_tokens)])
        return self._whole_texts(probes)[0] == self._word_by_word(probes)[0]

    def _tokenize(self, texts: pa.Array) -> Iterator[list[int]]:
        for start in range(0, len(texts), _CALL_TEXTS):
            batch = texts[start : start + _CALL_TEXTS].to_pylist()
            yield from (
                encoding.ids
                for encoding in self.tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            )

    def _whole_texts(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        return from_lists(
            pa.array(self._tokenize(texts.fill_null("")), self.word_ids.type)
        )

    @cached_property
    def _spellings(self) -> dict[int, str]:
        """Map lowercase letters to their normalized, pre-tokenized form, omitting any that would split a word."""
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        translation_table = {}
        for letter in filter(str.islower, map(chr, _ALPHABETS)):
            word = (
                normalizer.normalize_str(f"a{letter}a") if normalizer else f"a{letter}a"
            )
            parts = (
                pre_tokenizer.pre_tokenize_str(word)
                if pre_tokenizer
                else [(word, None)]
            )
            if len(parts) == 1 and not unicodedata.combining(letter):
                translation_table[ord(letter)] = parts[0][0][1:-1]
        return translation_table

    def _new_words(self, words: pa.Array) -> Iterator[list[int]]:
        plain_mask = pc.match_substring_regex(
            words, f"^[{''.join(map(chr, self._spellings))}]+$"
        )
        tokenize_word = self.tokenizer.model.tokenize
        fallback_ids = self._tokenize(words.filter(pc.invert(plain_mask)))
        for word, is_plain in zip(
            words.to_numpy(zero_copy_only=False),
            plain_mask.to_numpy(zero_copy_only=False).tolist(),
        ):
            yield (
                [token.id for token in tokenize_word(word.translate(self._spellings))]
                if is_plain
                else next(fallback_ids)
            )

    def _remembered_ids(self, distinct_words: pa.Array) -> pa.ListArray:
        match_idx = pc.index_in(self.words, distinct_words)
        cache_idx = np.full(len(distinct_words), -1)
        cache_idx[match_idx.drop_null().to_numpy()] = pc.indices_nonzero(
            match_idx.is_valid()
        ).to_numpy()
        uncached_words = distinct_words.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self.words) + np.arange(len(uncached_words))
        word_ids = pa.concat_arrays(
            [
                self.word_ids,
                pa.array(self._new_words(uncached_words), self.word_ids.type),
            ]
        )
        # Frequent words tend to be cached first, so evict the newer half when the cache is full.
        cache_size = (
            len(word_ids)
            if len(word_ids) <= _REMEMBERED_WORDS
            else _REMEMBERED_WORDS // 2
        )
        self.words, self.word_ids = (
            pa.concat_arrays([self.words, uncached_words])[:cache_size],
            word_ids[:cache_size],
        )
        return word_ids.take(cache_idx)

    def _word_by_word(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        words, text_offsets = _pretokenize(texts)
        dict_encoded = words.dictionary_encode()
        ids, word_offsets = from_lists(
            self._remembered_ids(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        return ids, word_offsets[text_offsets]

    def encode(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the token ids as a flat array with per-text offsets."""
        return (
            self._word_by_word(texts)
            if self.works_by_word
            else self._whole_texts(texts)
        )


def _tokenize_chunk(
    encoder: Broadcast, capacity: int, end_id: int, chunk: pa.RecordBatch
) -> dict:
    ids, offsets = encoder.value.encode(chunk["text"])
    token_counts = np.diff(offsets) + 1
    piece_counts = -(-token_counts // capacity)
    doc_idx = offsets_to_segment_ids(sizes_to_offsets(piece_counts))
    piece_idx = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    lengths = np.minimum(token_counts[doc_idx] - piece_idx * capacity, capacity)
    return {
        "doc_id": chunk["doc_id"].take(doc_idx),
        "piece": piece_idx.astype(np.int32),
        "start": piece_idx * capacity,
        "length": lengths,
        "ids": to_binary(
            np.insert(ids.to_numpy(), offsets[1:], end_id).astype("<u4", copy=False),
            sizes_to_offsets(lengths),
        ),
    }


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it into pieces of ``capacity`` tokens if it is longer.

    Returns ``doc_id``, ``piece`` (0-based), ``start`` (token offset in the document), ``length`` and ``ids``
    (little-endian uint32). ``tokenizer_path`` is a ``tokenizers`` file, which is read once and broadcast.

    Null or empty text yields the single token ``end_id``. Each row is a separate document even if its id is null or
    duplicated. Other columns are ignored, and empty input produces empty output.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    encoder = share(
        docs.sparkSession,
        _CachingEncoder(Path(tokenizer_path).read_text(encoding="utf-8")),
    )
    texts = docs.select(col(id_column).alias("doc_id"), col(text_column).alias("text"))
    schema = (
        f"doc_id {texts.dtypes[0][1]}, piece int, start long, length long, ids binary"
    )
    return map_text_chunks(
        texts,
        partial(_tokenize_chunk, encoder, capacity, end_id),
        schema,
        3 * CHUNK_BYTES,
    )
