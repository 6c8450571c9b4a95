"""Vectorized word tokenization, hashing and removal for text batches, without per-word Python objects."""

from functools import cached_property

import numpy as np
import pyarrow as pa

from hitloom.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    intervals_to_mask,
    from_lists,
    mix64,
    scatter_with_nulls,
    offsets_to_segment_ids,
    concat_ranges,
    sum_segments,
    to_lists,
    to_structs,
    find_true_runs,
)

WHITE_SPACE = b" \t\n\v\f\r"
SPANS_SCHEMA = "array<struct<start: long, end: long>>"

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_GOLDEN_GAMMA_INVERSE = np.uint64(pow(int(GOLDEN_GAMMA), -1, 1 << 64))


def utf8_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes and the offsets of each text, treating nulls as empty strings."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        data[offsets[0] : offsets[-1]].to_pybytes() if data else b""
    ), offsets - offsets[0]


def byte_mask(data: bytes, byte_values: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in ``data`` that appear in ``byte_values``."""
    return np.frombuffer(
        data.translate(bytes(byte in byte_values for byte in range(256))), bool
    )


def _to_string_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_string(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def slice_strings(
    data: bytes | np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Extract ascending, non-overlapping UTF-8 byte ranges into an Arrow string array."""
    offsets = np.append(np.column_stack([starts, ends]), len(data))
    return _to_string_array(data, offsets).take(np.arange(0, 2 * len(starts), 2))


class Words:
    """A batch of texts split into words on ASCII ``separators``, with words indexed across the whole batch.

    Text ``i`` contains the words from ``bounds[i]`` (inclusive) to ``bounds[i + 1]`` (exclusive).
    """

    def __init__(self, texts: pa.Array, separators: bytes = WHITE_SPACE):
        self.texts = texts
        self.data, self.byte_bounds = utf8_bytes(texts)
        self.starts, self.ends = find_true_runs(
            ~byte_mask(self.data, separators), self.byte_bounds
        )
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def strings(self) -> pa.Array:
        """Return all words as a flat Arrow string array."""
        return slice_strings(self.data, self.starts, self.ends)

    def phrases(self, start_indices: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Return the original text of each phrase, given its first word's index and its length in words."""
        byte_ranges = zip(
            self.starts[start_indices].tolist(),
            self.ends[start_indices + lengths - 1].tolist(),
        )
        return pa.array(
            [self.data[start:end] for start, end in byte_ranges], pa.binary()
        ).view(pa.string())

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, reading it in eight-byte chunks."""
        chunks = np.ndarray(
            len(self.data) + 1, "<u8", self.data + bytes(8), strides=(1,)
        )
        lengths = self.ends - self.starts
        hashes = mix64(
            chunks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.view(np.uint64)
        long_word_ids = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_word_ids] - 1) // 8
        word_ids = np.repeat(long_word_ids, tail_counts)
        offsets = 8 * concat_ranges(np.ones_like(tail_counts), tail_counts)
        tail_chunks = (
            chunks[self.starts[word_ids] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_ids] - offsets, 8)]
        )
        hashes[long_word_ids] += sum_segments(
            mix64(tail_chunks ^ mix64(offsets)),
            sizes_to_offsets(tail_counts),
            np.uint64,
        )
        return mix64(hashes)

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        prefix_sums = np.zeros(len(self) + 1, np.uint64)
        np.cumsum(
            self.hashes() * np.full(len(self), GOLDEN_GAMMA).cumprod(),
            out=prefix_sums[1:],
        )
        return prefix_sums, np.full(len(self), _GOLDEN_GAMMA_INVERSE).cumprod()

    def phrase_hashes(
        self, start_indices: np.ndarray, lengths: np.ndarray | int
    ) -> np.ndarray:
        """Compute a signed 64-bit rolling hash of each phrase. The hash depends only on the phrase's words."""
        prefix_sums, inverse_powers = self._polynomial
        return mix64(
            (prefix_sums[start_indices + lengths] - prefix_sums[start_indices])
            * inverse_powers[start_indices]
        ).view(np.int64)

    def flags_of(self, spans: pa.ListArray) -> np.ndarray:
        """Convert a ``SPANS_SCHEMA`` column (half-open word index ranges within each text) to a word mask."""
        intervals, span_offsets = from_lists(spans)
        word_offsets = self.bounds[offsets_to_segment_ids(span_offsets)]
        return intervals_to_mask(
            *(
                intervals.field(name).to_numpy() + word_offsets
                for name in ("start", "end")
            ),
            len(self)
        )

    def spans_of(self, mask: np.ndarray) -> pa.ListArray:
        """Convert a word mask to a ``SPANS_SCHEMA`` column with one span per run of flagged words."""
        run_starts, run_ends = find_true_runs(mask, self.bounds)
        span_offsets = np.searchsorted(run_starts, self.bounds)
        word_offsets = self.bounds[offsets_to_segment_ids(span_offsets)]
        return to_lists(
            to_structs(start=run_starts - word_offsets, end=run_ends - word_offsets),
            span_offsets,
        )

    def without(self, mask: np.ndarray) -> pa.Array:
        """Return the texts with flagged words and their trailing separators removed, preserving nulls."""
        run_starts, run_ends = find_true_runs(mask, self.bounds)
        text_ends = self.byte_bounds[np.searchsorted(self.bounds, run_starts, "right")]
        drop_starts = self.starts[run_starts]
        drop_ends = np.minimum(
            np.append(self.starts, len(self.data))[run_ends], text_ends
        )
        retained_ranges = zip(
            [0, *drop_ends.tolist()], [*drop_starts.tolist(), len(self.data)]
        )
        dropped_bytes = sizes_to_offsets(drop_ends - drop_starts)[
            np.searchsorted(drop_starts, self.byte_bounds)
        ]
        texts = _to_string_array(
            b"".join(self.data[start:end] for start, end in retained_ranges),
            self.byte_bounds - dropped_bytes,
        )
        return scatter_with_nulls(
            self.texts.is_valid().to_numpy(zero_copy_only=False), texts
        ).cast(pa.string())
