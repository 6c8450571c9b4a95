"""Compressed FM-index over one shard's word sequences, with search vectorized across all sequences.

The Burrows-Wheeler transform is stored only as a wavelet tree, in the level-wise layout of Claude and Navarro (2012).
Matching statistics follow Ohlebusch, Gog and Kuegel (2010): run a backward search and, on a mismatch, use the LCP
array to widen the interval to its parent.
"""

import numpy as np

from hitloom.llm.arrays import (
    sizes_to_offsets,
    offsets_to_segment_ids,
    find_run_offsets,
)

_LOW_BIT_MASKS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


class WaveletTree:
    """Wavelet tree for rank queries, stored as one bit per symbol per level plus a rank directory."""

    def __init__(self, symbols: np.ndarray, alphabet_size: int):
        self._levels = []
        for shift in range(max(alphabet_size - 1, 1).bit_length()):
            bits = (symbols >> shift & 1).astype(bool)
            blocks = np.packbits(
                np.append(bits, np.zeros(64 - len(bits) % 64, bool)), bitorder="little"
            ).view("<u8")
            block_ranks = sizes_to_offsets(np.bitwise_count(blocks)).astype(np.int32)
            self._levels.append((blocks, block_ranks, len(bits) - int(block_ranks[-1])))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])
        self._leaf_starts = self._descend(
            np.arange(alphabet_size), np.zeros(alphabet_size, np.int64)
        )

    def _descend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        for shift, (blocks, block_ranks, zeros) in enumerate(self._levels):
            block = positions >> 6
            ones = block_ranks.take(block) + np.bitwise_count(
                blocks.take(block) & _LOW_BIT_MASKS.take(positions & 63)
            )
            positions = np.where(symbols >> shift & 1, zeros + ones, positions - ones)
        return positions

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before its position. ``positions`` may have an extra leading axis."""
        return self._descend(symbols, positions) - self._leaf_starts[symbols]


def _build_suffix_and_lcp_arrays(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array by prefix doubling, along with the longest common prefix (LCP) array.

    The text must end with 0. Each 0 is ranked as a unique sentinel, so no match can cross it.
    """
    size = len(text)
    rank = np.where(text == 0, np.arange(size), size + text)
    ranks = []
    while True:
        ranks.append(rank.astype(np.int32))
        rank_pairs = rank << 32 | np.roll(rank, -(1 << len(ranks) - 1))
        suffix_array = np.argsort(rank_pairs)
        class_offsets = find_run_offsets(rank_pairs[suffix_array])
        if len(class_offsets) > size:
            break
        rank[suffix_array] = offsets_to_segment_ids(class_offsets)
    lcp = np.zeros(size - 1, np.int64)
    for level in reversed(range(len(ranks))):
        lcp += (
            ranks[level][suffix_array[:-1] + lcp]
            == ranks[level][suffix_array[1:] + lcp]
        ) << level
    return suffix_array, lcp


def _find_previous_smaller(values: np.ndarray) -> np.ndarray:
    """Find the index of each previous smaller value by pointer jumping. The first value must be the minimum."""
    nearest = np.arange(-1, len(values) - 1)
    pending = np.flatnonzero(values > values[0])
    while len(pending := pending[values[nearest[pending]] >= values[pending]]):
        nearest[pending] = nearest[nearest[pending]]
    return nearest.astype(np.int32)


class FMIndex:
    """FM-index over flattened sequences of positive symbols, split at ``offsets``, each occurring ``copies`` times."""

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray, copies: np.ndarray):
        text = np.insert(symbols.astype(np.int64), offsets[1:], 0)
        suffix_array, lcp = _build_suffix_and_lcp_arrays(text)
        self._size = len(text)
        self._smaller_symbols = sizes_to_offsets(np.bincount(text))
        self._transform = WaveletTree(
            text[suffix_array - 1].astype(np.int32), len(self._smaller_symbols) - 1
        )
        self._copied = np.append(
            np.repeat(copies > 1, np.diff(offsets) + 1)[suffix_array], False
        )
        self._common = np.pad(lcp, 1).astype(np.min_scalar_type(lcp.max(initial=0)))
        self._left = _find_previous_smaller(self._common)
        self._right = self._size - _find_previous_smaller(self._common[::-1])[::-1]

    def _extend(
        self, intervals: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run one backward search step. Return the new intervals and whether each pattern occurs at least twice."""
        extended = self._smaller_symbols[symbols] + self._transform.rank(
            symbols, intervals
        )
        sizes = extended[1] - extended[0]
        return extended, (sizes > 1) | ((sizes == 1) & self._copied[extended[0]])

    def _parent(self, intervals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the parent LCP interval and length: each pattern's longest prefix with more occurrences."""
        low, high = intervals
        boundary = np.where(self._common[low] >= self._common[high], low, high)
        length = self._common[boundary]
        return (
            np.where(
                length > 0,
                [self._left[boundary], self._right[boundary]],
                [[0], [self._size]],
            ),
            length,
        )

    def matching_statistics(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest phrase starting at each query position that is indexed at least twice.
        For a query sequence that is itself indexed, this is its longest match excluding the self-match.
        """
        match_lengths = np.zeros(len(symbols), np.int64)
        start, position = offsets[:-1], offsets[1:] - 1
        intervals = np.repeat([[0], [self._size]], len(start), axis=1)
        length = np.zeros(len(start), np.int64)
        while (active := position >= start).any():
            start = start[active]
            position = position[active]
            intervals = intervals[:, active]
            length = length[active]
            extended, matched = self._extend(intervals, symbols[position])
            use_parent = ~matched & (length > 0)
            intervals = np.where(matched, extended, intervals)
            length += matched
            intervals[:, use_parent], length[use_parent] = self._parent(
                intervals[:, use_parent]
            )
            match_lengths[position] = length
            position -= ~use_parent
        return match_lengths
