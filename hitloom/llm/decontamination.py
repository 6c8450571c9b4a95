"""Benchmark decontamination by matching documents against a suffix automaton of the benchmark items."""

import math
import string
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from hitloom.llm.arrays import scatter_with_nulls, sum_segments, find_true_runs
from hitloom.llm.automaton import SuffixAutomaton
from hitloom.llm.frames import share, unused_column_name, stored, with_computed_columns
from hitloom.llm.words import SPANS_SCHEMA, Words

_SEPARATORS = bytes(
    code
    for code in range(128)
    if chr(code) not in string.ascii_lowercase + string.digits
)
_CONTAMINATION_SCHEMA = f"n_words long, n_hit long, longest_match long, hit_spans {SPANS_SCHEMA}, item_ids array<string>"


def _split_normalized_words(texts: pa.Array) -> Words:
    return Words(pc.ascii_lower(texts), _SEPARATORS)


class _BenchmarkIndex:
    """A suffix automaton over benchmark items that maps each window (word n-gram) to the items containing it."""

    def __init__(
        self,
        ids: Sequence[str | None],
        texts: pa.Array,
        window_words: int,
        item_coverage: float,
    ):
        words = _split_normalized_words(texts)
        encoded = words.strings().dictionary_encode()
        sequences = [
            symbols.tolist()
            for symbols in np.split(encoded.indices.to_numpy(), words.bounds[1:-1])
        ]
        self.vocabulary = encoded.dictionary
        self.automaton = SuffixAutomaton(sequences)
        self.windows: dict[int, dict[int, set]] = {}
        # The last entry is reserved for out-of-vocabulary words.
        self.ends_short_window = np.zeros(len(self.vocabulary) + 1, bool)
        self.window_words = self.shortest_window = window_words
        for item_id, symbols in zip(ids, sequences):
            if symbols:
                self._mark(
                    item_id,
                    symbols,
                    min(window_words, math.ceil(item_coverage * len(symbols))),
                )
        self.next_marked = self.automaton.nearest_suffixes(self.windows)

    def _mark(self, item_id: str | None, symbols: list[int], window_size: int) -> None:
        for state, match_length in self.automaton.stream(symbols, limit=window_size):
            if match_length == window_size:
                self.windows.setdefault(state, {}).setdefault(window_size, set()).add(
                    item_id
                )
        self.ends_short_window[symbols[window_size - 1 :]] |= (
            window_size < self.window_words
        )
        self.shortest_window = min(self.shortest_window, window_size)

    def _stretches(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Return (text index, start, end) for each run of in-vocabulary words long enough to contain a window.

        A match cannot span an out-of-vocabulary word.
        """
        starts, ends = find_true_runs(symbols >= 0, offsets)
        has_short_window = (
            sum_segments(
                self.ends_short_window[symbols], np.append(starts, len(symbols))
            )
            > 0
        )
        is_candidate = ends - starts >= np.where(
            has_short_window, self.shortest_window, self.window_words
        )
        text_indices = np.searchsorted(offsets, starts[is_candidate], "right") - 1
        return zip(
            text_indices.tolist(),
            starts[is_candidate].tolist(),
            ends[is_candidate].tolist(),
        )

    def occurrences(self, words: Words) -> Iterator[tuple[int, slice, int, set]]:
        """Yield (text index, word slice, length of the longest match ending there, item ids) per matched window."""
        symbols = pc.index_in(words.strings(), self.vocabulary).fill_null(-1).to_numpy()
        for text_idx, start, end in self._stretches(symbols, words.bounds):
            for match_end, (state, match_length) in enumerate(
                self.automaton.stream(symbols[start:end].tolist()), start + 1
            ):
                while state:
                    for window_size, item_ids in self.windows.get(state, {}).items():
                        if window_size <= match_length:
                            yield text_idx, slice(
                                match_end - window_size, match_end
                            ), match_length, item_ids
                    state = self.next_marked[state]


def _scan(items: Broadcast, cut_text: str, chunk: pa.RecordBatch) -> dict:
    """Merge one automaton's matches with those of earlier passes. Modified texts go in the ``cut_text`` column."""
    words = _split_normalized_words(chunk["text"])
    match_mask = words.flags_of(chunk["hit_spans"])
    longest_matches = chunk["longest_match"].to_pylist()
    matched_ids = [set(ids) for ids in chunk["item_ids"].to_pylist()]
    for text_idx, window, match_length, ids in items.value.occurrences(words):
        match_mask[window] = True
        longest_matches[text_idx] = max(longest_matches[text_idx], match_length)
        matched_ids[text_idx] |= ids
    matched_word_counts = sum_segments(match_mask, words.bounds)
    spans = words.spans_of(match_mask)
    # Only texts with matches are re-tokenized, in their original case, and returned to the JVM.
    matched_texts = scatter_with_nulls(matched_word_counts > 0, chunk["text"])
    original_words = Words(
        matched_texts, _SEPARATORS.translate(None, string.ascii_uppercase.encode())
    )
    return {
        "n_words": words.counts,
        "n_hit": matched_word_counts,
        "longest_match": pa.array(longest_matches, pa.int64()),
        "hit_spans": spans,
        "item_ids": pa.array(
            [sorted(ids - {None}) for ids in matched_ids], pa.list_(pa.string())
        ),
        cut_text: original_words.without(original_words.flags_of(spans)),
    }


def _iter_benchmark_batches(items: DataFrame, batch_bytes: int) -> Iterator[pa.Table]:
    """Measure the distinct items, then collect them in one or more batches of about ``batch_bytes`` of text."""
    items = items.distinct()
    n_batches = math.ceil(
        (items.agg(F.sum(octet_length("text"))).first()[0] or 1) / batch_bytes
    )
    for batch_idx in range(n_batches):
        yield items.filter(
            pmod(xxhash64("id", "text"), lit(n_batches)) == batch_idx
        ).toArrow()


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    item_coverage: float = 1.0,
    contaminated_percent: int = 5,
    automaton_bytes: int = 1 << 20,
    text_column: str = "text",
) -> DataFrame:
    """Remove passages that match ``benchmark`` (``item_id``, ``text``) from each document.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A matching span is removed
    if it has at least ``window_words`` words or covers at least the fraction ``item_coverage`` of an item. Every row
    is returned with its cleaned text and these columns, which overwrite input columns of the same name: ``n_words``,
    ``n_hit``, ``longest_match`` (among removed spans), ``hit_spans`` (half-open word index ranges), ``item_ids``
    (sorted as strings) and ``contaminated`` (at least ``contaminated_percent`` percent of the words match, and at
    least one does).

    Each row is evaluated independently on its full text, so ids may be null or duplicated. Null and empty texts have
    no words and are left unchanged. Items that share an id are listed once, items with a null id are removed from the
    text but not listed, and items without words never match. An empty benchmark leaves all texts unchanged, and an
    empty corpus returns no rows.

    The corpus is not shuffled. Each automaton indexes about ``automaton_bytes`` of item text, which bounds the
    broadcast size; a larger benchmark is processed in multiple passes with the same result.
    """
    if window_words < 1 or not 0 < item_coverage <= 1:
        raise ValueError(
            "window_words must be positive, and item_coverage above 0 and at most 1"
        )
    items = benchmark.select(col("item_id").cast("string").alias("id"), "text")
    state_columns = {
        "longest_match": lit(0).cast("long"),
        "hit_spans": array().cast(SPANS_SCHEMA),
        "item_ids": array().cast("array<string>"),
    }
    scanned_df = docs
    clean_text_column = unused_column_name(docs, "cut_text")
    for batch_idx, batch in enumerate(_iter_benchmark_batches(items, automaton_bytes)):
        if batch_idx:
            scanned_df, state_columns = stored(
                scanned_df.drop(clean_text_column), "scanned"
            ), {name: name for name in state_columns}
        benchmark_index = _BenchmarkIndex(
            batch["id"].to_pylist(),
            batch["text"].combine_chunks(),
            window_words,
            item_coverage,
        )
        scan_fn = partial(
            _scan, share(docs.sparkSession, benchmark_index), clean_text_column
        )
        scanned_df = with_computed_columns(
            scanned_df,
            scan_fn,
            f"{_CONTAMINATION_SCHEMA}, {clean_text_column} string",
            text=text_column,
            **state_columns,
        )
    n_matched_words = col("n_hit")
    output_columns = {
        text_column: coalesce(clean_text_column, text_column),
        "contaminated": (n_matched_words > 0)
        & (100 * n_matched_words >= contaminated_percent * col("n_words")),
    }
    return scanned_df.withColumns(output_columns).drop(clean_text_column)
