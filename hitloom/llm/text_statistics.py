"""Language-agnostic character, word and line statistics."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hitloom.llm.arrays import (
    offsets_to_segment_ids,
    find_run_offsets,
    sort_segments,
    sum_segments,
    to_structs,
)
from hitloom.llm.frames import with_computed_columns
from hitloom.llm.words import Words, byte_mask

STATISTICS = (
    "words",
    "mean_word_bytes",
    "short_word_share",
    "distinct_word_share",
    "top_word_share",
    "stutter_share",
    "upper_share",
    "digit_share",
    "punctuation_share",
    "symbol_share",
    "words_per_line",
    "distinct_line_share",
    "finished_line_share",
)

_PUNCTUATION = b".,;:'\"()-?"
_BYTE_CLASSES = {
    "upper_share": string.ascii_uppercase.encode(),
    "digit_share": string.digits.encode(),
    "punctuation_share": _PUNCTUATION,
    "symbol_share": string.punctuation.encode().translate(None, _PUNCTUATION),
}
_SENTENCE_ENDS = b'.!?"'


def _count_distinct_and_top(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct hash count and the count of its most frequent hash. Sorts ``hashes`` in place."""
    sort_segments(hashes, offsets)
    text_idx = offsets_to_segment_ids(offsets)
    run_offsets = find_run_offsets(text_idx, hashes)
    top_counts = np.zeros(len(offsets) - 1, np.int64)
    np.maximum.at(top_counts, text_idx[run_offsets[:-1]], np.diff(run_offsets))
    return (
        np.bincount(text_idx[run_offsets[:-1]], minlength=len(top_counts)),
        top_counts,
    )


def _compute_statistics(chunk: pa.RecordBatch) -> dict:
    words = Words(chunk["text"])
    lines = Words(chunk["text"], b"\r\n")
    sizes = words.ends - words.starts
    hashes = words.hashes()
    word_bytes = sum_segments(sizes, words.bounds)
    repeats_previous = hashes == np.roll(hashes, 1)
    repeats_previous[words.bounds[:-1][words.counts > 0]] = False
    distinct_word_counts, top_word_counts = _count_distinct_and_top(
        hashes, words.bounds
    )
    per_word, per_line, per_byte = (
        1 / np.maximum(count, 1) for count in (words.counts, lines.counts, word_bytes)
    )
    ends_sentence = np.isin(
        np.frombuffer(lines.data, np.uint8)[lines.ends - 1], list(_SENTENCE_ENDS)
    )
    stats = {
        "words": words.counts.astype(float),
        "mean_word_bytes": word_bytes * per_word,
        "short_word_share": sum_segments(sizes <= 3, words.bounds) * per_word,
        "distinct_word_share": distinct_word_counts * per_word,
        "top_word_share": top_word_counts * per_word,
        "stutter_share": sum_segments(repeats_previous, words.bounds) * per_word,
        "words_per_line": words.counts * per_line,
        "distinct_line_share": _count_distinct_and_top(lines.hashes(), lines.bounds)[0]
        * per_line,
        "finished_line_share": sum_segments(ends_sentence, lines.bounds) * per_line,
    }
    for name, byte_class in _BYTE_CLASSES.items():
        positions = np.flatnonzero(byte_mask(words.data, byte_class))
        stats[name] = np.diff(np.searchsorted(positions, words.byte_bounds)) * per_byte
    return {"statistics": to_structs(**{name: stats[name] for name in STATISTICS})}


def with_statistics(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add or replace a ``statistics`` struct with the ``STATISTICS`` of the full text (all 0 if null or empty)."""
    fields = ", ".join(f"{name}: double" for name in STATISTICS)
    return with_computed_columns(
        docs, _compute_statistics, f"statistics struct<{fields}>", text=text_column
    )
