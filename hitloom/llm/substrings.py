"""Exact substring deduplication using one FM-index per shard.

Querying every shard with every document would take quadratic work, so the text is partitioned by content. A window's
*anchor* is its minimizer, the smallest hash of its word n-grams, so identical windows have the same anchor.
Consecutive windows with the same anchor form a *segment*. Segments are sharded by anchor, and each shard indexes its
segments and matches them against that index. A segment whose anchor occurs only once cannot contain a repeat, and
identical segments are deduplicated before their text is shuffled.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, expr, struct

from hitloom.llm.arrays import (
    sizes_to_offsets,
    from_lists,
    offsets_to_segment_ids,
    concat_ranges,
    find_run_offsets,
    sum_segments,
    find_true_runs,
)
from hitloom.llm.fm_index import FMIndex
from hitloom.llm.frames import (
    CHUNK_BYTES,
    join_row_results,
    map_groups,
    map_text_chunks,
    stored,
    with_computed_columns,
    with_row_key,
)
from hitloom.llm.words import SPANS_SCHEMA, Words

ANCHOR_WORDS = 12


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _split_segments(window_words: int, chunk: pa.RecordBatch) -> dict:
    words = Words(chunk["text"])
    anchor_words = min(ANCHOR_WORDS, window_words)
    ngram_hashes = words.phrase_hashes(
        np.arange(len(words) - anchor_words + 1), anchor_words
    )
    window_counts = np.maximum(words.counts - window_words + 1, 0)
    window_starts = concat_ranges(words.bounds[:-1], window_counts)
    doc_idx = offsets_to_segment_ids(sizes_to_offsets(window_counts))
    anchors = _sliding_minimum(ngram_hashes, window_words - anchor_words + 1)[
        window_starts
    ]
    run_offsets = find_run_offsets(doc_idx, anchors)
    # Periodic text can keep the same anchor indefinitely, so split long runs to bound the segment length.
    segment_counts = -(-np.diff(run_offsets) // window_words)
    first_windows = np.repeat(
        run_offsets[:-1], segment_counts
    ) + window_words * concat_ranges(np.zeros_like(segment_counts), segment_counts)
    sizes = np.diff(first_windows, append=len(window_starts)) + window_words - 1
    ngram_counts = sizes - anchor_words + 1
    is_anchor = ngram_hashes[
        concat_ranges(window_starts[first_windows], ngram_counts)
    ] == np.repeat(anchors[first_windows], ngram_counts)
    return {
        "anchor": anchors[first_windows],
        "occurrences": sum_segments(
            is_anchor, sizes_to_offsets(ngram_counts), np.int32
        ),
        "digest": words.phrase_hashes(window_starts[first_windows], sizes),
        "row": chunk["row"].take(doc_idx[first_windows]),
        "start": (
            window_starts[first_windows] - words.bounds[doc_idx[first_windows]]
        ).astype(np.int32),
        "size": sizes.astype(np.int32),
    }


def _shard_segment_texts(window_words: int, shards: int, chunk: pa.RecordBatch) -> dict:
    """Extract and shard the requested segments. Those with a hot anchor are split into windows and sharded by hash."""
    words = Words(chunk["text"])
    segments, offsets = from_lists(chunk["wanted"])
    anchors, starts, sizes, is_hot = (
        segments.field(name).to_numpy(zero_copy_only=False)
        for name in ("anchor", "start", "size", "crowded")
    )
    excerpt_counts = np.where(is_hot, sizes - window_words + 1, 1)
    segment_idx = offsets_to_segment_ids(sizes_to_offsets(excerpt_counts))
    shift = concat_ranges(np.zeros_like(excerpt_counts), excerpt_counts)
    excerpt_starts = (words.bounds[offsets_to_segment_ids(offsets)] + starts)[
        segment_idx
    ] + shift
    excerpt_sizes = np.where(is_hot, window_words, sizes)[segment_idx]
    return {
        "shard": np.where(
            is_hot[segment_idx],
            words.phrase_hashes(excerpt_starts, excerpt_sizes),
            anchors[segment_idx],
        )
        % shards,
        **{
            name: segments.field(name).take(segment_idx)
            for name in ("anchor", "digest", "copies")
        },
        "shift": shift.astype(np.int32),
        "text": words.phrases(excerpt_starts, excerpt_sizes),
    }


def _find_repeats_in_shard(window_words: int, shard: pa.Table) -> pa.Table:
    """Find the intervals of each segment covered by matches of at least ``window_words`` words."""
    words = Words(shard["text"].combine_chunks())
    symbols = words.strings().dictionary_encode().indices.to_numpy() + 1
    index = FMIndex(symbols, words.bounds, shard["copies"].to_numpy())
    run_starts, run_ends = find_true_runs(
        index.matching_statistics(symbols, words.bounds) >= window_words, words.bounds
    )
    excerpt_idx = np.searchsorted(words.bounds, run_starts, "right") - 1
    shift = shard["shift"].to_numpy()[excerpt_idx] - words.bounds[excerpt_idx]
    matches = shard.select(["anchor", "digest"]).take(excerpt_idx)
    return matches.append_column("begin", [run_starts + shift]).append_column(
        "end", [run_ends + window_words - 1 + shift]
    )


def _find_candidate_segments(texts: DataFrame, window_words: int) -> DataFrame:
    """Return the segments whose anchor occurs more than once, including within a single segment."""
    schema = "anchor long, occurrences int, digest long, row long, start int, size int"
    segments = stored(
        map_text_chunks(texts, partial(_split_segments, window_words), schema),
        "segments",
    )
    anchor_counts = segments.groupBy("anchor").agg(
        F.sum("occurrences").alias("occurrences")
    )
    repeated_anchors = stored(
        anchor_counts.filter("occurrences > 1").select("anchor"), "anchors"
    )
    return stored(
        segments.drop("occurrences").join(
            repeated_anchors.hint("shuffle_hash"), "anchor"
        ),
        "suspects",
    )


def _find_repeated_intervals(
    texts: DataFrame, candidates: DataFrame, window_words: int, shard_words: int
) -> DataFrame:
    """Find the repeated intervals in each distinct segment, with ``begin`` and ``end`` relative to the segment."""
    first_occurrence = F.min(struct("row", "start", "size")).alias("first")
    distinct_segments = candidates.groupBy("anchor", "digest").agg(
        first_occurrence, count("*").alias("copies")
    )
    distinct_segments = stored(
        distinct_segments.select("anchor", "digest", "copies", "first.*"),
        "distinct-segments",
    )
    anchor_loads = distinct_segments.groupBy("anchor").agg(
        (F.sum("size") > shard_words // 8).alias("crowded"),
        F.sum("size").alias("whole"),
        F.sum((col("size") - window_words + 1) * window_words).alias("spread"),
    )
    anchor_loads = stored(anchor_loads, "anchor-loads")
    total_words = (
        anchor_loads.selectExpr("sum(if(crowded, spread, whole))").first()[0] or 0
    )
    num_shards = max(
        math.ceil(total_words / shard_words),
        2 * int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )

    segment_struct = struct("anchor", "digest", "copies", "start", "size", "crowded")
    segments_by_row = (
        distinct_segments.join(anchor_loads, "anchor")
        .groupBy("row")
        .agg(collect_list(segment_struct).alias("wanted"))
    )
    excerpts = map_text_chunks(
        texts.join(segments_by_row.hint("shuffle_hash"), "row"),
        partial(_shard_segment_texts, window_words, num_shards),
        "shard long, anchor long, digest long, copies long, shift int, text string",
        CHUNK_BYTES // 2,
    )
    find_repeats = partial(_find_repeats_in_shard, window_words)
    return stored(
        map_groups(
            excerpts,
            "shard",
            find_repeats,
            "anchor long, digest long, begin long, end long",
        ),
        "repeats",
    )


def _remove_spans(text_column: str, chunk: pa.RecordBatch) -> dict:
    words = Words(chunk["text"])
    is_removed = words.flags_of(chunk["spans"])
    return {
        text_column: words.without(is_removed),
        "n_words": words.counts,
        "n_removed": sum_segments(is_removed, words.bounds),
        "removed_spans": words.spans_of(is_removed),
    }


def remove_repeated_passages(
    docs: DataFrame,
    window_words: int = 35,
    shard_words: int = 1 << 18,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every window of ``window_words`` consecutive words that occurs more than once in the input.

    Words are split on ASCII whitespace and compared exactly. All occurrences are removed, including repeats within a
    document. Every row is returned with its text rewritten in its original layout. ``n_words``, ``n_removed`` and
    ``removed_spans`` (half-open ranges of word indices) are added, replacing any input columns with those names.

    Texts shorter than a window are unchanged, including null and empty texts, which have no words. Each row is a
    separate document even if its id is null or duplicated, so identical rows count as repeats. Empty input produces
    empty output.

    Each index holds about ``shard_words`` words regardless of text length or passage frequency: if an anchor has too
    many distinct segments, its windows are distributed across the shards individually.
    """
    if window_words < 1:
        raise ValueError("window_words must be positive")
    keyed_docs, row_key = with_row_key(docs, id_column, text_column)
    texts = keyed_docs.select(row_key, text_column).toDF("row", "text")
    candidates = _find_candidate_segments(texts, window_words)
    matches = candidates.join(
        _find_repeated_intervals(texts, candidates, window_words, shard_words),
        ["anchor", "digest"],
    )
    spans = matches.groupBy("row").agg(
        expr("collect_list(struct(start + begin AS start, start + end AS end))").alias(
            "removed_spans"
        )
    )
    schema = f"`{text_column}` string, n_words long, n_removed long, removed_spans {SPANS_SCHEMA}"
    docs_with_spans = join_row_results(
        keyed_docs, row_key, stored(spans, "removed-spans")
    ).drop(row_key)
    return with_computed_columns(
        docs_with_spans,
        partial(_remove_spans, text_column),
        schema,
        text=text_column,
        spans="removed_spans",
    )
