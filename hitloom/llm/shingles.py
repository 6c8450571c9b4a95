"""Find word shingles shared between documents and compute their document frequencies.

A shingle unique to one document contributes to no intersection, so it is only counted. Shingles that occur in exactly
the same documents are interchangeable, so they are merged into one weighted *token*. A copied passage thus becomes a
single token, and most documents have none.
"""

import math
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, when

from hitloom.llm.arrays import (
    sizes_to_offsets,
    mix64,
    scatter_with_nulls,
    offsets_to_segment_ids,
    concat_ranges,
    find_run_offsets,
    sort_segments,
    sum_segments,
    to_binary,
    to_lists,
    to_structs,
)
from hitloom.llm.frames import CHUNK_BYTES, map_groups, map_text_chunks, share
from hitloom.llm.words import Words

BUCKET_SHINGLES = 1 << 19
# Common shingles would skew the buckets. At most this many are broadcast; the selection does not affect results.
COMMON_SHINGLES = 1 << 18
# Each chunk reports shingles found in at least COMMON_IN_CHUNK of its documents. It also samples one in
# REPORTED_ONE_IN of the rest, to detect shingles that are rare per chunk but common across a very large corpus.
COMMON_IN_CHUNK, REPORTED_ONE_IN = 16, 4096

_CHUNK_BYTES = 4 * CHUNK_BYTES
_TOKEN_SCHEMA = "node long, frequency long, token long, weight long"


def _build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes as a flat array with per-text offsets."""
    words = Words(pc.ascii_lower(texts))
    counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
    offsets = sizes_to_offsets(counts)
    text_idx = offsets_to_segment_ids(offsets)
    shingles = words.phrase_hashes(
        concat_ranges(words.bounds[:-1], counts),
        np.minimum(words.counts, width)[text_idx],
    )
    sort_segments(shingles, offsets)
    distinct_idx = find_run_offsets(text_idx, shingles)[:-1]
    return shingles[distinct_idx], np.searchsorted(distinct_idx, offsets)


def _summarize_chunk(width: int, chunk: pa.RecordBatch) -> dict:
    shingles, offsets = _build_shingle_sets(chunk["text"], width)
    sizes = np.diff(offsets)
    distinct, counts = np.unique(shingles, return_counts=True)
    is_sampled = (
        mix64(distinct ^ chunk["row"][0].as_py()) % np.uint64(REPORTED_ONE_IN) == 0
    )
    common = to_structs(shingle=distinct, documents=counts).filter(
        is_sampled | (counts >= COMMON_IN_CHUNK)
    )
    hash_sums = np.column_stack(
        [
            sum_segments(shingles, offsets),
            sum_segments(mix64(shingles).view(np.int64), offsets),
        ]
    )
    return {
        "row": chunk["row"],
        "id": chunk["id"],
        "n_shingles": sizes,
        "digest": scatter_with_nulls(
            sizes > 0, to_binary(hash_sums.ravel(), 2 * np.arange(len(offsets)))
        ),
        "common": to_lists(common, np.append(0, np.full(len(chunk), len(common)))),
    }


def summarize_shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    """Compute ``n_shingles`` and a 128-bit shingle set ``digest`` (null if empty) per (``row``, ``id``, ``text``).

    The first row of each chunk also lists that chunk's candidate common shingles in ``common``.
    """
    schema = (
        f"row long, id {dict(texts.dtypes)['id']}, n_shingles long, digest binary,"
        " common array<struct<shingle: long, documents: long>>"
    )
    return map_text_chunks(
        texts, partial(_summarize_chunk, width), schema, _CHUNK_BYTES
    )


def _get_most_common_shingles(summaries: DataFrame) -> pd.Series:
    exact_count, sampled_count = (
        expr(f"sum(if(documents {op} {COMMON_IN_CHUNK}, documents, 0))")
        for op in (">=", "<")
    )
    estimate = exact_count + when(
        sampled_count >= COMMON_IN_CHUNK, sampled_count * REPORTED_ONE_IN
    ).otherwise(0)
    counts = (
        summaries.selectExpr("inline(common)")
        .groupBy("shingle")
        .agg(estimate.alias("documents"))
    )
    top = (
        counts.where("documents > 0")
        .orderBy(desc("documents"), "shingle")
        .limit(COMMON_SHINGLES)
        .toArrow()
    )
    return pd.Series(top["documents"].to_numpy(), top["shingle"].to_numpy())


def _bucket_shingles(
    width: int, buckets: int, common: Broadcast, chunk: pa.RecordBatch
) -> dict:
    """Pack a chunk's (shingle, row) pairs by bucket. Common shingles are bucketed by row to avoid hot keys."""
    shingles, offsets = _build_shingle_sets(chunk["text"], width)
    row_ids = np.repeat(chunk["row"].to_numpy(), np.diff(offsets))
    bucket_keys = np.where(
        common.value.index.get_indexer(shingles) < 0, shingles, row_ids
    )
    bucket_ids = (mix64(bucket_keys) % np.uint64(buckets)).astype(
        np.min_scalar_type(buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    bucket_ids, row_ids = bucket_ids[order], row_ids[order]
    bucket_offsets = find_run_offsets(bucket_ids)
    row_deltas = (
        np.diff(row_ids[start:end], prepend=0)
        for start, end in zip(bucket_offsets[:-1], bucket_offsets[1:])
    )
    return {
        "bucket": bucket_ids[bucket_offsets[:-1]].astype(np.int64),
        "shingles": to_binary(shingles[order], bucket_offsets),
        "row_steps": pa.array(
            [pa.compress(deltas, "zstd", asbytes=True) for deltas in row_deltas],
            pa.binary(),
        ),
    }


def _unpack_shingle_pairs(parcels: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    packed_shingles = parcels["shingles"].to_pylist()
    row_ids = [
        np.frombuffer(pa.decompress(deltas, len(shingles), "zstd"), np.int64).cumsum()
        for shingles, deltas in zip(packed_shingles, parcels["row_steps"].to_pylist())
    ]
    return np.frombuffer(b"".join(packed_shingles), np.int64), np.concatenate(row_ids)


def _count_bucket_tokens(common: Broadcast, parcels: pa.Table) -> pa.Table:
    """Compute one bucket's token weights. A token's id is its posting list hash; common shingles use their own hash."""
    shingles, row_ids = _unpack_shingle_pairs(parcels)
    order = np.argsort(shingles)
    shingles = shingles[order]
    row_ids = row_ids[order]
    posting_offsets = find_run_offsets(shingles)
    distinct = shingles[posting_offsets[:-1]]
    sizes = np.diff(posting_offsets)
    token_ids = sum_segments(mix64(row_ids).view(np.int64), posting_offsets)
    doc_freqs = sizes.copy()
    common_idx = common.value.index.get_indexer(distinct)
    is_common = common_idx >= 0
    token_ids[is_common], doc_freqs[is_common] = (
        distinct[is_common],
        common.value.to_numpy()[common_idx[is_common]],
    )
    shared_idx = np.flatnonzero(doc_freqs > 1)
    shingle_idx = np.repeat(shared_idx, sizes[shared_idx])
    pairs = pa.table(
        {
            "node": row_ids[
                concat_ranges(posting_offsets[shared_idx], sizes[shared_idx])
            ],
            "frequency": doc_freqs[shingle_idx],
            "token": token_ids[shingle_idx],
        }
    )
    weights = pairs.group_by(pairs.column_names, use_threads=False).aggregate(
        [([], "count_all")]
    )
    return weights.rename_columns({"count_all": "weight"})


def find_shared_tokens(texts: DataFrame, summaries: DataFrame, width: int) -> DataFrame:
    """Return shared tokens as ``node`` (row key), ``token``, document ``frequency`` and ``weight`` (shingle count).

    ``summaries`` is the materialized result of :func:`summarize_shingle_sets`. Shingles are shuffled once, at about
    nine bytes each. Frequencies are only used to order tokens. They are exact except for common shingles, whose
    frequencies are estimated from the per-chunk counts.
    """
    common = share(texts.sparkSession, _get_most_common_shingles(summaries))
    num_buckets = math.ceil(
        (summaries.agg(F.sum("n_shingles")).first()[0] or 0) / BUCKET_SHINGLES
    )
    num_buckets = max(
        num_buckets,
        4 * int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    packed_pairs = map_text_chunks(
        texts.select("row", "text"),
        partial(_bucket_shingles, width, num_buckets, common),
        "bucket long, shingles binary, row_steps binary",
        _CHUNK_BYTES,
    )
    partial_weights = map_groups(
        packed_pairs, "bucket", partial(_count_bucket_tokens, common), _TOKEN_SCHEMA
    )
    return partial_weights.groupBy("node", "frequency", "token").agg(
        F.sum("weight").alias("weight")
    )
