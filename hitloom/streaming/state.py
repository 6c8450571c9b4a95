"""Streaming aggregations with fixed-size state per key.

Structured Streaming does not support exact distinct counts, and a set per key would grow without bound for a hot
key. Instead, values are deduplicated with one state key per value, and the aggregation counts first occurrences.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from hitloom import schemas
from hitloom.functions.text import fingerprint_columns
from hitloom.functions.timestamps import hour_start
from hitloom.operators import cleaning, sessions
from hitloom.operators.reshape import union_by_name


def _deduplicate_stream(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Return the first row for each key across the entire stream.

    Streaming deduplication shuffles every row, so a single task would receive all duplicates of a hot key. To
    limit this skew, rows are first deduplicated within each Arrow batch.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "_row", pa.array(np.arange(len(batch)))
            )
            first_rows = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_rows["_row_min"].combine_chunks())

    return rows.mapInArrow(deduplicate_batches, rows.schema).dropDuplicates(keys)


def deduplicate_valid_events(validated_hits: DataFrame) -> DataFrame:
    """Emit an event for the first occurrence of each valid hit. The state holds 16 bytes per hit."""
    hash_columns = fingerprint_columns(schemas.RAW_COLUMNS)
    valid = (
        cleaning.valid_rows(validated_hits)
        .select("session_id", *schemas.RAW_COLUMNS)
        .withColumns(hash_columns)
    )
    return cleaning.to_events(_deduplicate_stream(valid, list(hash_columns)))


def running_sessions(events: DataFrame) -> DataFrame:
    """Aggregate events into the session table, updating a session's row whenever one of its hits arrives."""
    hits = events.select(*sessions.INPUT_COLUMNS)
    values = sessions.session_values(hits)
    combined = union_by_name([hits, _deduplicate_stream(values, values.columns)])
    aggregated = combined.groupBy("session_id").agg(
        *sessions.hit_aggregates(), *sessions.variety_aggregates()
    )
    return sessions.as_sessions(aggregated)


def running_hourly_traffic(events: DataFrame) -> DataFrame:
    """Count hits, page hits, and exact distinct sessions and users per UTC hour and device category."""
    group_keys = ["hour_start", "device_type"]
    hits = events.withColumn("hour_start", hour_start(col("event_timestamp")))
    ids = hits.unpivot(group_keys, ["session_id", "user_id"], "kind", "id")
    kind = col("kind")
    return (
        union_by_name(
            [
                hits.select(*group_keys, "event_type"),
                _deduplicate_stream(ids, ids.columns),
            ]
        )
        .groupBy(*group_keys)
        .agg(
            count_if(kind.isNull()).alias("hits"),
            count_if(col("event_type") == "PAGE").alias("page_hits"),
            count_if(kind == "session_id").alias("sessions"),
            count_if(kind == "user_id").alias("users"),
        )
    )
