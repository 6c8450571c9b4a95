"""Parse raw string-typed hits into typed events, and record rejection reasons for invalid rows.

Every step except deduplication is a projection, so it also works on streaming DataFrames.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    try_add,
    try_multiply,
    when,
)

from hitloom import schemas
from hitloom.functions import text, timestamps
from hitloom.functions.aggregates import total
from hitloom.operators.reshape import add_pushdown_barrier, merge_summaries

# Parsers for the validated fields, applied after stripping whitespace.
_FIELD_PARSERS = {
    "user_id": text.blank_to_null,
    "source_session_id": text.blank_to_null,
    "event_date": text.compact_date,
    "session_start_epoch": text.whole_number,
    "hit_number": text.whole_number,
    "hit_time_ms": text.whole_number,
    "event_type": lambda name: f"upper({text.blank_to_null(name)})",
    "transactions": text.whole_number,
}


def select_export_columns(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the 15 export columns as strings. Missing optional columns become null; missing required ones raise."""
    schemas.require_columns(raw, [*schemas.REQUIRED_RAW_COLUMNS, *keep], "the raw hits")
    input_columns = set(raw.columns)
    return raw.selectExpr(
        *(
            f"CAST({name if name in input_columns else 'NULL'} AS STRING) AS {name}"
            for name in schemas.RAW_COLUMNS
        ),
        *keep,
    )


def _event_millis() -> Column:
    return try_add(try_multiply("session_start_epoch", lit(1000)), "hit_time_ms")


def _validation_rules() -> dict[str, Column]:
    """Map each rejection reason to the condition a typed hit must satisfy. A null result counts as a failure."""
    is_valid_start = timestamps.epoch_in_range(col("session_start_epoch"))
    is_valid_offset = col("hit_time_ms") >= 0
    is_valid_event_time = timestamps.epoch_in_range(_event_millis(), per_second=1000)
    return {
        "missing_id": isnotnull("user_id") & isnotnull("source_session_id"),
        "bad_date": timestamps.date_in_range(col("event_date")),
        "bad_start": is_valid_start,
        "bad_hit_number": col("hit_number") >= 1,
        "bad_offset": is_valid_offset,
        "bad_event_time": when(
            is_valid_start & is_valid_offset, is_valid_event_time
        ).otherwise(True),
        "missing_type": isnotnull("event_type"),
        "bad_transactions": isnull("transactions_number") | (col("transactions") >= 0),
    }


def validate_hits(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse and validate each row, keeping its original values in ``raw`` and its failed rules in ``reasons``.

    ``reasons`` is empty for a valid row. The columns in ``keep`` pass through.
    """
    stripped = select_export_columns(raw, keep).selectExpr(
        *keep,
        f"struct({', '.join(schemas.RAW_COLUMNS)}) AS raw",
        *(f"{text.strip(name)} AS {name}" for name in _FIELD_PARSERS),
    )
    typed = add_pushdown_barrier(stripped).selectExpr(
        *keep,
        "raw",
        *(f"{parse(name)} AS {name}" for name, parse in _FIELD_PARSERS.items()),
        f"{text.decimal_number('transactions')} AS transactions_number",
    )
    failures = (
        when(condition, None).otherwise(reason)
        for reason, condition in _validation_rules().items()
    )
    return add_pushdown_barrier(
        typed.withColumn("reasons", concat_ws(",", *failures)).drop(
            "transactions_number"
        )
    )


def session_id(user_id: Column, visit_id: Column) -> Column:
    """Build the composite session key. Visit ids alone are not unique across visitors."""
    return concat(user_id, lit(":"), visit_id)


def valid_rows(validated: DataFrame) -> DataFrame:
    """Return the rows that passed validation, with all 15 fields normalised and ``session_id`` added."""
    free_text_fields = (
        name for name in schemas.RAW_COLUMNS if name not in _FIELD_PARSERS
    )
    new_columns = {
        name: expr(text.blank_to_null(text.strip(f"raw.{name}")))
        for name in free_text_fields
    }
    new_columns["session_id"] = session_id(col("user_id"), col("source_session_id"))
    return (
        validated.filter(col("reasons") == "").drop("reasons").withColumns(new_columns)
    )


def invalid_rows(validated: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the rows that failed validation, with their original values and ``reasons``."""
    return validated.filter(col("reasons") != "").select("raw.*", *keep, "reasons")


def to_events(valid_hits: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Convert valid rows to the event schema, adding UTC timestamps, the event name and calendar columns."""
    event_ts = col("event_timestamp")
    enriched = valid_hits.withColumns(
        {
            "session_start_timestamp": timestamps.from_epoch_micros(
                col("session_start_epoch") * 1_000_000
            ),
            "event_timestamp": timestamps.from_epoch_micros(_event_millis() * 1000),
            "source_event_date": col("event_date").cast("string"),
            "event_name": coalesce("event_action", "event_type"),
        }
    )
    calendar = {
        "event_date": event_ts.cast("date").cast("string"),
        **timestamps.calendar_columns(event_ts),
    }
    return enriched.withColumns(calendar).selectExpr(*schemas.EVENTS.names, *keep)


def deduplicate_events(
    valid_hits: DataFrame, lineage_columns: Sequence[str] = ()
) -> DataFrame:
    """Return one event per distinct valid row, with its raw row count in ``copies``.

    Each of the ``lineage_columns`` keeps its minimum value across duplicates. Deduplication runs before the
    derived columns are added, so the only shuffle carries fewer columns.
    """
    min_aggs = (F.min(name).alias(name) for name in lineage_columns)
    deduplicated = valid_hits.groupBy("session_id", *schemas.RAW_COLUMNS).agg(
        count("*").alias("copies"), *min_aggs
    )
    return to_events(deduplicated, keep=["copies", *lineage_columns])


def clean_and_deduplicate_hits(raw: DataFrame) -> DataFrame:
    """Validate raw hits and apply :func:`deduplicate_events` to the valid rows."""
    return deduplicate_events(valid_rows(validate_hits(raw)))


def clean_hits(raw: DataFrame) -> DataFrame:
    """Build the event table from a raw export. Distinct rows are kept even if they share a hit number."""
    return clean_and_deduplicate_hits(raw).drop("copies")


def rejected_hits(raw: DataFrame) -> DataFrame:
    """Return the raw rows that :func:`clean_hits` rejects as invalid, including duplicates."""
    return invalid_rows(validate_hits(raw))


def cleaning_counts(raw: DataFrame, deduplicated: DataFrame) -> DataFrame:
    """Return one row of counts reconciling the raw input with the result of :func:`deduplicate_events`."""
    return merge_summaries(
        raw.agg(count("*").alias("raw_rows")),
        deduplicated.agg(
            total("copies").alias("valid_rows"), count("*").alias("clean_rows")
        ),
    ).select(
        "raw_rows",
        (col("raw_rows") - col("valid_rows")).alias("invalid_rows"),
        (col("valid_rows") - col("clean_rows")).alias("duplicates_removed"),
        "clean_rows",
    )
