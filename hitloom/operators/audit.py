"""Profile a raw export before any filtering. All audits include duplicate and invalid rows.

Strings are compared exactly as stored. Raw sessions are keyed by ``user_id`` and ``source_session_id``, using
null-safe equality. Eight audits reuse one of two summaries to reduce the number of scans in a full report.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    date_from_unix_date,
    desc,
    expr,
    floor,
    isnull,
    lit,
    rint,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from hitloom import schemas
from hitloom.concurrency import repartition_by_row_count
from hitloom.functions import text, timestamps
from hitloom.functions.aggregates import total, has_multiple_values
from hitloom.operators.reshape import (
    create_literal_df,
    merge_summaries,
    explode_rows,
    union_by_name,
)
from hitloom.skew.blocks import count_adjacent_pairs, neighbour_pairs
from hitloom.skew.heavy import apply_by_skew_condition, with_materialized_input
from hitloom.skew.quantiles import compute_column_quantiles

VISIT_KEY = ("user_id", "source_session_id")
CATEGORY_COLUMNS = (
    "event_type",
    "page_path",
    "event_category",
    "event_action",
    "event_label",
    "device_type",
    "platform",
    "browser",
)
CONSTANT_COLUMNS = (
    "session_start_epoch",
    "event_date",
    "device_type",
    "platform",
    "browser",
)
NUMERIC_COLUMNS = ("hit_number", "hit_time_ms", "transactions")
SESSION_QUANTILES = {
    "min": 0,
    "p50": 0.5,
    "p90": 0.9,
    "p95": 0.95,
    "p99": 0.99,
    "max": 1,
}
MISSING_LABEL = "<missing>"
# Collecting hits per session sorts all rows in a task, and a single file split can contain millions.
ROWS_PER_TASK = 400_000


def _parse_number(name: str) -> Column:
    return expr(text.decimal_number(text.strip(name))).alias(name)


def value_counts(
    raw: DataFrame, columns: Sequence[str] = schemas.RAW_COLUMNS
) -> DataFrame:
    """Count the ``rows`` for each ``value`` of each column, including nulls."""
    unpivoted_df = raw.unpivot([], list(columns), "column_name", "value")
    return unpivoted_df.groupBy("column_name", "value").agg(count("*").alias("rows"))


def _visit_aggregates() -> list[Column]:
    return [
        count("*").alias("event_count"),
        ((F.max("offset") - F.min("offset")) / 1000).alias("duration_seconds"),
        *(has_multiple_values(name).alias(name) for name in CONSTANT_COLUMNS),
    ]


def summarize_visits(raw: DataFrame) -> DataFrame:
    """Return each raw session's event count and duration, and flag any ``CONSTANT_COLUMNS`` that vary within it."""
    return (
        raw.withColumn("offset", _parse_number("hit_time_ms"))
        .groupBy(*VISIT_KEY)
        .agg(*_visit_aggregates())
    )


def _group_by_column(counts: DataFrame, columns: Sequence[str]) -> GroupedData:
    """Group value counts by column name, with a group for each of ``columns`` even if the export is empty."""
    column_names_df = create_literal_df(
        counts.sparkSession, zip(columns), "column_name string"
    )
    return union_by_name(
        [counts.filter(col("column_name").isin(*columns)), column_names_df]
    ).groupBy("column_name")


def column_profile(counts: DataFrame) -> DataFrame:
    """Compute each column's null, blank and exact distinct counts from :func:`value_counts`."""
    row_count, value = col("rows"), col("value")
    return _group_by_column(counts, schemas.RAW_COLUMNS).agg(
        total(row_count).alias("total_rows"),
        total(when(value.isNull(), row_count)).alias("missing_rows"),
        total(when(expr(text.strip("value")) == "", row_count)).alias("blank_rows"),
        count(value).alias("distinct_values"),
    )


def numeric_ranges(counts: DataFrame) -> DataFrame:
    """Compute each numeric column's range and its negative and unparsable row counts from :func:`value_counts`."""
    row_count = col("rows")
    number = col("number")
    trimmed_sql = text.strip("value")
    return _group_by_column(
        counts.withColumn("number", expr(text.decimal_number(trimmed_sql))),
        NUMERIC_COLUMNS,
    ).agg(
        F.min(number).alias("min_value"),
        F.max(number).alias("max_value"),
        total(when(number < 0, row_count)).alias("negative_rows"),
        total(when(number.isNull() & (expr(trimmed_sql) != ""), row_count)).alias(
            "unparsable_rows"
        ),
    )


def top_categories(
    counts: DataFrame, max_distinct: int = 20, limit: int = 10
) -> DataFrame:
    """Return the most frequent values of each low-cardinality categorical column from :func:`value_counts`."""
    column_window = Window.partitionBy("column_name")
    rank = row_number().over(column_window.orderBy(desc("row_count"), "value"))
    categories_df = counts.filter(
        col("column_name").isin(*CATEGORY_COLUMNS)
    ).withColumnRenamed("rows", "row_count")
    # Two extra rows (null and one value over the limit) suffice to detect high cardinality, so tasks can drop the rest.
    top_values_df = categories_df.withColumn("value_rank", rank).filter(
        col("value_rank") <= max_distinct + 2
    )
    return (
        top_values_df.withColumn("distinct_values", count("value").over(column_window))
        .filter(col("distinct_values") <= max_distinct)
        .groupBy("column_name", coalesce("value", lit(MISSING_LABEL)).alias("value"))
        .agg(F.sum("row_count").alias("row_count"))
        .withColumn("value_rank", rank)
        .filter(col("value_rank") <= limit)
    )


def shared_visit_ids(visits: DataFrame) -> DataFrame:
    """Find visit IDs in :func:`summarize_visits` shared by multiple users, the reason for a composite session key."""
    return (
        visits.groupBy("source_session_id")
        .agg(count("user_id").alias("users"), F.sum("event_count").alias("hit_rows"))
        .filter("users > 1")
    )


def attribute_conflicts(visits: DataFrame) -> DataFrame:
    """Count sessions with conflicting values for each of ``CONSTANT_COLUMNS``, from :func:`summarize_visits`."""
    counts = visits.agg(
        count("*").alias("total_sessions"),
        *(count_if(name).alias(name) for name in CONSTANT_COLUMNS),
    )
    return counts.unpivot(
        "total_sessions", None, "column_name", "conflicting_sessions"
    ).select("column_name", "conflicting_sessions", "total_sessions")


def session_quantiles(
    visits: DataFrame, levels: Mapping[str, float] = SESSION_QUANTILES
) -> DataFrame:
    """Compute exact quantiles of raw session duration and event count from :func:`summarize_visits`."""
    metric_cols = ["duration_seconds", "event_count"]
    quantiles_df = compute_column_quantiles(visits, metric_cols, levels).agg(
        *(
            F.max(when(col("feature") == name, struct(*levels))).alias(name)
            for name in metric_cols
        )
    )
    return explode_rows(
        quantiles_df,
        (
            {
                "quantile_name": lit(level),
                **{name: col(name)[level] for name in metric_cols},
            }
            for level in levels
        ),
    )


def _content_fingerprint() -> Column:
    """Hash all raw columns except the visit key and hit number."""
    hashes = text.fingerprint_columns(
        name for name in schemas.RAW_COLUMNS if name not in (*VISIT_KEY, "hit_number")
    )
    return struct(*hashes.values())


def _visit_details_direct(raw: DataFrame, rows: int) -> DataFrame:
    nulls_last_key = struct(isnull("number"), "number", isnull("offset"), "offset")
    parsed_df = raw.withColumns(
        {
            "number": _parse_number("hit_number"),
            "offset": _parse_number("hit_time_ms"),
            "content": _content_fingerprint(),
        }
    )
    if rows > ROWS_PER_TASK:
        parsed_df = repartition_by_row_count(parsed_df, VISIT_KEY, rows, ROWS_PER_TASK)
    visits = parsed_df.groupBy(*VISIT_KEY).agg(
        *_visit_aggregates(),
        (count("page_path") > size(collect_set("page_path"))).alias("revisits"),
        sort_array(collect_list(nulls_last_key))["offset"].alias("offsets"),
        sort_array(collect_list(struct("hit_number", "content"))).alias("claims"),
    )
    duplicate_hits_sql = """filter(claims, (claim, place) ->
        place > 0 AND claim.hit_number <=> claims[place - 1].hit_number
        OR place < size(claims) - 1 AND claim.hit_number <=> claims[place + 1].hit_number)"""
    is_conflict_sql = "place > 0 AND claim.hit_number <=> rivals[place - 1].hit_number AND claim != rivals[place - 1]"
    detail_cols = {
        "reversals": count_adjacent_pairs(
            col("offsets"), lambda prev, curr: curr < prev
        ),
        "duplicate_rows": count_adjacent_pairs(
            col("rivals"), lambda prev, curr: curr == prev
        ),
        "duplicate_hit_rows": expr("bigint(size(rivals))"),
        "conflicting_hit_keys": expr(
            f"size(array_distinct(filter(rivals, (claim, place) -> {is_conflict_sql}).hit_number))"
        ),
    }
    details_df = visits.withColumn("rivals", expr(duplicate_hits_sql)).withColumns(
        detail_cols
    )
    return details_df.drop("offsets", "claims", "rivals")


def _visit_details_by_block(raw: DataFrame) -> DataFrame:
    # Rows with the same hit number are ordered by ascending offset, nulls last, so only the first and last matter.
    hit_offsets_df = (
        raw.select(
            *VISIT_KEY, _parse_number("hit_number"), _parse_number("hit_time_ms")
        )
        .groupBy(*VISIT_KEY, "hit_number")
        .agg(
            F.min("hit_time_ms").alias("first_offset"),
            when(count("hit_time_ms") == count("*"), F.max("hit_time_ms")).alias(
                "last_offset"
            ),
        )
    )
    adjacent_hits_df = neighbour_pairs(
        hit_offsets_df, VISIT_KEY, ["first_offset", "last_offset"]
    )
    page_views_df = raw.groupBy(*VISIT_KEY, "page_path").agg(
        count("page_path").alias("views")
    )
    hit_counts_df = raw.groupBy(*VISIT_KEY, "hit_number").agg(
        count("*").alias("rows"),
        count_distinct(_content_fingerprint()).alias("versions"),
    )
    row_count = col("rows")
    details_df = (
        union_by_name([adjacent_hits_df, page_views_df, hit_counts_df])
        .groupBy(*VISIT_KEY)
        .agg(
            (F.max("views") > 1).alias("revisits"),
            count_if(col("later.first_offset") < col("earlier.last_offset")).alias(
                "reversals"
            ),
            total(row_count - col("versions")).alias("duplicate_rows"),
            total(when(row_count > 1, row_count)).alias("duplicate_hit_rows"),
            count_if(col("versions") > 1).alias("conflicting_hit_keys"),
        )
    )
    return merge_summaries(summarize_visits(raw), details_df, keys=VISIT_KEY)


def visit_details(raw: DataFrame, is_heavy: Column | None = None) -> DataFrame:
    """Compute the :func:`summarize_visits` columns plus duplicate and hit order metrics in the same shuffle.

    ``is_heavy`` must be true for every row of any session that is too large for a single task.
    """
    return apply_by_skew_condition(
        raw,
        is_heavy,
        partial(_visit_details_direct, rows=raw.count()),
        with_materialized_input(_visit_details_by_block),
    )


def duplicates(visits: DataFrame) -> DataFrame:
    """Count exact duplicates, rows sharing a hit key, and hit keys with conflicting rows from :func:`visit_details`."""
    metric_cols = ("duplicate_rows", "duplicate_hit_rows", "conflicting_hit_keys")
    return visits.agg(
        total("event_count").alias("total_rows"),
        *(total(name).alias(name) for name in metric_cols),
    )


def hit_sequences(visits: DataFrame) -> DataFrame:
    """Count hits with decreasing time offsets and sessions that revisit a page, from :func:`visit_details`."""
    return visits.agg(
        count("*").alias("total_sessions"),
        total("reversals").alias("decreasing_hit_time_rows"),
        count_if("revisits").alias("sessions_with_repeated_pages"),
    )


def date_coverage(raw: DataFrame) -> DataFrame:
    """Summarize the date range, invalid dates, and hits whose UTC date does not match the source date in one row."""
    epoch = col("session_start_epoch")
    offset = col("hit_time_ms")
    source_date = col("event_date")
    parsed_df = raw.select(
        _parse_number("session_start_epoch"),
        _parse_number("hit_time_ms"),
        expr(text.compact_date(text.strip("event_date"))).alias("event_date"),
    )
    is_valid_start = timestamps.epoch_in_range(epoch)
    start_micros = floor(epoch) * 1_000_000 + rint(
        (epoch - floor(epoch)) * 1_000_000
    ).cast("long")
    hit_millis = epoch * 1000 + offset
    hit_date = date_from_unix_date(floor(hit_millis / 86_400_000).cast("int"))
    validated_df = parsed_df.select(
        when(is_valid_start, start_micros).alias("start"),
        when(
            is_valid_start & timestamps.epoch_in_range(hit_millis, per_second=1000),
            hit_date,
        ).alias("hit_day"),
        when(timestamps.date_in_range(source_date), source_date).alias("day"),
    )
    return validated_df.agg(
        count_if(isnull("start")).alias("invalid_session_starts"),
        timestamps.from_epoch_micros(F.min("start")).alias("first_session_start"),
        timestamps.from_epoch_micros(F.max("start")).alias("last_session_start"),
        count_if(isnull("day")).alias("invalid_source_dates"),
        F.min("day").alias("first_source_date"),
        F.max("day").alias("last_source_date"),
        (count("*") - count_if(col("hit_day") == col("day"))).alias(
            "date_mismatch_rows"
        ),
    )
