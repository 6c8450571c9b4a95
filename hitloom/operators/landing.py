"""Parse export files with differing headers into a single hit table.

The input has one row per line of a file: ``file_name``, ``line_no`` (the header is 1) and ``line_text``.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    count_if,
    floor,
    isnull,
    lit,
    regexp_replace,
    size,
    transform,
    when,
)

from hitloom import schemas
from hitloom.functions.text import blank_to_null, csv_fields
from hitloom.operators.reshape import add_pushdown_barrier, union_by_name
from hitloom.skew.joins import lookup_join

_BYTE_ORDER_MARK = r"\A\x{FEFF}"
# Lines per salt bucket. A file's column layout is replicated once per bucket.
_LINES_PER_SALT = 4096


def _is_data_line() -> Column:
    return (col("line_no") > 1) & (col("line_text") != "")


def check_headers(lines: DataFrame) -> DataFrame:
    """Return one row per file with its status (ignored, refused or accepted) and missing columns.

    ``width`` is the number of header fields, and ``places`` holds each export column's 1-based position (0 if missing).
    """
    header = when(
        col("line_no") == 1, regexp_replace("line_text", _BYTE_ORDER_MARK, "")
    )
    headers = lines.groupBy("file_name").agg(
        coalesce(csv_fields(F.max(header)), array()).alias("names"),
        count_if(_is_data_line()).alias("data_lines"),
    )

    def missing_columns(expected: Iterable[str]) -> Column:
        return array_join(array_except(lit(sorted(expected)), "names"), ",")

    file_name = col("file_name")
    missing_required = missing_columns(schemas.REQUIRED_RAW_COLUMNS)
    status = (
        when(file_name.startswith(".") | ~file_name.endswith(".csv"), "ignored")
        .when(missing_required != "", "refused")
        .otherwise("accepted")
    )
    positions = transform(
        lit(list(schemas.RAW_COLUMNS)), lambda column: array_position("names", column)
    )
    return headers.select(
        file_name,
        status.alias("status"),
        missing_required.alias("missing_required"),
        missing_columns(schemas.OPTIONAL_RAW_COLUMNS).alias("missing_optional"),
        "data_lines",
        size("names").alias("width"),
        positions.cast("array<int>").alias("places"),
    )


def header_report(headers: DataFrame) -> DataFrame:
    """Drop the columns used only for parsing from the result of :func:`check_headers`."""
    return headers.drop("width", "places")


def parse_records(lines: DataFrame, headers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse the data lines of accepted files. Return string-typed hits, and malformed lines with their ``reason``."""
    layouts = headers.filter(col("status") == "accepted").select(
        "file_name", "width", "places"
    )
    salt_key = floor(col("line_no") / _LINES_PER_SALT)
    records = lookup_join(
        lines.filter(_is_data_line()), layouts, "file_name", "inner", salt_key
    )
    records = add_pushdown_barrier(
        records.withColumn("fields", csv_fields(col("line_text")))
    )
    reason = when(isnull("fields"), "bad_quoting").when(
        size("fields") > col("width"), "too_many_fields"
    )
    field_exprs = (
        f"{blank_to_null(f'get(fields, places[{index}] - 1)')} AS {name}"
        for index, name in enumerate(schemas.RAW_COLUMNS)
    )
    return (
        records.filter(reason.isNull()).selectExpr(
            "file_name", "line_no", *field_exprs
        ),
        records.filter(reason.isNotNull()).select(
            "file_name", "line_no", "line_text", reason.alias("reason")
        ),
    )


def reconcile_by_file(
    headers: DataFrame, malformed: DataFrame, rejected: DataFrame, checked: DataFrame
) -> DataFrame:
    """Count each file's data lines by outcome.

    ``checked`` holds the deduplicated valid hits, each attributed to its first file.
    """
    outcomes = union_by_name(
        [
            malformed.selectExpr("file_name", "'malformed_lines' AS fate"),
            rejected.selectExpr("file_name", "'invalid_rows' AS fate"),
            checked.selectExpr(
                "file_name",
                "if(reasons = '', 'written_events', 'faulty_session_rows') AS fate",
            ),
        ]
    )
    names = ["malformed_lines", "invalid_rows", "faulty_session_rows", "written_events"]
    counts = outcomes.groupBy("file_name").agg(
        *(count_if(col("fate") == name).alias(name) for name in names)
    )
    return (
        headers.join(counts, "file_name", "left")
        .fillna(0, names)
        .selectExpr(
            "file_name",
            "status",
            "data_lines",
            "if(status = 'accepted', 0, data_lines) AS unread_lines",
            *names[:2],
            f"data_lines - unread_lines - {' - '.join(names)} AS duplicates_removed",
            *names[2:],
        )
    )
