"""Reassemble multiline CSV records, which Spark's reader supports only by reading files unsplit.

Whether a line ends inside quotes depends on whether it starts inside them. Each line's end state is computed for both
start states, and window functions compose these transitions: first within each slice of a file, then across slices.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    expr,
    floor,
    format_string,
    isnull,
    lag,
    last,
    lead,
    lit,
    raise_error,
    row_number,
    rtrim,
    sequence,
    struct,
    when,
)

from hitloom.skew.blocks import collect_in_order
from hitloom.sources.scratch import materialize

LINES_PER_SLICE = 1_000_000

# Only a leading quote opens a quoted field; quotes elsewhere in an unquoted field are literal text.
_OPEN, _BARE = r'"(?:[^"]++|"")*+', r'(?!")[^,]*+'
FIELD = rf'(?:{_OPEN}"|{_BARE})'
_ENDS_INSIDE = rf'\A(?:(?:{_OPEN}"[^,]*+|{_BARE}),)*+{_OPEN}\z'
_CLOSES_BADLY = rf'\A{_OPEN}"(?!,|\r?\z)'


def raise_parse_error(message: str, line_no_col: str = "line_no") -> Column:
    """Return an expression that fails the job with the message, line number and file name."""
    return raise_error(
        format_string(f"{message} in line %d of %s", line_no_col, "file_name")
    )


def _compose_transitions(steps: DataFrame, window: WindowSpec) -> DataFrame:
    """Compose the quote-state transitions from the start of the window through the current row."""
    flipped = col("flipped")
    cumulative = window.rowsBetween(Window.unboundedPreceding, 0)
    base_state = last(
        when(expr("from_outside = from_inside"), col("from_outside") != flipped), True
    ).over(cumulative)
    initial_states = {"from_outside": lit(False), "from_inside": lit(True)}
    return steps.withColumn(
        "flipped",
        count_if(expr("from_outside AND NOT from_inside")).over(cumulative) % 2 == 1,
    ).withColumns(
        {
            name: coalesce(base_state, initial) != flipped
            for name, initial in initial_states.items()
        }
    )


def _find_boundary_lines(lines: DataFrame) -> DataFrame:
    """Return the first and last line of each multiline record. ``inside`` is true for first lines."""
    text = col("line_text")
    continuation_text = concat(lit('"'), "line_text")
    slice_window = Window.partitionBy("file_name", "slice").orderBy("line_no")
    file_window = Window.partitionBy("file_name").orderBy("slice")
    transitions = lines.filter(text.contains('"')).select(
        "file_name",
        "line_no",
        floor(col("line_no") / LINES_PER_SLICE).alias("slice"),
        text.rlike(_ENDS_INSIDE).alias("from_outside"),
        continuation_text.rlike(_ENDS_INSIDE).alias("from_inside"),
        continuation_text.rlike(_CLOSES_BADLY).alias("closes_badly"),
    )
    composed = _compose_transitions(transitions, slice_window).withColumn(
        "ends_slice", lead("line_no").over(slice_window).isNull()
    )
    entry_states = _compose_transitions(
        composed.filter("ends_slice"), file_window
    ).select(
        "file_name",
        "slice",
        lag("from_outside", 1, False).over(file_window).alias("entry"),
    )
    line_states = composed.join(entry_states, ["file_name", "slice"]).selectExpr(
        "*", "if(entry, from_inside, from_outside) inside"
    )
    previous_state = coalesce(lag("inside").over(slice_window), "entry")
    boundaries = line_states.withColumn("before", previous_state).filter(
        "before != inside"
    )
    return boundaries.select("file_name", "slice", "line_no", "inside", "closes_badly")


def _build_record_spans(boundaries: DataFrame) -> DataFrame:
    """Pair each record's first line with the next boundary line.

    Only the first and last boundary of each slice go through the file-level window.
    """
    slice_window = Window.partitionBy("file_name", "slice").orderBy("line_no")
    end = lead(struct("line_no", "closes_badly"))
    paired = boundaries.withColumns(
        {"end": end.over(slice_window), "place": row_number().over(slice_window)}
    )
    slice_edges = paired.filter("place = 1 OR end IS NULL").withColumn(
        "crosses", isnull("end")
    )
    cross_slice = slice_edges.withColumn(
        "end", end.over(Window.partitionBy("file_name").orderBy("line_no"))
    ).filter("crosses")
    return (
        paired.filter("end IS NOT NULL")
        .union(cross_slice.drop("crosses"))
        .filter("inside")
    )


def assemble_csv_records(lines: DataFrame) -> DataFrame:
    """Merge lines into CSV records, each numbered by its first line. An unclosed quote fails the job."""
    is_closed = ~col("end.closes_badly")
    line_numbers = when(is_closed, sequence("line_no", "end.line_no")).otherwise(
        raise_parse_error("Unclosed quote")
    )
    spans = _build_record_spans(
        materialize(_find_boundary_lines(lines), "turning-lines")
    )
    join_keys = ["file_name", "line_no"]
    span_lines = spans.select(
        "file_name",
        col("line_no").alias("first"),
        explode(line_numbers).alias("line_no"),
    )
    span_lines = materialize(span_lines, "record-parts")
    record_text = array_join(collect_in_order("line_no", "line_text"), "\n")
    multiline_records = (
        lines.join(span_lines, join_keys).groupBy("file_name", "first").agg(record_text)
    )
    records = lines.join(span_lines, join_keys, "left_anti").union(multiline_records)
    return records.withColumn("line_text", rtrim("line_text", lit("\r")))
