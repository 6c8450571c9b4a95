"""Line deduplication: of every run of lines that the corpus repeats, only the first occurrence stays."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    explode,
    flatten,
    get,
    lag,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
    zip_with,
)

from hitloom.llm.frames import (
    join_row_results,
    unused_column_name,
    stored,
    with_row_key,
)


def _hash_line_windows(texts: DataFrame, window_lines: int) -> DataFrame:
    """One row per window with a visible character: its ``place`` and 128 hashed bits of its lines."""
    lines = texts.select("row", split("text", "\n").alias("lines")).filter(
        size("lines") >= window_lines
    )
    starts = lines.select(
        "row",
        "lines",
        explode(sequence(lit(0), size("lines") - window_lines)).alias("line"),
    )
    content = concat_ws(
        "\n", *(get("lines", col("line") + step) for step in range(window_lines))
    )
    return starts.filter(content.rlike(r"\S")).select(
        xxhash64(content).alias("high"),
        xxhash64(lit(1), content).alias("low"),
        struct("row", "line").alias("place"),
    )


def _find_duplicate_occurrences(windows: DataFrame) -> DataFrame:
    occurrences = windows.groupBy("high", "low").agg(
        F.min("place").alias("first"), count("*").alias("count")
    )
    repeated = stored(occurrences.filter("count > 1").drop("count"), "repeated-windows")
    return (
        windows.join(repeated, ["high", "low"])
        .filter("place != first")
        .select("place.*")
    )


def _merge_line_spans(occurrences: DataFrame, window_lines: int) -> DataFrame:
    """Per document, the sorted ranges of lines that its overlapping or adjoining occurrences cover."""
    along = Window.partitionBy("row").orderBy("line")
    opens_span = col("line") > lag("line").over(along) + window_lines
    numbered = occurrences.withColumn("opens", opens_span).withColumn(
        "span", count_if("opens").over(along)
    )
    spans = numbered.groupBy("row", "span").agg(
        F.min("line").alias("start"), (F.max("line") + window_lines).alias("end")
    )
    return spans.groupBy("row").agg(
        sort_array(collect_list(struct("start", "end"))).alias("removed_lines")
    )


def _lines_outside_spans(lines: Column, spans: Column) -> Column:
    gap_starts = array_prepend(spans["end"], 0)
    gap_ends = array_append(spans["start"], size(lines))
    return flatten(
        zip_with(
            gap_starts,
            gap_ends,
            lambda start, end: F.slice(lines, start + 1, end - start),
        )
    )


def remove_repeated_lines(
    docs: DataFrame,
    window_lines: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every line inside a window of ``window_lines`` lines that occurred before, in any document.

    Lines end at a line feed and compare exactly. Earlier means a lower id, then an earlier line, and windows are
    judged on the input. Every row comes back with its text rewritten and with ``n_lines``, ``n_removed_lines`` and
    ``removed_lines`` (half-open ranges of line numbers), which replace input columns of those names.

    Null and empty texts have no lines. They stay as they are, like texts shorter than a window and windows of blank
    lines. Rows that repeat an id are separate documents in a fixed order, and null ids come last, so one of several
    equal rows keeps its lines. An empty table gives an empty one. Texts of any length are read whole.

    Only built-in functions are used. Windows are counted before they are shuffled, and texts are shuffled once.
    """
    if window_lines < 1:
        raise ValueError("window_lines must be positive")
    keyed, key = with_row_key(docs, id_column, text_column)
    windows = _hash_line_windows(
        keyed.select(col(key).alias("row"), col(text_column).alias("text")),
        window_lines,
    )
    removals = stored(
        _merge_line_spans(_find_duplicate_occurrences(windows), window_lines),
        "removed-lines",
    )

    text = col(text_column)
    spans = col("removed_lines")
    lines = unused_column_name(keyed, "lines")
    removed = aggregate(
        spans,
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
    results = {
        text_column: when(spans.isNull(), text).otherwise(
            array_join(_lines_outside_spans(col(lines), spans), "\n")
        ),
        "n_lines": when(text != "", size(lines)).otherwise(0).cast("long"),
        "n_removed_lines": coalesce(removed, lit(0)),
        "removed_lines": coalesce(spans, array()),
    }
    return (
        join_row_results(keyed, key, removals)
        .withColumn(lines, split(text, "\n"))
        .withColumns(results)
        .drop(key, lines)
    )
