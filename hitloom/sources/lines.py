"""Read text files as numbered lines, splitting large files over many tasks."""

import posixpath
import re
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    replace,
    unhex,
    url_decode,
)

from hitloom import schemas
from hitloom.operators.reshape import create_literal_df, union_by_name
from hitloom.sources import files
from hitloom.sources.scratch import materialize


def _is_hidden(path: str) -> bool:
    return posixpath.basename(path).startswith((".", "_"))


def _select_line_positions(lines: DataFrame, file_name: Column) -> DataFrame:
    return lines.select(
        file_name.alias("file_name"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("id"),
        col("value").alias("line_text"),
    )


def _read_visible_lines(
    spark: SparkSession, paths: Sequence[str], line_end: str | None
) -> DataFrame:
    escaped_paths = [re.sub(r"([*?\[\]{}\\])", r"\\\1", path) for path in paths]
    file_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    return _select_line_positions(
        spark.read.text(escaped_paths, lineSep=line_end), file_name
    )


def _read_hidden_lines(
    spark: SparkSession, paths: Sequence[str], line_end: str | None
) -> DataFrame:
    """Read hidden files through ViewFs aliases, since Spark skips names starting with a dot or an underscore."""
    table_id = uuid.uuid4().hex
    aliases = {posixpath.basename(path).encode().hex(): path for path in paths}
    mounts = {
        f"fs.viewfs.mounttable.{table_id}.link./{alias}": files.uri(spark, path)
        for alias, path in aliases.items()
    }
    lines = spark.read.options(**mounts).text(
        [f"viewfs://{table_id}/{alias}" for alias in aliases], lineSep=line_end
    )
    return _select_line_positions(lines, unhex("_metadata.file_name").cast("string"))


def read_numbered_lines(
    spark: SparkSession, paths: Sequence[str], line_end: str | None = None
) -> DataFrame:
    """Read files from one folder, including hidden ones, as ``file_name``, ``line_no`` (1-based) and ``line_text``."""
    if not paths:
        return create_literal_df(spark, [], schemas.EXPORT_LINES.toDDL())
    paths_by_reader = {}
    for path in paths:
        paths_by_reader.setdefault(
            _read_hidden_lines if _is_hidden(path) else _read_visible_lines, []
        ).append(path)
    # Line IDs are consecutive within a split. Materialize them because another scan could assign different IDs.
    lines = materialize(
        union_by_name(
            read(spark, group, line_end) for read, group in paths_by_reader.items()
        ),
        "lines",
    )
    running_line_count = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("split")
    )
    offsets = (
        lines.groupBy("file_name", "split")
        .agg(count("*").alias("lines"), F.max("id").alias("last_id"))
        .select(
            "file_name", "split", (running_line_count - col("last_id")).alias("shift")
        )
    )
    return lines.join(
        materialize(offsets, "line-shifts"), ["file_name", "split"]
    ).select("file_name", (col("id") + col("shift")).alias("line_no"), "line_text")


def read_landing_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read every file in a folder as numbered lines. An empty file yields one empty line so it is still reported."""
    sizes = files.file_sizes(spark, folder)
    empty_file_rows = [
        (posixpath.basename(path), 1, "") for path, size in sizes.items() if not size
    ]
    lines = read_numbered_lines(spark, [path for path, size in sizes.items() if size])
    return lines.union(
        create_literal_df(spark, empty_file_rows, schemas.EXPORT_LINES.toDDL())
    )


def read_part_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a single file or a folder of part files as numbered lines, splitting on line feeds only."""
    part_files = [
        part for part in files.file_sizes(spark, path) if not _is_hidden(part)
    ]
    return read_numbered_lines(
        spark, part_files if files.is_folder(spark, path) else [path], line_end="\n"
    )
