"""Lossless reading and writing of RFC 4180 CSV files with a header.

Null is written as an empty field and an empty string as ``""``. An export is a single ``*.csv`` file or, for
large datasets, a ``*.csv`` directory of part files.
"""

import csv
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_csv, lit, rtrim, when
from pyspark.sql.types import StructType

from hitloom import schemas
from hitloom.operators.reshape import add_pushdown_barrier
from hitloom.sources import files
from hitloom.sources.lines import read_numbered_lines, read_part_lines
from hitloom.sources.records import FIELD, raise_parse_error, assemble_csv_records

_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Spark reads "" as null unless nullValue is set to something else. These Unicode noncharacters are never written.
_NULL_SENTINEL = "\ufdd0\ufdd1\ufdd2"
_READ_OPTIONS = {
    **_DIALECT,
    "nullValue": _NULL_SENTINEL,
    "multiLine": True,
    "enforceSchema": False,
}
# Read each file in a single task and fail fast on records that do not match the header.
_WHOLE_FILE_OPTIONS = {
    **_READ_OPTIONS,
    "mode": "FAILFAST",
    "unescapedQuoteHandling": "RAISE_ERROR",
}


def is_csv(path: str) -> bool:
    """Return whether a file or directory path has a ``.csv`` extension."""
    return path.rstrip("/").endswith(".csv")


def _to_string_schema(schema: StructType) -> StructType:
    """Return a schema with the same columns, all typed as strings."""
    return schemas.build_struct(**dict.fromkeys(schema.names, schemas.TEXT))


def write_csv(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a directory of CSV part files, using ISO 8601 timestamps, and read it back as string columns.

    Each part is well formed and was written by one task, so reading it back needs no validation or splitting.
    """
    df.write.mode("overwrite").options(
        **_DIALECT, lineSep="\n", timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
    ).csv(path)
    return (
        df.sparkSession.read.schema(_to_string_schema(df.schema))
        .options(**_WHOLE_FILE_OPTIONS)
        .csv(path)
    )


def _parse_header(lines_df: DataFrame, path: str) -> list[str]:
    """Parse column names from the header, replacing empty or duplicate names with ``_c<index>``."""
    headers_df = lines_df.filter("line_no = 1").select(rtrim("line_text", lit("\r")))
    headers = [text for text, in headers_df.distinct().take(2)]
    if len(headers) > 1:
        raise ValueError(f"The parts of {path} have differing headers")
    if not any(headers) or "\r" in headers[0]:
        raise ValueError(f"{path} must start with a header that ends in a line feed")
    names = next(csv.reader(headers, strict=True))
    lowercase_names = [name.lower() for name in names]
    return [
        name if name and lowercase_names.index(name.lower()) == i else f"_c{i}"
        for i, name in enumerate(names)
    ]


def read_csv(
    spark: SparkSession, path: str, part_files: Sequence[str] | None = None
) -> DataFrame:
    """Read CSV data as string columns named by the header, splitting files of any size across tasks.

    Empty lines are skipped, short records are padded with nulls, and a quote inside an unquoted field is treated
    literally. Rows are never dropped: malformed quoting or extra fields fail the job, reporting the file and line.
    ``part_files`` restricts the read to specific files; by default, the whole directory is read.
    """
    lines_df = (
        read_part_lines(spark, path)
        if part_files is None
        else read_numbered_lines(spark, part_files, line_end="\n")
    )
    names = _parse_header(lines_df, path)
    records_df = assemble_csv_records(lines_df)
    text = col("line_text")
    validated_text = (
        when(text.rlike(rf"\A(?:{FIELD},){{0,{len(names) - 1}}}+{FIELD}\z"), text)
        .when(
            text.rlike(rf"\A(?:{FIELD},)*+{FIELD}\z"),
            raise_parse_error("More fields than in the header"),
        )
        .otherwise(raise_parse_error("Broken quoting"))
    )
    schema_ddl = ", ".join(f"field_{i} string" for i in range(len(names)))
    fields = from_csv(
        validated_text, schema_ddl, {**_READ_OPTIONS, "lineSep": "\n"}
    ).alias("fields")
    parsed_df = add_pushdown_barrier(
        records_df.filter((col("line_no") > 1) & (text != "")).select(fields)
    )
    return parsed_df.select("fields.*").toDF(*names)


def find_export(spark: SparkSession, directory: str) -> str:
    """Return the path of the non-hidden CSV export in a directory, raising unless there is exactly one."""
    names = files.list_names(spark, directory)
    exports = [name for name in names if is_csv(name) and not name.startswith(".")]
    if len(exports) == 1:
        return files.join(directory, exports[0])
    error_cls = ValueError if exports else FileNotFoundError
    raise error_cls(
        f"{directory} must hold exactly one CSV export; found: {', '.join(exports or names) or 'nothing'}"
    )
