"""Read tables with schema enforcement and write them in overwrite mode."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    raise_error,
    regexp_replace,
    unix_micros,
    when,
)
from pyspark.sql.types import (
    AtomicType,
    DataType,
    StructField,
    StructType,
    TimestampType,
)

from hitloom import schemas
from hitloom.concurrency import run_concurrently
from hitloom.functions.timestamps import from_epoch_micros, iso_timestamp
from hitloom.sources import delimited, files
from hitloom.sources.lines import read_landing_lines
from hitloom.sources.versioned import VersionedTable


def is_parquet(spark: SparkSession, path: str) -> bool:
    """Return whether a path is a Parquet file, or a folder of Parquet files with no visible CSV export."""
    has_parquet, has_csv = (
        files.glob_exists(spark, files.join(path, glob))
        for glob in ("*.parquet", "[^.]*.csv")
    )
    return path.rstrip("/").endswith(".parquet") or (has_parquet and not has_csv)


def read_stored(
    spark: SparkSession, path: str, layout_if_empty: StructType | None = None
) -> DataFrame:
    """Read a Parquet, CSV or versioned table with its stored schema."""
    if not files.exists(spark, path):
        raise FileNotFoundError(f"No table at {path}")
    if delimited.is_csv(path):
        return delimited.read_csv(spark, path)
    versioned_table = VersionedTable.open(spark, path)
    try:
        df = versioned_table.read() if versioned_table else spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        df = None
    if df is not None:
        return df
    if layout_if_empty is None or not files.is_complete(spark, path):
        raise FileNotFoundError(f"No committed table at {path}")
    return spark.createDataFrame([], layout_if_empty)


def read_table(
    spark: SparkSession, path: str, schema: StructType, lenient: bool = False
) -> DataFrame:
    """Read a table and conform it to ``schema``; see :func:`conform_to_schema`."""
    return conform_to_schema(read_stored(spark, path, schema), schema, path, lenient)


def read_export(spark: SparkSession, path: str) -> tuple[DataFrame, str]:
    """Return the unmodified raw hits and their resolved path.

    ``path`` is a CSV export, a Parquet table, or a folder that holds exactly one CSV export.
    """
    if not (delimited.is_csv(path) or is_parquet(spark, path)):
        path = delimited.find_export(spark, path)
    raw_hits = read_stored(spark, path)
    schemas.require_columns(raw_hits, schemas.REQUIRED_RAW_COLUMNS, path)
    return raw_hits, path


def read_landing(spark: SparkSession, path: str) -> DataFrame:
    """Read numbered lines from the files in a landing folder, or from a Parquet table of such lines."""
    if files.exists(spark, path) and not is_parquet(spark, path):
        return read_landing_lines(spark, path)
    return read_table(spark, path, schemas.EXPORT_LINES)


def conform_to_schema(
    df: DataFrame, schema: StructType, source_name: str, lenient: bool = False
) -> DataFrame:
    """Select and cast columns to match ``schema``, failing fast on missing columns.

    A value that cannot be cast fails the job that reads it; with ``lenient`` it becomes null.
    """
    schemas.require_columns(df, schema.names, source_name)
    nested_fields = {
        field.name: field
        for field in schema
        if not isinstance(field.dataType, AtomicType)
    }
    if nested_fields:
        # Unlike a cast, DataFrame.to matches struct fields by name.
        df = df.to(
            StructType([nested_fields.get(field.name, field) for field in df.schema])
        )
    source_schema = df.schema
    casts = {
        field.name: _cast_field(source_schema[field.name], field.dataType, lenient)
        for field in schema
        if field.name not in nested_fields
        and source_schema[field.name].dataType != field.dataType
    }
    if casts:
        df = df.withColumns(casts)
    return df if source_schema.names == schema.names else df.selectExpr(*schema.names)


def _cast_field(field: StructField, target_type: DataType, lenient: bool) -> Column:
    value = col(field.name)
    if (field.dataType, target_type) == (schemas.TEXT, schemas.TIMESTAMP):
        cast_value = iso_timestamp(value)
    elif (field.dataType, target_type) == (TimestampType(), schemas.TIMESTAMP):
        cast_value = from_epoch_micros(unix_micros(value))
    elif (field.dataType, target_type) == (schemas.TEXT, schemas.LONG):
        cast_value = regexp_replace(value, r"\.0*\z", "").try_cast(target_type)
    else:
        cast_value = value.try_cast(target_type)
    if not lenient:
        error_message = concat(
            lit(f"Bad {target_type.simpleString()} in {field.name}: "),
            value.cast("string"),
        )
        cast_value = coalesce(
            cast_value, when(value.isNotNull(), raise_error(error_message))
        )
    return cast_value


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a Parquet table and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_partitions(
    df: DataFrame,
    path: str,
    partition_col: str,
    sort_cols: Sequence[str] = (),
    keep_others: bool = False,
) -> DataFrame:
    """Overwrite a table partitioned by ``partition_col`` and read the whole table back.

    With ``keep_others``, only the partitions present in ``df`` are overwritten. Rebalancing gives each partition a few
    well-sized files, sorted by ``sort_cols``, and splits a skewed partition across many tasks.
    """
    writer = (
        df.hint("rebalance", partition_col)
        .sortWithinPartitions(partition_col, *sort_cols)
        .write.partitionBy(partition_col)
    )
    writer.option(
        "partitionOverwriteMode", "dynamic" if keep_others else "static"
    ).mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).selectExpr(*df.columns)


def write_tables(
    spark: SparkSession,
    tables: Mapping[str, DataFrame | Callable[[], DataFrame]],
    output_dir: str,
) -> dict[str, DataFrame]:
    """Overwrite several tables under ``output_dir`` concurrently and read them back.

    If building a table triggers Spark jobs, pass it as a callable so those jobs also run concurrently.
    """

    def write(name: str) -> DataFrame:
        table = tables[name]
        return write_table(
            table if isinstance(table, DataFrame) else table(),
            files.join(output_dir, name),
        )

    return run_concurrently(spark, {name: partial(write, name) for name in tables})
