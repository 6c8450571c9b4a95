"""File-based streaming sources and helpers for running queries on them."""

import math
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from hitloom.sources import delimited, files
from hitloom.sources.scratch import materialize, removed_afterwards, scratch_path
from hitloom.sources.tables import conform_to_schema, read_table

# Late rows must not be dropped, so state is never evicted and has to be stored outside the JVM heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# On local disks, the default manager spawns several processes per checkpoint file, and Hadoop keeps checksums anyway.
_LOCAL_DISK_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}
_FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_QUERY_START_LOCK = threading.Lock()
_ROWS_WORTH_A_TASK = 25_000
_ROWS_PER_STATE_PARTITION = 1_000_000


@dataclass(frozen=True)
class Feed:
    """A source folder of Parquet files, or of CSV files with a common header if its name ends in ``.csv``.

    With a trigger ``interval`` such as "1 minute", queries keep running. Without one, they process the available
    files and stop, and the next run resumes from there. ``state_partitions`` overrides the session's shuffle
    partition count, which is fixed on a query's first run.
    """

    folder: str
    files_per_batch: int = 1000
    interval: str | None = None
    state_partitions: int | None = None


class FeedStream:
    """Expose a feed as the streaming DataFrame ``rows`` for the job ``name``, with checkpoints under ``output``.

    New files are processed regardless of age. CSV files are first staged as Parquet under ``output`` by the batch
    reader, so they are split across many tasks, and a malformed record fails the job with its file and line number.
    """

    def __init__(
        self,
        spark: SparkSession,
        feed: Feed,
        schema: StructType,
        output: str,
        name: str,
    ):
        self._spark = spark
        self._feed = feed
        self._schema = schema
        self._output = output
        self._name = name
        self._parsed = (
            files.join(output, "_parsed", name)
            if delimited.is_csv(feed.folder)
            else None
        )
        source_path = (
            files.join(self._parsed, "batch-*") if self._parsed else feed.folder
        )
        self.rows = self._reader().schema(schema).parquet(source_path)

    def _reader(self) -> DataStreamReader:
        return self._spark.readStream.options(
            maxFilesPerTrigger=self._feed.files_per_batch, maxFileAge="36500d"
        )

    def _parse(self, new_files: DataFrame, batch_id: int) -> None:
        """Stage a batch of CSV files as Parquet. The batch is committed by an atomic rename; retries are idempotent."""
        spark = self._spark
        folder = self._feed.folder
        target = files.join(self._parsed, f"batch-{batch_id}")
        paths = [row.path for row in new_files.collect() if row.length]
        if paths and not files.exists(spark, target):
            temp_path = files.join(self._parsed, f"draft-{uuid.uuid4().hex}")
            with removed_afterwards(spark, all_threads=False):
                conform_to_schema(
                    delimited.read_csv(spark, folder, paths), self._schema, folder
                ).write.parquet(temp_path)
            files.rename(spark, temp_path, target)

    def _start(self, writer: DataStreamWriter, name: str) -> StreamingQuery:
        """Start a query, or resume it from its checkpoint."""
        spark, feed = self._spark, self._feed
        trigger = (
            {"processingTime": feed.interval}
            if feed.interval
            else {"availableNow": True}
        )
        checkpoint_path = files.join(self._output, "_checkpoints", name)
        is_local = (
            files.get_fs_and_path(spark, checkpoint_path)[0].getScheme() == "file"
        )
        defaults = _STATE_SETTINGS | (_LOCAL_DISK_SETTINGS if is_local else {})
        with _QUERY_START_LOCK:
            settings = {
                key: value
                for key, value in defaults.items()
                if spark.conf.get(key, None) is None
            }
            if feed.state_partitions:
                settings[_SHUFFLE_PARTITIONS_SETTING] = str(feed.state_partitions)
            with _override_startup_settings(spark, settings):
                return (
                    writer.option("checkpointLocation", checkpoint_path)
                    .trigger(**trigger)
                    .start()
                )

    def write(self, writers: Mapping[str, DataStreamWriter]) -> None:
        """Run named queries on ``rows`` concurrently until all terminate or one fails."""
        staging_queries = []
        if self._parsed:
            file_listing = (
                self._reader()
                .format("binaryFile")
                .schema(_FILE_LISTING_SCHEMA)
                .load(self._feed.folder)
            )
            staging_writer = file_listing.select(
                "path", "length"
            ).writeStream.foreachBatch(self._parse)
            staging_queries.append(self._start(staging_writer, f"{self._name}_files"))
        if not self._feed.interval:
            await_queries(*staging_queries)
        await_queries(
            *staging_queries,
            *(self._start(writer, name) for name, writer in writers.items()),
        )

    def run(self, changes: DataFrame, sink: Callable[[DataFrame, int], object]) -> None:
        """Pass each micro-batch of changed rows to ``sink``, which must be idempotent."""
        self.write(
            {self._name: changes.writeStream.outputMode("update").foreachBatch(sink)}
        )


@contextmanager
def _override_startup_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily override session settings while a starting query copies them."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def evaluated_once(batch: DataFrame) -> Iterator[DataFrame]:
    """Materialize a stateful micro-batch so a sink can read it repeatedly without reloading state.

    Caching is avoided because every task that reads a cached batch reports the metrics of all state partitions.
    """
    with removed_afterwards(batch.sparkSession, all_threads=False):
        yield materialize(batch, "batch")


def await_queries(*queries: StreamingQuery) -> None:
    """Block until all queries terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()


def replay(
    spark: SparkSession, table: str, schema: StructType, num_batches: int = 3
) -> Feed:
    """Return a feed that replays a table in several batches, for backfilling through a streaming job.

    The source table is not modified. If it has too few files, a scratch copy with more files is used.
    """

    def count_part_files(folder: str) -> int:
        return sum(
            name.endswith(".parquet") for name in files.list_names(spark, folder)
        )

    df = read_table(spark, table, schema)
    row_count = df.count()
    if count_part_files(table) < max(num_batches, 2):
        num_tasks = min(
            row_count // (num_batches * _ROWS_WORTH_A_TASK) + 1,
            spark.sparkContext.defaultParallelism,
        )
        table = scratch_path(spark, "replay")
        df.write.option(
            "maxRecordsPerFile", math.ceil(row_count / (num_batches * num_tasks))
        ).parquet(table)
    # In every batch, each state partition commits files and reports a metric for every other partition. To limit
    # this overhead, use more partitions than cores only when each would hold enough rows.
    num_cores = min(
        row_count // _ROWS_WORTH_A_TASK, spark.sparkContext.defaultParallelism
    )
    num_partitions = min(
        max(row_count // _ROWS_PER_STATE_PARTITION, num_cores, 4),
        int(spark.conf.get(_SHUFFLE_PARTITIONS_SETTING)),
    )
    return Feed(
        table,
        max(round(count_part_files(table) / num_batches), 1),
        state_partitions=num_partitions,
    )
