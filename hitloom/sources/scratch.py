"""Store intermediate results in the cluster's shared checkpoint directory so they survive executor loss."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from hitloom.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Maps each active cleanup scope to the thread ID it tracks (None for all threads) and the paths created in it.
_active_scopes: dict[object, tuple[int | None, list[str]]] = {}


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="hitloom-")
        atexit.register(shutil.rmtree, root, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under this application's scratch directory."""
    app_dir = f"hitloom-{spark.sparkContext.applicationId}"
    path = files.join(_get_scratch_root(spark), app_dir, f"{label}-{uuid.uuid4().hex}")
    for thread_id, created_paths in list(_active_scopes.values()):
        if thread_id in (None, threading.get_ident()):
            created_paths.append(path)
    return path


@contextmanager
def removed_afterwards(spark: SparkSession, all_threads: bool = True) -> Iterator[None]:
    """On exit, delete the scratch paths that this process created within the context.

    If ``all_threads`` is false, delete only those created by the current thread.
    """
    scope_key, created_paths = object(), []
    _active_scopes[scope_key] = (
        None if all_threads else threading.get_ident()
    ), created_paths
    try:
        yield
    finally:
        del _active_scopes[scope_key]
        for path in created_paths:
            fs, hadoop_path = files.get_fs_and_path(spark, path)
            fs.delete(hadoop_path, True)


def materialize(frame: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame as Parquet, giving later reads column pruning and size statistics."""
    spark = frame.sparkSession
    path = scratch_path(spark, label)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def checkpoint(frame: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame, preserving its partitions and the row order within them."""
    _get_scratch_root(frame.sparkSession)
    return frame.checkpoint()
