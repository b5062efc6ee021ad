"""Scratch space on shared storage, checkpointing, and helpers for jobs with multiple outputs."""

import atexit
import posixpath
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any
from urllib.parse import urlparse
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"

# Folders created by ``checkpoint`` in this process. ``release_checkpoints`` deletes only these.
_checkpoint_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_checkpoint_scope: ContextVar[list[DataFrame] | None] = ContextVar(
    "checkpoints", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR, None)
    current_dir = sc.getCheckpointDir()
    if current_dir is None or (
        configured_dir
        and posixpath.normpath(urlparse(configured_dir).path or "/") not in current_dir
    ):
        sc.setCheckpointDir(configured_dir or _get_local_folder(sc.master))
    return sc.getCheckpointDir()


def _get_local_folder(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR} to a folder that all executors of {master} share"
        )
    folder = tempfile.mkdtemp(prefix="pagesift-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage, for output with no caller-specified location."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage, so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    checkpointed = rows.checkpoint()
    _checkpoint_folders[checkpointed] = (
        checkpointed._jdf.logicalPlan().rdd().getCheckpointFile().get()
    )
    if (scope := _checkpoint_scope.get()) is not None:
        scope.append(checkpointed)
    return checkpointed


def release_checkpoints(*checkpoints: DataFrame) -> None:
    """Delete the files of ``checkpoint`` results that will not be read again. Other DataFrames are ignored."""
    for df in checkpoints:
        if folder := _checkpoint_folders.pop(df, None):
            hadoop_path = df.sparkSession._jvm.org.apache.hadoop.fs.Path(folder)
            hadoop_path.getFileSystem(
                df.sparkSession._jsc.hadoopConfiguration()
            ).delete(hadoop_path, True)


@contextmanager
def temporary_checkpoints() -> Iterator[None]:
    """On exit, release all checkpoints created inside the block. Results must be written before then."""
    checkpoints: list[DataFrame] = []
    token = _checkpoint_scope.set(checkpoints)
    try:
        yield
    finally:
        _checkpoint_scope.reset(token)
        release_checkpoints(*checkpoints)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the actions inside the block. Lost partitions are recomputed."""
    rows = rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently, so straggler tasks don't leave the cluster idle.

    Returns their results in order. Any failure is raised after all actions have finished.
    """
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
