"""Shared scratch space under ``spark.checkpoint.dir``, accessible to all executors."""

from __future__ import annotations

import functools
import io
import tempfile
import threading
import uuid
import zipfile
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from riskloom.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_setup_lock = threading.RLock()
_shipped_to: set[str] = set()


@functools.cache
def _local_temp_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="riskloom-", ignore_cleanup_errors=True)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to a temporary folder in local mode only."""
    checkpoint_folder = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_folder:
        return checkpoint_folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    with _setup_lock:
        return _local_temp_folder().name


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the checkpoint folder."""
    return f"{get_checkpoint_folder(spark)}/riskloom-{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and truncate its lineage with a reliable checkpoint, which survives executor loss."""
    sc = df.sparkSession.sparkContext
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(get_checkpoint_folder(df.sparkSession))
    return df.checkpoint()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, whether or not it is installed on the executors."""
    sc = spark.sparkContext
    with _setup_lock:
        if sc.applicationId in _shipped_to:
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            stack = [("riskloom", resources.files("riskloom"))]
            while stack:
                name, entry = stack.pop()
                if entry.is_dir():
                    stack.extend(
                        (f"{name}/{child.name}", child) for child in entry.iterdir()
                    )
                elif name.endswith(".py"):
                    archive.writestr(name, entry.read_bytes())
        sc.addPyFile(
            files.create_file(
                spark,
                new_scratch_path(spark, "package") + ".zip",
                zip_buffer.getvalue(),
            )
        )
        _shipped_to.add(sc.applicationId)
