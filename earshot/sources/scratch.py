"""Scratch space in the cluster's shared checkpoint directory.

Intermediate results are materialized there as Parquet. Unlike cached blocks, they survive executor
loss and give Spark accurate size statistics for planning downstream joins.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from earshot.sources import files

_run_folders: dict[str, str] = {}
_block_folder: ContextVar[str | None] = ContextVar("block_folder", default=None)


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique scratch path that is accessible to all executors.

    It is deleted when the application exits or, inside `short_lived`, when that context exits.
    """
    base_dir = _block_folder.get() or _get_run_folder(spark)
    return files.join_path(base_dir, f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(
    df: DataFrame, name: str, spark: SparkSession | None = None
) -> DataFrame:
    """Write `df` to scratch and reload it to truncate its lineage, using `spark` if given."""
    spark = spark or df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def short_lived(spark: SparkSession) -> Iterator[None]:
    """Delete this context's scratch data on exit, so long-running jobs do not accumulate it."""
    with files.temporary_folder(spark, _get_run_folder(spark)) as temp_dir:
        token = _block_folder.set(temp_dir)
        try:
            yield
        finally:
            _block_folder.reset(token)


def frees_scratch(job: Callable) -> Callable:
    """Decorate `job` to run inside `short_lived`. Its first argument must be the SparkSession.

    Only safe for jobs that read their result back from their own output, as scratch is deleted.
    """

    @wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs):
        with short_lived(spark):
            return job(spark, *args, **kwargs)

    return wrapper


def _get_run_folder(spark: SparkSession) -> str:
    app_id = spark.sparkContext.applicationId
    if app_id not in _run_folders:
        _run_folders[app_id] = files.create_run_folder(spark, _get_scratch_root(spark))
    return _run_folders[app_id]


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return Path(tempfile.gettempdir()).as_uri()
