"""Working folders in the shared location that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from daybook.errors import DaybookError
from daybook.sources.files import Folder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scoped_folders: ContextVar[list[Folder]] = ContextVar("made_in_block")


def shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It may be unset only in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise DaybookError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="daybook-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique scratch path in shared storage."""
    return f"{shared_root(spark)}/daybook/{prefix}-{uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once by writing it to Parquet in shared storage and reading it back.

    Unlike a cache, the files survive executor loss. Unlike ``checkpoint()``, they support column
    pruning and give the planner accurate size statistics, so they are broadcast only when small.
    The write fails if the path exists, so cleanup at application exit never deletes pre-existing data.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "interim/rows")
    df.write.parquet(path, mode="errorifexists")
    folder = Folder(spark, path)
    folder.remove_at_exit()
    _scoped_folders.get([]).append(folder)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_shuffle_cleanup(df: DataFrame) -> DataFrame:
    """Run ``materialize`` and have Spark delete the shuffle files as soon as it finishes."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


@contextmanager
def interim_results() -> Iterator[None]:
    """On exit, delete everything ``materialize`` wrote in this context. Intended for long-running jobs."""
    created_folders: list[Folder] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            folder.remove_now()
