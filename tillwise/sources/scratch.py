"""Scratch space for intermediate tables, in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillwise.sources.filesystem import TemporaryDirectory

_scope_dir: ContextVar[TemporaryDirectory | None] = ContextVar(
    "scratch_scope", default=None
)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors.

    In local mode, if none is configured, use a temporary directory that is deleted on application exit.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can read and write."
        )
    sc.setCheckpointDir(
        TemporaryDirectory(spark, Path(tempfile.gettempdir()).as_uri()).uri
    )
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path, cleaned up when the enclosing ``scratch_scope`` (or else the application) exits."""
    scratch_dir = _scope_dir.get() or TemporaryDirectory(spark, get_shared_dir(spark))
    return f"{scratch_dir.uri}/{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch tables on exit, so they do not accumulate in long-running jobs."""
    scratch_dir = TemporaryDirectory(spark, get_shared_dir(spark))
    token = _scope_dir.set(scratch_dir)
    try:
        yield
    finally:
        _scope_dir.reset(token)
        scratch_dir.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet in scratch space and read them back, so they are computed only once.

    Unlike a cache, the copy survives executor loss. Its size is also known to the query planner,
    so Spark can choose between a broadcast join and a shuffle join.
    """
    scratch_path = new_scratch_path(rows.sparkSession)
    rows.write.parquet(scratch_path)
    return rows.sparkSession.read.schema(rows.schema).parquet(scratch_path)
