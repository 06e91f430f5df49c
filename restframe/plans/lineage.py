"""Checkpointing of intermediate results to shared storage, so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

_scoped_checkpoint_paths: ContextVar[list[str] | None] = ContextVar(
    "pinned_in_scope", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may go without one."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if context.master != "local" and not context.master.startswith("local["):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="restframe-"))
    return context.getCheckpointDir()


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/restframe/{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


def materialize(
    df: DataFrame, partition_by: Sequence[str] = (), session: SparkSession | None = None
) -> DataFrame:
    """Eagerly write `df` to shared storage and read it back, using `session` if one is given.

    This truncates the lineage, freezes non-deterministic results and gives the planner accurate size statistics.
    """
    spark = session or df.sparkSession
    path = new_scratch_dir(spark, "pinned")
    df.write.parquet(path, partitionBy=list(partition_by) or None)
    if (checkpoint_paths := _scoped_checkpoint_paths.get()) is not None:
        checkpoint_paths.append(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def pin_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the checkpoints that `materialize` wrote inside the block. Their DataFrames become unreadable."""
    checkpoint_paths: list[str] = []
    token = _scoped_checkpoint_paths.set(checkpoint_paths)
    try:
        yield
    finally:
        _scoped_checkpoint_paths.reset(token)
        for path in map(spark._jvm.org.apache.hadoop.fs.Path, checkpoint_paths):
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
