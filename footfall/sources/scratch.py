"""Checkpointing and caching of intermediate results that survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from footfall.session import session_settings

# Without this, AQE neither coalesces small partitions nor splits skewed ones in a cached plan.
_CACHED_PLAN_AQE_CONF = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"


def shared_folder(spark: SparkSession) -> str:
    """This application's folder below ``spark.checkpoint.dir``, which every executor can reach.

    Only a session that runs on one machine may leave the setting out.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="footfall-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path in the shared checkpoint directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid4().hex[:12]}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, truncating its lineage."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame, into: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to Parquet and read it back, so that Spark knows its actual size.

    In contrast, :func:`checkpoint` inherits the size estimate of its plan. In iterative joins those
    estimates multiply until they are slow to compute and useless for choosing a join strategy.
    Pass ``into`` to read the result in another session.
    """
    path = new_scratch_path(df.sparkSession, "step")
    df.write.parquet(path)
    return (into or df.sparkSession).read.schema(df.schema).parquet(path)


class ScratchTable:
    """A temporary Parquet copy of ``df``, exposed as ``rows``, in a directory this object owns."""

    def __init__(self, df: DataFrame):
        spark = df.sparkSession
        path = new_scratch_path(df.sparkSession, "stage")
        df.write.mode("error").parquet(path)
        self.rows = spark.read.schema(df.schema).parquet(path)
        self._made = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._file_system = self._made.getFileSystem(spark._jsc.hadoopConfiguration())

    def free(self) -> None:
        """Delete the files. No DataFrame evaluated afterwards may depend on ``rows``."""
        self._file_system.delete(self._made, True)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    with session_settings(df.sparkSession, {_CACHED_PLAN_AQE_CONF: True}):
        df.persist()
    try:
        yield df
    finally:
        df.unpersist()
