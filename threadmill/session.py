"""Session-level helpers: the shared checkpoint folder and lineage cuts.

Iterative jobs cut their lineage with reliable checkpoints, and streaming jobs keep their
state, in the folder the cluster names in ``spark.checkpoint.dir``.  Nothing here creates a
session or chooses a folder on its own.
"""

from __future__ import annotations

import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

_scopes = threading.local()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; fails when none is configured."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            sc.setCheckpointDir(root)
            root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a folder on shared storage "
            "(for example with --conf spark.checkpoint.dir=hdfs:///checkpoints)"
        )
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared checkpoint folder for one run's outputs."""
    path = f"{checkpoint_root(spark)}/threadmill/{label}-{uuid.uuid4().hex}"
    stack = getattr(_scopes, "stack", None)
    if stack:
        stack[-1].made.append(path)
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (checked without running a query)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path))


def discard(spark: SparkSession, path: str) -> None:
    """Delete a folder or file; call it only on what the same run has made."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)


class ScratchScope:
    """Deletes, on exit, the scratch folders made inside the scope (and nothing else).

    Micro-batch sinks wrap each batch in a scope, so the intermediate tables one batch
    writes do not accumulate over the life of a stream.  Use it only where every output has
    been written before the scope ends.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.made: list[str] = []

    def __enter__(self) -> "ScratchScope":
        if not hasattr(_scopes, "stack"):
            _scopes.stack = []
        _scopes.stack.append(self)
        return self

    def __exit__(self, *exc) -> None:
        _scopes.stack.remove(self)
        for path in self.made:
            discard(self.spark, path)


def cut_lineage(df: DataFrame, label: str = "stage") -> DataFrame:
    """Write ``df`` as a parquet table in the shared checkpoint folder and read it back.

    Later plans start from the written table, so an iterative job's plan does not grow with
    its rounds, and a lost executor costs a re-read rather than a recomputation.  Unlike
    ``DataFrame.checkpoint`` on an unpersisted frame, the rows are computed only once.
    """
    path = scratch_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
