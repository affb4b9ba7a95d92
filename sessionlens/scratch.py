"""Intermediate tables in the cluster's shared folder.

Iterative and multi-pass jobs cut their lineage by writing a step as Parquet below
``spark.checkpoint.dir`` and reading it back: a lost executor then costs a re-read, not a
recomputation, and a step that is no longer needed can be removed at once.
"""

from __future__ import annotations

import gc
import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The folder that the driver and every executor can reach: ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("set spark.checkpoint.dir to a folder that every executor can reach")
    return root.rstrip("/")


def finished_folders(spark: SparkSession, root: str) -> list[str]:
    """Names of the folders in ``root`` that a write has completed, sorted; none if ``root`` does not exist."""
    path = spark._jvm.org.apache.hadoop.fs.Path(root)
    store = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not store.exists(path):
        return []
    names = [f.getPath().getName() for f in store.listStatus(path) if f.isDirectory()]
    return sorted(n for n in names if store.exists(spark._jvm.org.apache.hadoop.fs.Path(f"{root}/{n}/_SUCCESS")))


def new_version(spark: SparkSession, root: str) -> str:
    """A new folder name that sorts after every finished one in ``root``; writes that were stopped never stand in its way."""
    return f"version-{len(finished_folders(spark, root)):09d}-{uuid.uuid4().hex[:8]}"


def write_version(df: DataFrame, root: str) -> DataFrame:
    """``df`` written as the newest version of the table in ``root``, and read back. Nothing is deleted."""
    spark = df.sparkSession
    path = f"{root}/{new_version(spark, root)}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def read_version(spark: SparkSession, root: str) -> DataFrame:
    """The newest finished version of a table that :func:`write_version` wrote."""
    return spark.read.parquet(f"{root}/{finished_folders(spark, root)[-1]}")


class Scratch:
    """A new folder for the steps of one job. Only folders made by this object are ever removed."""

    def __init__(self, spark: SparkSession, name: str = "job"):
        self.spark = spark
        self.root = f"{shared_root(spark)}/{name}-{uuid.uuid4().hex}"
        self._made: list[str] = []

    def keep(self, df: DataFrame) -> DataFrame:
        """``df`` written as Parquet and read back with the same schema."""
        path = f"{self.root}/{len(self._made)}"
        df.write.parquet(path)
        self._made.append(path)
        out = self.spark.read.schema(df.schema).parquet(path)
        out._scratch_path = path
        return out

    def drop(self, df: DataFrame) -> None:
        """Remove a step that :meth:`keep` returned and nothing reads any more."""
        path = getattr(df, "_scratch_path", None)
        if path in self._made:
            jvm = self.spark._jvm
            target = jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(target, True)

    def free_shuffles(self) -> None:
        """Let Spark delete the shuffle files of finished steps now.

        It does so once their plans are garbage: the first collection frees the plans, the second what these held.
        """
        for _ in range(2):
            gc.collect()
            self.spark._jvm.System.gc()
            time.sleep(0.5)
