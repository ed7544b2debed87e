"""Where intermediate layers are materialised.

Layers that many later stages reuse are written (lineage cut) below the session's checkpoint folder,
which on a cluster must be shared storage named by `spark.checkpoint.dir`. Only a local session
without that setting gets a fresh folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="pitlane-checkpoint-")
        sc.setCheckpointDir(folder)
        return folder
    raise RuntimeError("set spark.checkpoint.dir to a shared folder before running a build")


#: Files of sorted keys and repeated labels grow up to forty times in memory. The planner goes by the size of the files, and
#: would broadcast tables of millions of rows.
BROADCAST_FILE_BYTES = 256 * 1024


def read_layer(spark: SparkSession, path: str) -> DataFrame:
    """Read a written layer. Joins shuffle one that is too large in memory to pass through the driver."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    size = folder.getFileSystem(spark._jsc.hadoopConfiguration()).getContentSummary(folder).getLength()
    layer = spark.read.parquet(path)
    return layer.hint("merge") if size > BROADCAST_FILE_BYTES else layer


class LayerStore:
    """The written layers of one run, in a new folder of their own, which `release` removes."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._folder: str | None = None

    def write(self, df: DataFrame, name: str = "layer") -> str:
        """Write a layer as Parquet and return its path."""
        if self._folder is None:
            self._folder = os.path.join(ensure_checkpoint_dir(self.spark), "pitlane-layers", uuid.uuid4().hex)
        path = os.path.join(self._folder, f"{name}-{uuid.uuid4().hex[:12]}")
        df.write.parquet(path)
        return path

    def cut(self, df: DataFrame, name: str = "layer") -> DataFrame:
        """Write a reused layer as Parquet and read it back.

        One write job per layer; the files survive lost executors, later plans start from a small
        scan (with column pruning and filter pushdown) instead of the layer's whole lineage.
        """
        return read_layer(self.spark, self.write(df, name))

    def release(self) -> None:
        """Remove the layers. Frames that read them can't be used any more."""
        if self._folder is not None:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(self._folder)
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
            self._folder = None


def cut_lineage(df: DataFrame, name: str = "layer") -> DataFrame:
    """Write one layer that stays for as long as the checkpoint folder, and read it back."""
    return df.sparkSession.read.parquet(LayerStore(df.sparkSession).write(df, name))
