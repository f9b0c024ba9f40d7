"""Where jobs keep staged data: the shared folder named by spark.checkpoint.dir."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, the shared place for staged data.

    On a cluster the folder must be set (spark.checkpoint.dir) and shared by
    all executors.  Only a local-mode session without one gets a fresh folder
    under the system temporary directory.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
            )
        configured = tempfile.mkdtemp(prefix="twinstore-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def pending_root(spark: SparkSession) -> str:
    """The configured checkpoint folder itself: unlike a session's own subfolder, the next session finds it."""
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    return (configured or checkpoint_root(spark)).rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint root for one run's output."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when the path exists in its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)

