"""Spark session setup, size thresholds for plan selection, and the shared checkpoint directory."""

from __future__ import annotations

import re
import tempfile
import uuid
from dataclasses import dataclass
from urllib.parse import urlparse

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"
OUTPUT_DIR = "spark.softbins.outputDir"
TASK_ROWS = "spark.softbins.taskRows"
BROADCAST_BYTES = "spark.softbins.broadcastBytes"
SORT_ROWS = "spark.softbins.sortRows"

SLICES_PER_TASK = 4


@dataclass(frozen=True)
class Limits:
    """Size thresholds above which an operator switches execution plan."""

    task_rows: int = 1_000_000
    broadcast_bytes: int = 64 * 2**20
    sort_rows: int = 500_000

    @classmethod
    def of(cls, spark: SparkSession) -> Limits:
        """Read the limits from the session config, falling back to the defaults."""
        return cls(
            int(spark.conf.get(TASK_ROWS, str(cls.task_rows))),
            int(spark.conf.get(BROADCAST_BYTES, str(cls.broadcast_bytes))),
            int(spark.conf.get(SORT_ROWS, str(cls.sort_rows))),
        )

    @property
    def slice_rows(self) -> int:
        """The number of rows per slice when splitting an oversized group."""
        return max(self.task_rows // SLICES_PER_TASK, 2)


def build_session(
    master: str | None = None, options: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. The library also works with any other session."""
    conf = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        **(options or {}),
    }
    builder = SparkSession.builder.appName("softbins").config(map=conf)
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def max_tasks(spark: SparkSession) -> int:
    """Return the task limit per stage: the larger of the shuffle partition count and default parallelism."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the directory for checkpoints and intermediate tables, setting it on the SparkContext if needed.

    Uses ``spark.checkpoint.dir``, or else the context's current checkpoint directory. It must be accessible
    to every executor. Only a local session may leave both unset, in which case a temporary directory is created.
    """
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or active_dir
    if checkpoint_dir is None:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="softbins-")
    if active_dir is None or urlparse(checkpoint_dir).path not in active_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def unique_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for any path that Spark can access."""
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path
