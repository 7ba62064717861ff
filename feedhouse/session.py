"""Session and shared-folder helpers.

Jobs that write intermediate tables put them under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), so an executor loss never loses a table a later stage reads.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master: str | None = None, app_name: str = "feedhouse",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session configured the way the jobs expect: UTC clock, AQE on, no web UI."""
    builder = (SparkSession.builder.appName(app_name)
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name storage every executor sees. Only a local-mode session
    without the setting gets a fresh private folder, which is then also made the checkpoint dir.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="feedhouse-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared root for one job run."""
    return f"{shared_root(spark)}/feedhouse/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def freed_exchanges(spark: SparkSession) -> Iterator[None]:
    """Delete the exchange files of each query as soon as it ends.

    For long jobs whose steps end in a written table or a checkpoint: the disk then holds the exchanges of one
    step at a time. Build the DataFrame that such a job returns outside, as a second run of a DataFrame made
    inside would compute its exchanges again.
    """
    before = spark.conf.get(CLEANUP_KEY, None)
    spark.conf.set(CLEANUP_KEY, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(CLEANUP_KEY)
        else:
            spark.conf.set(CLEANUP_KEY, before)
