"""Session settings and the shared working folder.

`configure` applies the settings every job here relies on (UTC, adaptive
execution with skew splitting, Arrow). `work_dir` returns a fresh folder
under the cluster's shared checkpoint folder for a job's written tables, so
that lineage can be cut with a written table and reruns never collide.
"""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger("recspark")

# Settings the library's plans assume. Adaptive execution re-plans joins at
# runtime (broadcast when a shuffled side turns out small) and splits skewed
# shuffle partitions, which is what keeps a hot user key from stalling one task.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the library relies on to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "recspark") -> SparkSession:
    """A local session for tests and single-machine runs."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must be present: it names storage every executor
    can reach. Only a local session without it gets a fresh folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    # spark.checkpoint.dir is fixed at startup; a running local session can
    # still be given a checkpoint folder through its context.
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="recspark-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared checkpoint folder."""
    path = f"{checkpoint_root(spark)}/recspark/{job}/{uuid.uuid4().hex}"
    log.info("job %s writes to %s", job, path)
    return path
