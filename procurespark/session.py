"""Spark session settings and the shared working folder of a job.

Jobs that write intermediate or published tables put them under the folder
named by ``spark.checkpoint.dir``, which on a cluster is shared storage that
survives the loss of any executor. The folder is read from the session; only
a local session without it gets a fresh private folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings for adaptive execution: re-plan joins from measured sizes (a join
# side that turns out small becomes a broadcast), split skewed partitions of a
# shuffled join, and merge small shuffle partitions.
ADAPTIVE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64MB",
}


def local_session(cores: int = 8, shuffle_partitions: int | None = None, app_name: str = "procurespark",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A local session for development and tests, with the web UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
    )
    for k, v in {**ADAPTIVE_SETTINGS, **(extra or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared working folder: ``spark.checkpoint.dir``, or a private folder for a local session.

    The checkpoint directory of the context is set to it as well, so
    ``DataFrame.checkpoint()`` writes there. A running session does not accept the setting any more, so
    there the context keeps the private folder for later calls.
    """
    root, context = spark.conf.get("spark.checkpoint.dir", None), spark.sparkContext
    if not root and not context.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root or tempfile.mkdtemp(prefix="procurespark-"))
    return (root or context.getCheckpointDir()).rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
