"""Session settings and the shared work folder.

Jobs that cut lineage or keep state write under the folder named by the
``spark.checkpoint.dir`` setting of the session, which on a cluster is shared
storage that survives the loss of an executor.
"""

from __future__ import annotations

import tempfile
import uuid
from pathlib import Path

from pyspark.sql import SparkSession

# Settings every wattline job expects. Times are epoch based, so results do not
# depend on the session zone, but UTC keeps displayed timestamps unambiguous.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    # Let adaptive execution size shuffle partitions from a generous start.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "256m",
    # Streaming aggregates keep their open windows on disk, not in memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Python tasks import wattline from where the application has it; a cluster
    # whose machines lack that path needs the package installed or in --py-files.
    "spark.executorEnv.PYTHONPATH": str(Path(__file__).resolve().parents[1]),
}


def build_session(master: str = "local[*]", app_name: str = "wattline", **conf: str) -> SparkSession:
    """Create or get a session with wattline's recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (session conf) or the context's
    checkpoint directory. When neither is set, a single-machine session
    (``local`` master) gets a fresh temporary folder; any other master raises,
    because a machine-local folder would not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="wattline-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    if not root:
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder; wattline keeps stream "
            "checkpoints and intermediate tables there"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``checkpoint()`` has a folder, and return it."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint root, unique to one run."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
