"""Session settings and the shared work folder.

Jobs never pick a machine-local scratch folder: lineage cuts, staged copies and
stream checkpoints all live under the folder the cluster names in
``spark.checkpoint.dir``, which every executor can reach.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings that suit these jobs on any cluster: adaptive execution to coalesce
#: small shuffle partitions and split skewed join partitions at run time, UTC
#: session time so dates never shift, no web UI, a disk-backed (RocksDB)
#: state store so streaming state can outgrow executor memory, and removal of
#: checkpoint files once nothing refers to them.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None, app_name: str = "harborline") -> SparkSession:
    """Start (or reuse) a local-mode session configured like a small cluster.

    ``checkpoint_dir`` becomes ``spark.checkpoint.dir`` when given; a cluster
    session should instead get it from the cluster's own configuration.
    """
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app_name)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
               .config("spark.default.parallelism", str(cores))
               .config("spark.driver.memory", "8g"))
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster, raises when the session has none: writing lineage cuts or
    staged data to a node's own disk would lose them with the node. In local
    mode the one machine is the whole cluster, so an unset folder is replaced
    by a fresh temporary one.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root and spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="harborline-checkpoints-")
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; these jobs need a shared folder "
                           "for lineage cuts and staged data")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder path under the shared checkpoint folder.

    Each call returns a new path, so concurrent or repeated runs never share or
    clear each other's files.
    """
    return f"{checkpoint_root(spark)}/harborline-{purpose}-{uuid.uuid4().hex}"
