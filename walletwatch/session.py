"""Session and workspace helpers.

The library never chooses where shared state lives on a cluster: jobs that
write models, tables or stream checkpoints take a workspace folder, which by
default is a folder below the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    # Streaming state on the executors' disks, so that it may outgrow their memory.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Remove RDD checkpoint files once nothing refers to them any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "walletwatch", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with UTC time and adaptive execution on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


_LOCAL_ROOTS: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    When the setting is absent in a local session, as in tests, a fresh folder
    is made under the system temporary directory, used as the session's
    checkpoint directory, and remembered so later calls in the same
    application agree. On a cluster such a folder would be another one on each
    machine, so there the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(root)
        return root
    app = spark.sparkContext.applicationId
    if app not in _LOCAL_ROOTS:
        master = spark.sparkContext.master
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        existing = spark.sparkContext.getCheckpointDir()
        local = existing or tempfile.mkdtemp(prefix="walletwatch-")
        if existing is None:
            spark.sparkContext.setCheckpointDir(local)
        _LOCAL_ROOTS[app] = local
    return _LOCAL_ROOTS[app]


def workspace(spark: SparkSession, name: str = "workspace") -> str:
    """Folder for models, stored tables and stream checkpoints of this session."""
    return os.path.join(checkpoint_root(spark), name)


def fresh_folder(spark: SparkSession, kind: str) -> str:
    """A new, unused folder below the workspace, for one run of a job."""
    return os.path.join(workspace(spark), f"{kind}-{uuid.uuid4().hex[:12]}")
