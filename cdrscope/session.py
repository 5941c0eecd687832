"""Spark session helpers.

Jobs interpret record timestamps as UTC, so every job entry point calls
:func:`use_utc` on the session it is given.  :func:`build_session` is a
convenience for command-line runs and tests; on a cluster the session comes
from ``spark-submit`` and only the settings that are unset are filled in.
"""

from __future__ import annotations

import contextlib
import os
from collections.abc import Iterator

from pyspark.sql import SparkSession

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Settings a job relies on; applied only where the session leaves them unset.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Coalesce shuffle partitions to ~128 MB each rather than to the core
    # count, so a high spark.sql.shuffle.partitions suits every input size.
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    STATE_STORE: ROCKSDB,
}


def build_session(master: str | None = None, app_name: str = "cdrscope",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Read and write wall-clock times as UTC, as the record files do."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession, fallback_parent: str | None = None) -> str:
    """Shared folder for checkpoints and intermediate tables.

    Uses ``spark.checkpoint.dir`` from the session (the cluster's shared
    folder).  When it is unset, a folder under ``fallback_parent`` is used
    (normally next to the job's output, hence on the same shared storage)
    and registered as the checkpoint directory.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured
    if not fallback_parent:
        raise ValueError(
            "spark.checkpoint.dir is unset and no output folder was given to "
            "hold checkpoints")
    root = os.path.join(fallback_parent, "_checkpoints")
    spark.sparkContext.setCheckpointDir(root)
    return root


def uses_rocksdb(spark: SparkSession) -> bool:
    """Whether live jobs keep their state in RocksDB: always, unless the session names another state store."""
    return "RocksDB" in (spark.conf.get(STATE_STORE, None) or ROCKSDB)


@contextlib.contextmanager
def rocksdb_state(spark: SparkSession) -> Iterator[None]:
    """Streaming queries started inside keep their state in RocksDB, unless the session names another state store.

    A query takes its settings over when it starts, so the session's own are then restored.
    """
    before = spark.conf.get(STATE_STORE, None)
    if before is None:
        spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(STATE_STORE)


_SHIPPED_TO: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers.

    Streaming ``foreachBatch`` functions and pandas state handlers run in
    Python worker processes.  When the package is not installed on the
    workers (for example when run from a source checkout), a zip of it is
    added with ``addPyFile`` once per Spark context.
    """
    context = spark.sparkContext
    if id(context) in _SHIPPED_TO:
        return
    import shutil
    import tempfile
    package_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="cdrscope-pyfiles-")
    archive = shutil.make_archive(os.path.join(staging, "cdrscope"), "zip",
                                  root_dir=os.path.dirname(package_dir),
                                  base_dir=os.path.basename(package_dir))
    context.addPyFile(archive)
    _SHIPPED_TO.add(id(context))
