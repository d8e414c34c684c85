"""Spark session settings and the shared work folder used by jobs that must persist state.

Jobs in this package are written to be independent of the session time zone,
but they rely on a few settings for good plans at scale: adaptive query
execution (runtime coalescing, skew-join splitting, broadcast decisions based on
measured sizes) and a RocksDB state store for streaming deduplication whose
state can outgrow executor memory.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

#: Settings every job here benefits from; applied by :func:`build_session`.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.maxConcurrentOutputFileWriters": "32",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "wayfarer", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with :data:`RECOMMENDED_CONF` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


#: For writing rows that a join has multiplied. Shuffles are dealt out finely, since a little input may give many rows.
#: Folders of a partitioned table are written side by side instead of sorting each task's rows by folder first.
FAN_OUT_CONF = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.maxConcurrentOutputFileWriters": "32",
}


@contextmanager
def session_conf(spark: SparkSession, conf: dict[str, str]) -> Iterator[None]:
    """Apply ``conf`` to what runs inside the ``with`` block, then restore the session's own settings."""
    before = {key: spark.conf.get(key, None) for key in conf}
    try:
        for key, value in conf.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be shared storage that survives executor loss, so it
    is read from the session. Only a local-mode session without the setting gets
    a fresh private folder, which is then registered as the checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    try:
        context = spark.sparkContext
    except Exception:
        context = None  # a remote (Spark Connect) session has no local context
    if context is None:
        if not root:
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
        return root
    root = root or context.getCheckpointDir()
    if root:
        if not context.getCheckpointDir():
            context.setCheckpointDir(root)
        return root
    if not context.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    root = tempfile.mkdtemp(prefix="wayfarer-")
    context.setCheckpointDir(root)
    return context.getCheckpointDir() or root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never reused sub-folder of the checkpoint root for one run of one job."""
    root = checkpoint_root(spark)
    return os.path.join(root, f"{purpose}-{uuid.uuid4().hex}")
