"""Session construction and the shared work folder used for written tables and checkpoints."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Given a long list of files, Spark starts a task for each to look it up; this is the most it may start.
LOOKUP_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# Settings every job relies on: UTC for parsing zone-less CSV timestamps, adaptive execution for
# partition coalescing, runtime broadcast decisions and skewed-join splitting.
DEFAULT_CONF = {
    LOOKUP_TASKS: "32",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "staygate",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or get) a session with the settings the jobs assume."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``).

    When it is unset on a local-mode session (tests, a laptop) a fresh temporary folder is used;
    on a cluster an unset folder is an error, since a machine-local path is not shared.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; set it to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="staygate-checkpoints-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def checkpoint_root(spark: SparkSession) -> str:
    """Root under which jobs write their tables and stream progress."""
    return ensure_checkpoint_dir(spark).rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run's tables and stream state."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def at_once(spark: SparkSession, work: Callable, items: Iterable) -> list:
    """``work(item)`` for each of a few items, all at the same time: cores that the last tasks of one job leave idle
    go to the others.  All have ended when this returns, or raises what one of them has raised."""
    items = list(items)
    with ThreadPoolExecutor(max(1, len(items))) as pool:
        return list(pool.map(inheritable_thread_target(spark)(work), items))


@contextmanager
def _setting(spark: SparkSession, key: str, value: str):
    before = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def dynamic_overwrite(spark: SparkSession):
    """Within the block, an overwrite of a partitioned table or folder replaces only the
    partitions that receive rows (``insertInto`` ignores the per-write option)."""
    return _setting(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic")


def many_files(spark: SparkSession):
    """Within the block, few tasks look up the files that Spark is given, as in a session of ``build_session``.
    A stream does so in each micro-batch, so the block must last as long as the stream."""
    return _setting(spark, LOOKUP_TASKS, DEFAULT_CONF[LOOKUP_TASKS])
