"""Session settings the jobs are tuned for, and the shared folders they use."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Adaptive execution re-plans joins and shuffle partition counts from runtime
# sizes and splits skewed join partitions (one constructor holds about a tenth
# of all result rows). Timestamps are compared in UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Target post-shuffle partition size; adaptive execution merges smaller ones.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def get_session(app_name: str = "paddock", master: str | None = None,
                conf: dict[str, str] | None = None) -> SparkSession:
    """Build (or reuse) a session with the recommended settings.

    On a cluster leave ``master`` unset so spark-submit decides; extra
    settings such as ``spark.sql.shuffle.partitions`` go in ``conf``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


# A file counts as 64 KB more than it holds, not 4 MB, so a task reads a thousand small files rather than
# thirty. Paths given one by one, as streams do, are listed in 64 tasks rather than in one task for each path.
SMALL_FILES_CONF = {
    "spark.sql.files.openCostInBytes": "64k",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
}


def pack_small_files(spark: SparkSession) -> None:
    """Tune the session for folders of many small files; values that it already sets are kept."""
    for key, value in SMALL_FILES_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Inside, each query's shuffle files are removed when it ends, not when memory is next cleaned up.

    For loads that write one table after the other. A DataFrame can run only once there.
    """
    before = spark.conf.get(DROP_SHUFFLES)
    spark.conf.set(DROP_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(DROP_SHUFFLES, before)


def warehouse_dir(spark: SparkSession) -> str:
    """The session's warehouse folder, where managed tables live."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints.

    Uses the directory already set on the context, else ``spark.checkpoint.dir``
    from the session configuration, else a folder under the warehouse (which on
    a cluster sits on shared storage, never on one machine's local disk).
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir")
    target = configured or f"{warehouse_dir(spark)}/_checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


def new_run_id() -> str:
    """A fresh identifier for one job run; folders of a run are named with it."""
    return uuid.uuid4().hex[:12]
