"""Session construction and the shared folders jobs write to."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job relies on: ANSI semantics, a fixed session time zone so
# timestamp_ntz values never shift, and adaptive execution so join strategies,
# partition counts and skewed partitions are re-planned from runtime sizes.
DEFAULT_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}

OUTPUT_DIR_KEY = "spark.basketlens.output.dir"


def build_session(
    app_name: str = "basketlens",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    On a cluster leave ``master`` unset and size ``shuffle_partitions`` so one
    shuffle partition holds roughly 128-256 MB of the largest exchange.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _join(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/")] + [p.strip("/") for p in parts])


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables and files.

    ``spark.basketlens.output.dir`` when set, otherwise a ``basketlens`` folder in
    the session's warehouse directory. The default warehouse may lie where only the
    driver can see it, so clusters use the checkpoint folder in its place, which
    Spark needs on shared storage anyway.
    """
    explicit = spark.conf.get(OUTPUT_DIR_KEY, None)
    if explicit:
        return explicit.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    if spark.sparkContext.master.startswith("local"):
        return _join(warehouse, "basketlens")
    own = os.path.join(os.getcwd(), "spark-warehouse")
    shared = _checkpoint_parent(spark) if warehouse.removeprefix("file:").rstrip("/") == own else warehouse
    if not shared:
        raise RuntimeError(f"set {OUTPUT_DIR_KEY} or spark.sql.warehouse.dir to a folder that the whole cluster shares")
    return _join(shared, "basketlens")


def _checkpoint_parent(spark: SparkSession) -> str | None:
    """The folder given to ``setCheckpointDir``, else ``spark.checkpoint.dir``; None without either.

    Spark checkpoints into a new subfolder of it for each session, while stored tables
    have to outlive the session.
    """
    current = spark.sparkContext.getCheckpointDir()
    return current.rstrip("/").rpartition("/")[0] if current else spark.conf.get("spark.checkpoint.dir", None)


def output_path(spark: SparkSession, *parts: str) -> str:
    return _join(output_root(spark), *parts)


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Only when the session has none (a local run) is one set, under the output
    root, so iterative jobs can still cut their lineage.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or output_path(spark, "_checkpoints")
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


def new_run_path(spark: SparkSession, *parts: str) -> str:
    """A fresh folder name for one run's intermediate tables."""
    return output_path(spark, *parts, "run-" + uuid.uuid4().hex[:12])


@contextmanager
def run_scratch(spark: SparkSession, *parts: str) -> Iterator[str]:
    """A fresh folder for one job's intermediate tables, removed when the job is done.

    Only the folder created here is ever removed.
    """
    path = new_run_path(spark, "_scratch", *parts)
    try:
        yield path
    finally:
        jvm = spark.sparkContext._jvm
        hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
        fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if fs.exists(hadoop_path):
            fs.delete(hadoop_path, True)
