"""Spark session settings and the shared state folder.

Every job runs with the session time zone at UTC (block times carry no zone),
ANSI mode on (overflowing amounts must fail loudly, never wrap) and adaptive
query execution on, so that join strategies, skewed partitions and shuffle
partition counts are re-planned from runtime statistics.

Stateful jobs (the fact table, label versions, gas appends, streams) keep
their tables under the folder the cluster names in ``spark.checkpoint.dir``.
That folder is shared by all executors; a job never falls back to a
machine-local folder on a cluster.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "swaplake", master: str | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings above."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_conf(spark)
    return spark


def apply_conf(spark: SparkSession) -> None:
    """Set the runtime SQL settings the jobs rely on for an existing session."""
    for key, value in SESSION_CONF.items():
        if key.startswith("spark.sql."):
            spark.conf.set(key, value)


def _is_local(spark: SparkSession) -> bool:
    """Whether driver and executors are one process; ``local-cluster`` is not."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    The folder comes from ``spark.checkpoint.dir``. Only a local session
    without that setting gets a fresh folder of its own.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and context.getCheckpointDir() is None:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder for stateful jobs")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="swaplake-"))
    return (root or context.getCheckpointDir()).rstrip("/")


def new_state_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the checkpoint root for one run of ``job``."""
    return f"{checkpoint_root(spark)}/swaplake/{job}/{uuid.uuid4().hex}"
