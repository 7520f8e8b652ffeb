"""Spark session settings the operators rely on.

Event times are wall-clock TIMESTAMP_NTZ values and several operators take dates
of them, so the session time zone is pinned to UTC. Adaptive execution stays on
so joins pick broadcast or sort-merge from runtime sizes and skewed keys (the
shared guest account) are split.
"""

from __future__ import annotations

import os
import re
import tempfile

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "cartwheel",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings above plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    for key in ("spark.sql.session.timeZone",):
        spark.conf.set(key, DEFAULT_CONF[key])
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir``. When a local session has none, a fresh
    folder is created and set, so later calls agree; a cluster must name one,
    since its machines do not see each other's temporary folders.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that driver and executors share")
        configured = tempfile.mkdtemp(prefix="cartwheel-")
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir() or configured


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared folder for one run's tables."""
    base = shared_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    local_base = base if "://" not in base else None
    if local_base is not None:
        os.makedirs(local_base, exist_ok=True)
        return tempfile.mkdtemp(prefix=f"{label}-", dir=local_base)
    import uuid
    return f"{base.rstrip('/')}/{label}-{uuid.uuid4().hex}"
