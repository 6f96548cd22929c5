"""Session helpers: a configured local session and the shared working folder."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_DIRS: dict[str, str] = {}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app_name: str = "tidepool",
                  warehouse_dir: str | None = None) -> SparkSession:
    """A local session with the settings the jobs assume: UTC, AQE on, UI off."""
    builder = SparkSession.builder
    if warehouse_dir:
        builder = builder.config("spark.sql.warehouse.dir", warehouse_dir)
    return (
        builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # fall back from whole-stage code that the JIT would refuse to compile
        .config("spark.sql.codegen.hugeMethodLimit", "8000")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for lineage cuts and job outputs.

    This is ``spark.checkpoint.dir`` as the session names it. A local session
    without that setting gets a fresh temporary folder; a cluster session
    without it is an error, because executors cannot see a machine-local
    folder.
    """
    conf = spark.sparkContext.getConf()
    configured = conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    key = spark.sparkContext.applicationId
    if key not in _LOCAL_DIRS:
        folder = tempfile.mkdtemp(prefix="tidepool-")
        spark.sparkContext.setCheckpointDir(folder)
        _LOCAL_DIRS[key] = folder
    return _LOCAL_DIRS[key]


def job_dir(spark: SparkSession, job: str, tag: str | None = None, fresh: bool = False) -> str:
    """A folder for one job's outputs under the shared folder.

    ``tag`` separates inputs (for example one per source folder); ``fresh``
    gives a new, never used folder for jobs that must start from nothing.
    """
    parts = [shared_dir(spark), "tidepool", job]
    if tag:
        parts.append(re.sub(r"[^A-Za-z0-9_.-]+", "_", tag).strip("_"))
    if fresh:
        parts.append(uuid.uuid4().hex[:12])
    return "/".join(parts)


def session_table_name(spark: SparkSession, base: str) -> str:
    """``base`` qualified by the application id: stable within a session, new in the next one.

    A session catalog kept in memory forgets its tables when the session
    ends while their folders stay; a name per session never meets such a
    folder.
    """
    app = re.sub(r"[^A-Za-z0-9]+", "_", spark.sparkContext.applicationId).strip("_").lower()
    return f"{base}_{app}"


def fresh_name(prefix: str) -> str:
    """A table name not used before, for jobs that must start from no table."""
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def input_tag(root: str) -> str:
    """A short label for an input folder, used to keep outputs of different inputs apart."""
    import hashlib

    clean = os.path.normpath(root)
    digest = hashlib.sha1(clean.encode("utf-8")).hexdigest()[:8]
    return f"{os.path.basename(clean) or 'root'}-{digest}"
