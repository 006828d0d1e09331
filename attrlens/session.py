"""Session helpers: shared work folder and shipping the package to workers."""

from __future__ import annotations

import os
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_SHIPPED_ATTR = "_attrlens_shipped"
_BRIEF_ATTR = "_attrlens_brief_shuffles"
_BRIEF_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_brief_lock = threading.Lock()


def work_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    Uses the session's checkpoint directory (``spark.checkpoint.dir``).  A
    cluster must name a folder every executor can reach.  Only a local-mode
    session without one gets a fresh local folder, since there the driver and
    the executors share one machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="attrlens-work-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused sub-folder of the work folder."""
    return f"{work_dir(spark)}/{label}-{uuid.uuid4().hex}"


def ship_package(spark: SparkSession) -> None:
    """Make ``attrlens`` importable by Python workers (once per context)."""
    sc = spark.sparkContext
    if getattr(sc, _SHIPPED_ATTR, False):
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out = os.path.join(tempfile.mkdtemp(prefix="attrlens-pkg-"), "attrlens.zip")
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            if "__pycache__" in folder:
                continue
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(out)
    setattr(sc, _SHIPPED_ATTR, True)


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within the block, each query of the session deletes its shuffle files when it ends.

    Without it they stay until the driver collects its garbage, which a loop
    of large shuffles may not live to see.  Blocks may nest or run in several
    threads; the last to end restores the session's setting.
    """
    with _brief_lock:
        running, before = getattr(spark, _BRIEF_ATTR, None) or (0, spark.conf.get(_BRIEF_CONF))
        setattr(spark, _BRIEF_ATTR, (running + 1, before))
        spark.conf.set(_BRIEF_CONF, "true")
    try:
        yield
    finally:
        with _brief_lock:
            running, before = getattr(spark, _BRIEF_ATTR)
            setattr(spark, _BRIEF_ATTR, (running - 1, before) if running > 1 else None)
            if running == 1:
                spark.conf.set(_BRIEF_CONF, before)
