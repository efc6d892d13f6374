"""Session settings and the shared working folder that jobs write to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import PySparkNotImplementedError
from pyspark.sql import SparkSession

# Settings every job relies on: UTC timestamps, adaptive execution with skew-join
# splitting, JSON objects that repeat a member name, and Arrow for vectorised Python helpers.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "lawsift", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write their tables, stream checkpoints and lineage cuts under it, so they
    survive the loss of any executor. It must be a shared file system on a cluster.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if path:
        return path.rstrip("/")
    try:
        context = spark.sparkContext
    except (AttributeError, PySparkNotImplementedError):
        context = None
    path = context.getCheckpointDir() if context is not None else None
    if not path:
        if context is None or not context.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder before running jobs"
            )
        # A single-machine session has no shared file system to name, so a private
        # folder on this machine serves the same purpose.
        path = tempfile.mkdtemp(prefix="lawsift-")
        context.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/lawsift/{job}-{uuid.uuid4().hex[:12]}"
