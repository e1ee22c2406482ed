"""Session helpers: building a session and finding a shared folder for job output.

Jobs that land tables or keep stream checkpoints write under the folder that the cluster
names in ``spark.checkpoint.dir``. Only a local-mode session without that setting falls
back to a fresh temporary folder, which is what tests and single-machine runs use.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
# Fallback folders of local-mode sessions without the setting, one per application.
_LOCAL_ROOTS: dict[str, str] = {}


def build_session(master: str | None = None, app_name: str = "textcurrent",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or reuse a session with the settings every job here relies on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The folder for lineage cuts, landed tables and checkpoints.

    Reads ``spark.checkpoint.dir`` from the session. When it is unset, only a local-mode
    session may fall back to a temporary folder; a cluster session must name a shared one.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getConf().get(CHECKPOINT_KEY, None)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_KEY} to a folder every executor can reach before running jobs "
            "that land tables or keep checkpoints")
    key = spark.sparkContext.applicationId
    if key not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[key] = tempfile.mkdtemp(prefix="textcurrent-")
    return _LOCAL_ROOTS[key]


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` under the shared root.

    Every run gets its own folder, so an old sink or checkpoint is never reused by mistake
    (a new checkpoint over an old sink would silently skip already-committed batch ids).
    """
    path = f"{shared_root(spark)}/textcurrent/{job}/{uuid.uuid4().hex}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file://", "").replace("file:", ""), exist_ok=True)
    return path
