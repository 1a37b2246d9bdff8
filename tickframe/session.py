"""Session helpers: building a session and cutting lineage.

Every job in the library takes an existing ``SparkSession``; these helpers are
for command-line use and tests, plus the lineage cut that multi-tier jobs need.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app: str = "tickframe", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    The jobs themselves are time-zone independent; UTC is set so that
    displayed timestamps read as the exchange's UTC clock.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and materialised intermediate tables.

    Uses the folder the cluster names in ``spark.checkpoint.dir``. Only a
    local-mode session without that setting gets a fresh folder of its own;
    a cluster session without it is an error, because a machine-local folder
    would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        # Local mode only: a stable folder on this machine, so saved models are found again.
        local = os.path.join(tempfile.gettempdir(), "tickframe-checkpoints")
        os.makedirs(local, exist_ok=True)
        sc.setCheckpointDir(local)
        return sc.getCheckpointDir() or local
    raise RuntimeError("set spark.checkpoint.dir to a shared folder before running multi-stage jobs")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder name under the checkpoint root for one run's output."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Cut lineage: write the table once under the shared checkpoint folder and read it back.

    A written Parquet table costs one job (an eager ``checkpoint`` computes
    the plan twice), keeps column pruning and pushdown for later readers, and
    survives the loss of any executor.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def table_path(data_dir: str, name: str) -> str:
    """Path of one input table inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the cluster's file system (local, HDFS or object store)."""
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder, and those above it, on the cluster's file system."""
    fs, p = _fs_path(spark, path)
    fs.mkdirs(p)


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Full paths of the entries directly under a folder (empty when it does not exist)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(st.getPath().toString()) for st in fs.listStatus(p))
