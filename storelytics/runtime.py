"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(app_name: str = "storelytics", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the operators assume.

    Times in the store are wall-clock UTC, so the session zone is pinned to UTC.
    Adaptive execution stays on: it sizes shuffle partitions at run time, turns
    joins against small runtime-measured sides into broadcast joins, and splits
    skewed join partitions.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job outputs.

    It is read from ``spark.checkpoint.dir`` (or the SparkContext's checkpoint
    folder); a cluster must name a folder that every executor can reach (HDFS,
    S3, ...). Only a single-machine ``local`` session without one gets a fresh
    temporary folder, which is then also set as its checkpoint folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    sc = None
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None  # Spark Connect sessions have no SparkContext
    if not path and sc is not None:
        path = sc.getCheckpointDir()
    if not path and sc is not None and sc.master.startswith("local"):
        path = tempfile.mkdtemp(prefix="storelytics-")
        sc.setCheckpointDir(path)
        path = sc.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for checkpoints "
            "and job outputs")
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/storelytics/{job}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point the SparkContext at the shared folder so ``DataFrame.checkpoint``
    writes there (reliable checkpoints survive executor loss)."""
    try:
        sc = spark.sparkContext
    except Exception:
        return
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{shared_dir(spark)}/storelytics/_rdd_checkpoints")


def materialize(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to the shared folder as Parquet and read back.

    The files survive lost executors, and reading them back cuts the lineage
    and resets Spark's size estimates, which otherwise grow with every round of
    an iterative job."""
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
