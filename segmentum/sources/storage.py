"""Where jobs write their stage tables, models and stream checkpoints.

Everything a job writes goes below the shared folder the cluster names in
`spark.checkpoint.dir`, so that written tables and streaming checkpoints
survive the loss of any executor.
"""

from __future__ import annotations

import hashlib
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    A local session without one gets a new temporary folder.  On a cluster that
    would scatter tables over the machines' own disks, so the job fails.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all machines share")
        root = tempfile.mkdtemp(prefix="segmentum-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder path below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/segmentum/{name}-{uuid.uuid4().hex[:12]}"


def job_path(spark: SparkSession, name: str, folder: str, model_id: int | None = None) -> str:
    """The folder that a job keeps for its input folder and model.

    It is the same in every run, so that a stream resumes from its checkpoint
    and a new output takes the place of the last one.
    """
    key = hashlib.sha256(f"{folder.rstrip('/')}|{model_id}".encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/segmentum/jobs/{name}-{key}"


def materialise(df: DataFrame, path: str, **options) -> DataFrame:
    """Write `df` as Parquet to a new `path` and read it back.

    This cuts the lineage at a table in shared storage: iterative work that
    follows (k-means, sweeps) re-reads the table instead of recomputing the
    shuffle that produced it, and a lost executor costs only a file read.
    """
    df.write.mode("errorifexists").options(**options).parquet(path)
    return df.sparkSession.read.parquet(path)


def _files(spark: SparkSession, path: str):
    """The Hadoop path and its file system."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system that Spark reads."""
    path, files = _files(spark, path)
    return files.exists(path)


def current_version(spark: SparkSession, base: str) -> str | None:
    """The newest complete version below `base`, or None."""
    path, files = _files(spark, base)
    if not files.exists(path):
        return None
    names = sorted((x.getPath().getName() for x in files.listStatus(path)), reverse=True)
    return next((f"{base}/{x}" for x in names if exists(spark, f"{base}/{x}/_SUCCESS")), None)


def publish(df: DataFrame, base: str, kind: str = "parquet", **options) -> str:
    """Write `df` as the new current version below `base` and return its path.

    Readers see the last complete version throughout; a failed write changes
    nothing for them.
    """
    path = f"{base}/version-{time.time_ns():020d}"
    df.write.format(kind).options(**options).save(path)
    return path
