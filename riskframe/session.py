"""Session-level settings shared by all jobs: checkpoint and output folders.

Jobs write the tables that cut their plans, and those they keep, below the
cluster's shared checkpoint folder (``spark.checkpoint.dir``).  The folder is
read from the session; a private one is created only for local sessions that
have none, as in tests.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "riskframe.output.dir"


def _context_checkpoint_dir(spark: SparkSession) -> str | None:
    opt = spark.sparkContext._jsc.sc().getCheckpointDir()
    return opt.get() if opt.isDefined() else None


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, making sure checkpoint() can use it."""
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    active = _context_checkpoint_dir(spark)
    if configured and not active:
        spark.sparkContext.setCheckpointDir(configured)
        active = _context_checkpoint_dir(spark)
    if active:
        return configured or active
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    local = tempfile.mkdtemp(prefix="riskframe-checkpoint-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def output_root(spark: SparkSession) -> str:
    """Folder below which jobs write their tables (``riskframe.output.dir`` or the checkpoint folder)."""
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if root:
        return root.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/riskframe-output"


def new_job_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; runs never overwrite each other."""
    return f"{output_root(spark)}/{job}/{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, in any store that Spark reaches."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)
