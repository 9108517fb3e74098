"""Where jobs put the tables they publish when the caller names no folder.

Jobs that write (stores, quarantines, published KPIs, stream checkpoints)
take their folders as arguments. The ``(spark, sf_dir)`` query functions
need somewhere to put them, so they use a fresh folder per run under the
session's ``spark.checkpoint.dir`` – the shared folder a cluster names for
reliable checkpoints. Only a local-mode session without that setting gets
a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; a temporary one only in local mode."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if base:
        return base.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    base = tempfile.mkdtemp(prefix="tickerscope-")
    spark.sparkContext.setCheckpointDir(base)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job``."""
    return f"{checkpoint_root(spark)}/tickerscope/{job}/{uuid.uuid4().hex}"
