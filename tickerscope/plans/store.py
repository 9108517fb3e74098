"""The snapshot store: ticker rows partitioned by ``batch_id``.

Live ingestion appends; replays and clean-ups overwrite only the
``batch_id`` partitions they write (dynamic partition overwrite), so every
other snapshot is left untouched and a rerun converges to the same store.
Streams add each micro-batch as a load of its own, a folder within the
partition, so a retried micro-batch adds nothing; overwriting a partition
replaces its loads too. All of them can share one store.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tickerscope import schemas
from tickerscope.sources import fs

PARTITION_PREFIX = "batch_id="


def read_store(spark: SparkSession, root: str) -> DataFrame:
    """The store's rows with the 25 stored columns (``batch_id`` from the folders)."""
    return spark.read.schema(schemas.TICKERS).parquet(root).select(*schemas.STORE_COLUMNS)


def write_store(rows: DataFrame, root: str, mode: str = "append") -> int:
    """Write store rows; returns the number of rows written (counted during the write)."""
    obs = Observation("store_write")
    # Observed after the rebalance, so the count is taken in the writing stage even when
    # adaptive execution finds the input empty.
    counted = rows.select(*schemas.STORE_COLUMNS).hint("rebalance", "batch_id").observe(
        obs, F.count(F.lit(1)).alias("rows"))
    w = counted.write.partitionBy("batch_id")
    if mode == "append":
        w = w.mode("append")
    elif mode == "overwrite_partitions":
        w = w.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        raise ValueError(f"unknown store write mode {mode!r}")
    w.parquet(root)
    return int(obs.get["rows"])


def add_load(rows: DataFrame, root: str, load: str, partition: str = "batch_id") -> list[str]:
    """Add the rows of the load named ``load`` exactly once; returns the values of ``partition`` it has.

    The rows are staged, then each partition's folder is moved into place whole. A retry finds
    what was moved before and leaves it. One folder per partition is moved, never data.
    """
    spark = rows.sparkSession
    root = root.rstrip("/")
    staging = f"{root}/_staging/{uuid.uuid4().hex}"
    rows.hint("rebalance", partition).write.partitionBy(partition).parquet(staging)
    try:
        names = [e.name for e in fs.list_dir(spark, staging) if e.is_dir and e.name.startswith(f"{partition}=")]
        for name in names:
            target = f"{root}/{name}/{load}"
            if not fs.exists(spark, target) and not fs.rename(spark, f"{staging}/{name}", target):
                raise OSError(f"could not move rows to {target}")
    finally:
        fs.delete(spark, staging)
    return [unescape_partition_value(name.split("=", 1)[1]) for name in names]


def store_snapshot_ids(spark: SparkSession, root: str) -> list[str]:
    """Snapshot ids of a store from its ``batch_id=<id>`` folders (names only, no data read).

    Folders without data files (a write that died) are left out.
    """
    counts = fs.folder_file_counts(spark, root)
    return [unescape_partition_value(name[len(PARTITION_PREFIX):]) for name, (n, _) in counts.items()
            if name.startswith(PARTITION_PREFIX) and n > 0]


def unescape_partition_value(text: str) -> str:
    """Undo the %XX escaping Spark applies to partition folder names."""
    from urllib.parse import unquote

    return unquote(text)
