"""Small tables rewritten whole as numbered versions.

Published results (one stats row and at most 40 ranking rows per snapshot)
and the current-state table grow with the number of snapshots or pairs,
never with the ticker volume. Rewriting such a table whole is cheap, gives
a few files instead of one tiny file per snapshot, and never overwrites
the files being read: each write produces ``v=<n+1>`` next to ``v=<n>``,
and readers take the greatest version holding Spark's ``_SUCCESS`` marker.
A failed write leaves no marker, so readers keep seeing the previous
version.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickerscope.sources import fs


def latest_committed(spark: SparkSession, root: str, below: int | None = None) -> int | None:
    """The greatest committed version (below ``below`` if given), or None.

    The folder is listed once; ``_SUCCESS`` markers are checked from the
    newest version down, so the cost does not grow with the history.
    """
    numbers = sorted((int(e.name[2:]) for e in fs.list_dir(spark, root)
                      if e.is_dir and e.name.startswith("v=") and e.name[2:].isdigit()), reverse=True)
    for n in numbers:
        if (below is None or n < below) and fs.exists(spark, f"{version_path(root, n)}/_SUCCESS"):
            return n
    return None


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/v={version}"


def read_version(spark: SparkSession, root: str, version: int, schema: StructType, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).schema(schema).load(version_path(root, version))


def read_latest(spark: SparkSession, root: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """The newest committed version; an empty table when there is none."""
    latest = latest_committed(spark, root)
    if latest is None:
        return spark.createDataFrame([], schema)
    return read_version(spark, root, latest, schema, fmt)


def write_version(df: DataFrame, root: str, version: int, fmt: str = "parquet", options: dict | None = None) -> None:
    df.hint("rebalance").write.format(fmt).options(**(options or {})).mode("overwrite").save(
        version_path(root, version))


def replace_snapshots(rows: DataFrame, root: str, schema: StructType, mode: str = "overwrite",
                      fmt: str = "parquet", options: dict | None = None, snapshots: DataFrame | None = None) -> int:
    """Write a new version holding ``rows`` plus the earlier rows of other snapshots.

    ``overwrite`` drops earlier rows of every ``batch_id`` present in
    ``rows`` or in ``snapshots``, which names recomputed snapshots that may
    have no rows left; ``append`` keeps them. When an earlier version exists,
    ``rows`` is staged once under the table folder, so its lineage runs a
    single time. Returns the version written.
    """
    if mode not in ("overwrite", "append"):
        raise ValueError(f"mode must be 'overwrite' or 'append', not {mode!r}")
    spark = rows.sparkSession
    latest = latest_committed(spark, root)
    if latest is None:
        write_version(rows.select(*schema.fieldNames()), root, 1, fmt, options)
        return 1
    staging = f"{root.rstrip('/')}/_staging/{uuid.uuid4().hex}"
    rows.select(*schema.fieldNames()).write.format(fmt).options(**(options or {})).save(staging)
    try:
        new = spark.read.format(fmt).schema(schema).load(staging)
        old = read_version(spark, root, latest, schema, fmt)
        if mode == "overwrite":
            replaced = new.select("batch_id")
            if snapshots is not None:
                replaced = replaced.unionByName(snapshots.select("batch_id"))
            old = old.join(replaced.distinct(), "batch_id", "left_anti")
        version = latest + 1
        write_version(old.select(*schema.fieldNames()).unionByName(new), root, version, fmt, options)
    finally:
        fs.delete(spark, staging)
    return version
