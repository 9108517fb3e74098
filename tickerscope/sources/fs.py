"""Directory listings through Spark's Hadoop file system (any URI Spark reads).

Only names and sizes of directory entries reach the driver, never data.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Entry:
    path: str
    name: str
    is_dir: bool
    size_bytes: int
    modified_at: datetime


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    f, p = _fs(spark, path)
    return bool(f.exists(p) and f.getFileStatus(p).isDirectory())


def list_dir(spark: SparkSession, path: str) -> list[Entry]:
    """Entries directly under ``path``; empty when it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        out.append(Entry(
            path=st.getPath().toString(), name=st.getPath().getName(), is_dir=bool(st.isDirectory()),
            size_bytes=int(st.getLen()),
            modified_at=datetime.fromtimestamp(st.getModificationTime() / 1000, tz=timezone.utc),
        ))
    return out


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    """Move ``src`` to ``dst`` on the same file system, creating parents."""
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    fs.mkdirs(d.getParent())
    return bool(fs.rename(s, d))


def delete(spark: SparkSession, path: str) -> None:
    """Remove ``path`` recursively; only for folders the caller created itself."""
    f, p = _fs(spark, path)
    f.delete(p, True)


def folder_file_counts(spark, root: str) -> dict[str, tuple[int, int]]:
    """Data files and bytes per folder directly under ``root``, listed in parallel by Spark.

    Hidden and ``_``-prefixed entries (commit markers, temporary output) are
    skipped by Spark's file index. One row per folder reaches the driver.
    """
    from pyspark.sql import functions as F

    if not exists(spark, root):
        return {}
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
             .select("path", "length"))
    base = root.rstrip("/").split(":", 1)[-1]
    no_scheme = F.regexp_replace(F.col("path"), r"^[a-zA-Z][a-zA-Z0-9+.-]*:", "")
    rel = no_scheme.substr(F.locate(base, no_scheme) + F.lit(len(base)), F.lit(1 << 30))
    top = F.regexp_extract(rel, r"^/([^/]+)/", 1)
    counts = files.where(top != "").groupBy(top.alias("name")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("length").alias("bytes"))
    return {r["name"]: (int(r["n"]), int(r["bytes"])) for r in counts.collect()}
