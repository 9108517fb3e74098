"""Old snapshot roots: comma-separated files, read row by row under each file's own header.

Headers changed over time, and a replay's files each have one. A file is therefore read as text: its
first line gives the position of every column, and each further line is taken apart and bound by these
positions, all within one task. So any mix of headers costs one scan, and neither file names nor headers
reach Spark's driver. An unquoted empty field is NULL and a quoted one is empty text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerscope import schemas

#: A snapshot folder's name below the root, and a data file in it.
DATA_FILE = r"/([0-9]{8}_[0-9]{6}(?:_test)?)/[^_./][^/]*$"
#: One field with the comma or end of line after it. Its quantifiers give nothing back, so long text needs no stack.
FIELD = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+)(?:,|$)'
ISO_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:?[0-9]{2})$"


def read_snapshot_root(spark: SparkSession, root: str) -> DataFrame:
    """Files at any depth under ``root`` as ``path, modified_at, size_bytes, content``."""
    raw = spark.read.option("recursiveFileLookup", "true").text(root, wholetext=True)
    return raw.select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_modification_time").alias("modified_at"),
                      F.col("_metadata.file_size").alias("size_bytes"), F.col("value").alias("content"))


def data_files(files: DataFrame, root: str | None = None) -> DataFrame:
    """``batch_id, path, content`` of the files that hold a snapshot's data: directly in its folder and not empty.

    With ``root``, snapshot folders stand directly below it; otherwise any folder named like a snapshot counts.
    """
    direct = F.lit(True) if root is None else F.col("path").rlike("^" + _quoted(root.rstrip("/")) + DATA_FILE)
    return files.where(direct & F.col("path").rlike(DATA_FILE) & (F.length("content") > 0)).select(
        F.regexp_extract("path", DATA_FILE, 1).alias("batch_id"), "path", "content")


def _quoted(text: str) -> str:
    return "\\Q" + text.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def plain(field: Column) -> Column:
    """A field's value: NULL if it is empty and unquoted, and without its quotes if it has some."""
    inside = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.when(field == "", None).when(field.startswith('"') & field.endswith('"') & (F.length(field) > 1), inside).otherwise(field)


def typed(value: Column, name: str) -> Column:
    """``value`` in the stored type of the column; integers and times that can't be read are NULL."""
    if name in schemas.INTEGER_FIELDS:
        return value.try_cast("bigint")
    if name == "timestamp_ingestion":
        return F.when(value.rlike(ISO_TIME), value.try_cast("timestamp"))
    return value


def snapshot_rows(files: DataFrame) -> DataFrame:
    """Store rows of data files (``batch_id, path, content``), repeated rows included.

    Columns that a header lacks are NULL and those that the store lacks are dropped; of two columns with
    one name the first counts. Each line is one row, and a line without any text is none.
    """
    names = [c for c in schemas.STORE_COLUMNS if c != "batch_id"]
    lines = files.select("batch_id", F.split("content", r"\r?\n").alias("lines"))
    header = F.transform(F.regexp_extract_all(F.get("lines", F.lit(0)), F.lit(FIELD), F.lit(1)), plain)
    found = lines.withColumn("header", header).select(
        "batch_id", F.struct(*[(F.array_position("header", n) - 1).cast("int").alias(n) for n in names]).alias("at"), "lines")
    found = found.select("batch_id", "at", F.posexplode_outer("lines").alias("line", "text"))
    fields = found.where((F.col("line") > 0) & (F.col("text") != "")).select(
        "batch_id", "at", F.regexp_extract_all("text", F.lit(FIELD), F.lit(1)).alias("fields"))
    return fields.select("batch_id", *[typed(plain(F.get("fields", F.col(f"at.{n}"))), n).alias(n) for n in names])
