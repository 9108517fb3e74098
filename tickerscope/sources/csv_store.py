"""Snapshots as delimited text: one folder per snapshot, header line first.

Writing keeps text exact (no white-space trimming; quotes doubled per
RFC 4180; multi-line values quoted) and timestamps with microseconds. A
value that is NULL is written unquoted and empty, an empty string is
written quoted (``""``, Spark's default), so both survive the round trip.

Reading binds columns by header name, never by position: a first scan finds
every file's header line, and each row is then bound by the header of its
file, so folders with an extra or a missing column still load (missing
columns as NULL). Snapshot folders may be named ``batch_id=<id>`` or just
``<id>``.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerscope import schemas
from tickerscope.sources import tables
from tickerscope.sources.snapshot_text import FIELD, plain
from tickerscope.workspace import run_folder

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "encoding": "UTF-8",
}
# Spark reads a quoted empty field as ``emptyValue`` and then turns any value
# equal to ``nullValue`` into NULL; reading quoted empties as this marker
# keeps them apart from unquoted (NULL) ones until they are turned back into
# empty strings.
EMPTY_MARKER = "\u0000empty\u0000"
READ_OPTIONS = {**CSV_OPTIONS, "emptyValue": EMPTY_MARKER}
#: Quoted values can hold line ends, so one task reads a whole file. Large snapshots therefore get several.
ROWS_PER_FILE = 100_000
log = logging.getLogger("tickerscope.csv_store")


def write_snapshots_csv(rows: DataFrame, root: str) -> int:
    """Write one ``batch_id=<id>`` folder per snapshot; returns rows written."""
    obs = Observation("csv_write")
    counted = rows.select(*schemas.STORE_COLUMNS).hint("rebalance", "batch_id").observe(
        obs, F.count(F.lit(1)).alias("rows"))
    (counted.write.mode("overwrite").options(**CSV_OPTIONS).option("maxRecordsPerFile", ROWS_PER_FILE)
     .partitionBy("batch_id").csv(root))
    return int(obs.get["rows"])


def file_headers(spark: SparkSession, root: str) -> DataFrame:
    """``file``, ``names`` and ``at`` for every file under ``root``: its header and where it has each stored column.

    The first lines are found by the tasks that scan the files, so neither file names nor headers pass
    through the driver.
    """
    lines = spark.read.option("recursiveFileLookup", "true").text(root).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), "value",
        F.monotonically_increasing_id().alias("line")).where("start = 0")
    names = F.transform(F.regexp_extract_all(F.min_by("value", "line"), F.lit(FIELD), F.lit(1)), plain)
    each = lines.groupBy("file").agg(names.alias("names"))
    return each.select("file", "names", F.struct(*[(F.array_position("names", n) - 1).cast("int").alias(n)
                                                   for n in schemas.STORE_COLUMNS]).alias("at"))


def folder_id(file: Column) -> Column:
    """The snapshot id in a file's path: its folder's name, with or without ``batch_id=`` in front."""
    name = F.replace(F.regexp_extract(file, r"/(?:batch_id=)?([^/]+)/[^/]+$", 1), F.lit("+"), F.lit("%2B"))
    # A partition's name is escaped, and so is a path.
    return F.url_decode(F.replace(F.url_decode(name), F.lit("+"), F.lit("%2B")))


def read_snapshots_csv(spark: SparkSession, root: str) -> DataFrame:
    """Rows of every snapshot folder under ``root``, columns bound by header name."""
    headers = file_headers(spark, root)
    width = headers.agg(F.max(F.size("names"))).first()[0]
    if width is None:
        return spark.createDataFrame([], schemas.TICKERS)
    fields = T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(width)])
    rows = (spark.read.schema(fields).options(**READ_OPTIONS).option("header", "false").option("recursiveFileLookup", "true").csv(root)
            .select(F.array(*fields.fieldNames()).alias("fields"), F.col("_metadata.file_path").alias("file")).join(headers, "file"))
    named = F.size("names")
    rows = rows.where(~F.slice("fields", F.lit(1), named).eqNullSafe(F.slice("names", F.lit(1), F.least(named, F.lit(width)))))
    types = dict(schemas.STORE_FIELDS)

    def value(name: str) -> Column:
        own = F.get("fields", F.col(f"at.{name}"))
        c = F.when(own == EMPTY_MARKER, F.lit("")).otherwise(own)
        if name == "timestamp_ingestion":
            # Other writers keep fewer digits of a second.
            c = F.coalesce(F.try_to_timestamp(c, F.lit(CSV_OPTIONS["timestampFormat"])), F.try_to_timestamp(c))
        elif name == "batch_id":
            c = F.when(F.col("at.batch_id") >= 0, c).otherwise(folder_id(F.col("file")))
        return c.cast(types[name]).alias(name)

    return rows.select(*[value(n) for n in schemas.STORE_COLUMNS])


def roundtrip(rows: DataFrame, root: str) -> tuple[DataFrame, int]:
    """Write ``rows`` as CSV snapshot folders, read them back and report both row counts."""
    written = write_snapshots_csv(rows, root)
    back = read_snapshots_csv(rows.sparkSession, root)
    read = back.count()
    log.info("CSV snapshots: %d rows written, %d rows read back from %s", written, read, root)
    if read != written:
        log.warning("CSV snapshots under %s: %d rows read back, %d written", root, read, written)
    return back, written


def snapshot_csv_roundtrip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the stored history as CSV snapshot folders under a fresh run folder and read it back."""
    back, _ = roundtrip(tables.tickers(spark, sf_dir), f"{run_folder(spark, 'snapshot_csv_roundtrip')}/csv")
    return back
