"""Landing dump files consumed as a stream, each file version exactly once.

Each micro-batch, in order: decodes the usable dump versions into ``_test``
snapshot rows and adds them to the store as one load; writes one log row
per file version (``ingested``, ``empty`` or ``not_array`` with its row
count); then archives the ingested versions. A micro-batch retried after
a crash finds its load in the store and rewrites its own log, so it adds
no copies, and archiving always follows the store commit, whatever the
trigger. The checkpoint holds the progress, so a restart never logs or
ingests a version twice. The store may be one that other jobs write too.

Real landing folders are read with :func:`stream_landing_folder`; with
``archive_dir`` their ingested files are moved there, otherwise the
ingested content is kept in an archive table.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerscope.functions.payload import trim_tail
from tickerscope.functions.timefmt import utc_date_text
from tickerscope.plans.ingest import DEFAULT_TAG, archive_files
from tickerscope.plans.store import add_load
from tickerscope.sources import fs
from tickerscope.sources.payloads import dump_batch_id, dump_status, replay_rows
from tickerscope.streaming.common import AVAILABLE_NOW, MAX_FILES, load_name, start, stream_table
from tickerscope.workspace import run_folder

LOG = T.StructType([
    T.StructField("file_path", T.StringType()), T.StructField("modified_at", T.TimestampType()),
    T.StructField("batch_id", T.StringType()), T.StructField("status", T.StringType()),
    T.StructField("rows", T.LongType()), T.StructField("epoch", T.LongType()),
])


def version_log(dumps: DataFrame) -> DataFrame:
    """One log row per dump file version: its snapshot id, status and element count."""
    status = dump_status(F.col("content"))
    rows = F.when(status == "ingested", F.json_array_length(trim_tail(F.col("content")))).otherwise(F.lit(0))
    return dumps.select("file_path", "modified_at", dump_batch_id(F.col("file_path")).alias("batch_id"),
                        status.alias("status"), rows.cast("bigint").alias("rows"))


def _overwrite_own(df: DataFrame, path: str, *partitions: str) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partitions)
     .parquet(path))


def ingest_micro_batch(batch: DataFrame, epoch_id: int, root: str, tag: str = DEFAULT_TAG,
                       archive_dir: str | None = None, store_root: str | None = None) -> None:
    """Store rows, then the per-version log, then the archive, for one micro-batch."""
    spark = batch.sparkSession
    epoch = F.lit(epoch_id).cast("bigint")
    batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        add_load(replay_rows(batch, tag), store_root or f"{root}/store", load_name(spark, epoch_id))
        _overwrite_own(version_log(batch).withColumn("epoch", epoch), f"{root}/log", "epoch")
        ingested = batch.where(dump_status(F.col("content")) == "ingested")
        if archive_dir:
            # Real landing files: move each ingested file (paths of this micro-batch only).
            paths = [r["file_path"] for r in ingested.select("file_path").distinct().collect()]
            archive_files(spark, [p for p in paths if fs.exists(spark, p)], archive_dir)
        else:
            archived = ingested.select("file_path", "modified_at", "size_bytes", "content",
                                       utc_date_text(F.col("modified_at")).alias("day"), epoch.alias("epoch"))
            _overwrite_own(archived, f"{root}/archive", "epoch")
    finally:
        batch.unpersist()


def run_ingest_once(dumps: DataFrame, root: str, tag: str = DEFAULT_TAG, trigger: str = AVAILABLE_NOW,
                    archive_dir: str | None = None, store_root: str | None = None):
    """Ingest stream ``dumps`` into ``store_root`` (``root``/store by default), logging and archiving each version."""
    writer = dumps.writeStream.foreachBatch(lambda b, e: ingest_micro_batch(b, e, root, tag, archive_dir, store_root))
    return start(writer, f"{root}/checkpoints/intake", trigger)


def read_log(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(LOG).parquet(f"{root}/log").drop("epoch")


def ingest_once(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the landing dump files of ``sf_dir`` once; return the per-version log."""
    root = run_folder(spark, "ingest_once")
    run_ingest_once(stream_table(spark, sf_dir, "dump_files"), root)
    return read_log(spark, root)


def stream_landing_folder(spark: SparkSession, landing: str, max_files_per_trigger: int | None = MAX_FILES) -> DataFrame:
    """A real landing folder as a stream of ``file_path, modified_at, size_bytes, content``.

    Each file is one record (``wholetext``). Pass ``archive_dir`` to
    :func:`run_ingest_once` to move ingested files out of the folder.
    """
    r = spark.readStream.format("text").option("wholetext", True)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = r.load(landing)
    return raw.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col("_metadata.file_size").alias("size_bytes"),
        F.col("value").alias("content"),
    )


def main(argv: list[str] | None = None) -> None:
    """Entry point: ingest the dump files of a landing folder, once or on a fixed trigger."""
    import argparse

    ap = argparse.ArgumentParser(description="Ingest landing dump files once each, with a per-file log.")
    ap.add_argument("--landing", required=True, help="folder where dump files land")
    ap.add_argument("--root", required=True, help="folder for the log, the checkpoint and by default the store")
    ap.add_argument("--store", default=None, help="snapshot store to add to, if not the one under --root")
    ap.add_argument("--archive", default=None, help="folder to move ingested files into")
    ap.add_argument("--tag", default=DEFAULT_TAG)
    ap.add_argument("--trigger", default=AVAILABLE_NOW, help="'available_now' or an interval such as '1 hour'")
    ap.add_argument("--max-files-per-trigger", type=int, default=MAX_FILES)
    args = ap.parse_args(argv)
    spark = SparkSession.builder.appName("tickerscope-dump-intake").getOrCreate()
    dumps = stream_landing_folder(spark, args.landing, args.max_files_per_trigger)
    q = run_ingest_once(dumps, args.root, args.tag, args.trigger, args.archive, args.store)
    if args.trigger != AVAILABLE_NOW:
        q.awaitTermination()


if __name__ == "__main__":
    main()
