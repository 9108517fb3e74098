"""Stream sources and triggers shared by the streaming jobs.

Every job can run once over what is available (``trigger="available_now"``,
for a scheduler) or stay up on a fixed trigger such as ``"1 hour"``.
Progress lives in the job's checkpoint, so a restart resumes where the
last committed micro-batch ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tickerscope import schemas
from tickerscope.sources import fs

AVAILABLE_NOW = "available_now"
#: Files a micro-batch takes at most, so that a backlog is worked off in parts.
MAX_FILES = 100


def load_name(spark: SparkSession, epoch_id: int) -> str:
    """A name for the micro-batch that runs now: the id in the stream's checkpoint, and its number.

    A retry has the same name; another stream, or one with a new checkpoint, never does.
    """
    return f"{spark.sparkContext.getLocalProperty('sql.streaming.queryId') or 'load'}-{epoch_id}"


def stream_files(spark: SparkSession, path: str, schema: StructType, glob: str | None = None,
                 max_files_per_trigger: int | None = MAX_FILES, fmt: str = "parquet") -> DataFrame:
    """Files landing under ``path`` as a stream, with a declared schema."""
    r = spark.readStream.format(fmt).schema(schema)
    if glob:
        r = r.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.load(path)


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = MAX_FILES) -> DataFrame:
    """The table ``<folder>/<name>.parquet`` as a stream.

    A folder of that name is streamed file by file; a single file of that
    name is picked out of ``folder`` with a file-name filter.
    """
    path = f"{folder.rstrip('/')}/{name}.parquet"
    if fs.is_dir(spark, path):
        return stream_files(spark, path, schemas.TABLES[name], max_files_per_trigger=max_files_per_trigger)
    return stream_files(spark, folder, schemas.TABLES[name], glob=f"{name}.parquet",
                        max_files_per_trigger=max_files_per_trigger)


def start(writer: DataStreamWriter, checkpoint: str, trigger: str = AVAILABLE_NOW) -> StreamingQuery:
    """Start a query; with ``available_now`` wait until it has drained its input."""
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger == AVAILABLE_NOW else writer.trigger(processingTime=trigger)
    q = writer.start()
    if trigger == AVAILABLE_NOW:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
    return q
