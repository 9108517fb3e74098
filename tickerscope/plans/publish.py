"""Publishing results as tables: ``stats``, ``top_asc`` and ``top_desc``.

Each table holds rows of many snapshots, keyed by ``batch_id``. The default
mode replaces the rows of the snapshots being published, so a rerun
replaces its own results instead of adding copies; ``mode="append"`` keeps
every run, as a document store would. The tables are small (one stats row
and at most 20 ranking rows per snapshot and table), so each publish
writes a new whole version of the table (:mod:`tickerscope.plans.versioned`)
instead of one tiny file per snapshot. File formats (``parquet`` by
default, ``json``, ``csv``, ...) get this versioned layout; any other
format is taken as a connector (for example a document store's) and
receives plain appends, with the table name as its collection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerscope.plans import versioned

STATS = "stats"
TOP_ASC = "top_asc"
TOP_DESC = "top_desc"

STATS_SCHEMA = T.StructType([
    T.StructField("count_cryptos", T.LongType()),
    T.StructField("last_price_min", T.DoubleType()),
    T.StructField("last_price_max", T.DoubleType()),
    T.StructField("last_price_avg", T.DoubleType()),
    T.StructField("current_timestamp", T.StringType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("batch_id", T.StringType()),
])
RANKING_SCHEMA = T.StructType([
    T.StructField("rank", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("lastPrice", T.DoubleType()),
    T.StructField("quoteVolume", T.DoubleType()),
    T.StructField("batch_id", T.StringType()),
])


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def stats_frame(kpis: DataFrame, created_at: str | None = None) -> DataFrame:
    """KPI rows in the published layout (``latest_ingestion`` as ``current_timestamp``)."""
    created = F.lit(created_at or None).cast("string")
    return kpis.select(
        F.col("count_cryptos").cast("bigint").alias("count_cryptos"),
        "last_price_min", "last_price_max", "last_price_avg",
        F.col("latest_ingestion").alias("current_timestamp"),
        created.alias("created_at"),
        "batch_id",
    )


# Formats that write files into folders; any other format is a connector
# (for example a document store's), which receives plain appends.
FILE_FORMATS = {"parquet", "json", "csv", "orc", "avro", "text"}


def _publish(rows: DataFrame, root: str, name: str, schema: T.StructType, mode: str, fmt: str,
             options: dict | None, snapshots: DataFrame | None = None) -> None:
    if fmt in FILE_FORMATS:
        versioned.replace_snapshots(rows, table_path(root, name), schema, mode, fmt, options, snapshots)
        return
    if mode != "append":
        raise ValueError(f"format {fmt!r} is written by its connector; only mode='append' is supported")
    # ``root`` and the table name go to the connector as its options (e.g. database and collection).
    opts = {"database": root, "collection": name, **(options or {})}
    rows.select(*schema.fieldNames()).write.format(fmt).options(**opts).mode("append").save()


def publish_rankings(rankings: DataFrame, root: str, mode: str = "overwrite", fmt: str = "parquet",
                     options: dict | None = None, snapshots: DataFrame | None = None) -> None:
    """``asc`` rows to ``top_asc`` and ``desc`` rows to ``top_desc``.

    ``snapshots`` (``batch_id``) are those recomputed: one without rankable pairs loses its old ranking.
    """
    for direction, name in (("asc", TOP_ASC), ("desc", TOP_DESC)):
        rows = rankings.where(F.col("direction") == direction)
        _publish(rows, root, name, RANKING_SCHEMA, mode, fmt, options, snapshots)


def publish_stats(stats: DataFrame, root: str, mode: str = "overwrite", fmt: str = "parquet",
                  options: dict | None = None) -> None:
    _publish(stats, root, STATS, STATS_SCHEMA, mode, fmt, options)


def read_stats(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    return versioned.read_latest(spark, table_path(root, STATS), STATS_SCHEMA, fmt)


def read_ranking(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    return versioned.read_latest(spark, table_path(root, name), RANKING_SCHEMA, fmt)


def stats_as_kpis(stats: DataFrame) -> DataFrame:
    """Published stats rows back in query layout."""
    return stats.select("batch_id", "count_cryptos", "last_price_min", "last_price_max", "last_price_avg",
                        F.col("current_timestamp").alias("latest_ingestion"), "created_at")
