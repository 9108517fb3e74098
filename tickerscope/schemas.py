"""Declared schemas of the ticker tables and of the published results."""

from __future__ import annotations

from pyspark.sql import types as T

# The 21 fields of one ticker object, in the stored (alphabetical) order.
# Prices and quantities stay text, as the exchange sends them.
TICKER_FIELDS: list[tuple[str, T.DataType]] = [
    ("askPrice", T.StringType()),
    ("askQty", T.StringType()),
    ("bidPrice", T.StringType()),
    ("bidQty", T.StringType()),
    ("closeTime", T.LongType()),
    ("count", T.LongType()),
    ("firstId", T.LongType()),
    ("highPrice", T.StringType()),
    ("lastId", T.LongType()),
    ("lastPrice", T.StringType()),
    ("lastQty", T.StringType()),
    ("lowPrice", T.StringType()),
    ("openPrice", T.StringType()),
    ("openTime", T.LongType()),
    ("prevClosePrice", T.StringType()),
    ("priceChange", T.StringType()),
    ("priceChangePercent", T.StringType()),
    ("quoteVolume", T.StringType()),
    ("symbol", T.StringType()),
    ("volume", T.StringType()),
    ("weightedAvgPrice", T.StringType()),
]
TICKER_NAMES = [n for n, _ in TICKER_FIELDS]
INTEGER_FIELDS = [n for n, t in TICKER_FIELDS if isinstance(t, T.LongType)]

TICKER_OBJECT = T.StructType([T.StructField(n, t, True) for n, t in TICKER_FIELDS])

# A stored snapshot row: batch_id, the ticker fields, then three stamps.
STAMP_FIELDS: list[tuple[str, T.DataType]] = [
    ("timestamp_ingestion", T.TimestampType()),
    ("batch_date", T.StringType()),
    ("source", T.StringType()),
]
STORE_FIELDS = [("batch_id", T.StringType())] + TICKER_FIELDS + STAMP_FIELDS
STORE_COLUMNS = [n for n, _ in STORE_FIELDS]
TICKERS = T.StructType([T.StructField(n, t, True) for n, t in STORE_FIELDS])

PAYLOADS = T.StructType([
    T.StructField("payload_id", T.LongType(), True),
    T.StructField("batch_id", T.StringType(), True),
    T.StructField("fetched_at", T.TimestampType(), True),
    T.StructField("http_status", T.IntegerType(), True),
    T.StructField("body", T.StringType(), True),
])

DUMP_FILES = T.StructType([
    T.StructField("file_path", T.StringType(), True),
    T.StructField("modified_at", T.TimestampType(), True),
    T.StructField("size_bytes", T.LongType(), True),
    T.StructField("content", T.StringType(), True),
])

SNAPSHOT_LISTING = T.StructType([
    T.StructField("path", T.StringType(), True),
    T.StructField("name", T.StringType(), True),
    T.StructField("is_dir", T.BooleanType(), True),
    T.StructField("file_count", T.IntegerType(), True),
    T.StructField("size_bytes", T.LongType(), True),
    T.StructField("modified_at", T.TimestampType(), True),
])

PAIRS = T.StructType([
    T.StructField("symbol", T.StringType(), True),
    T.StructField("base_asset", T.StringType(), True),
    T.StructField("quote_asset", T.StringType(), True),
])

SNAPSHOT_FILES = T.StructType([
    T.StructField("path", T.StringType(), True),
    T.StructField("modified_at", T.TimestampType(), True),
    T.StructField("size_bytes", T.LongType(), True),
    T.StructField("content", T.StringType(), True),
])

TABLES = {
    "tickers": TICKERS,
    "payloads": PAYLOADS,
    "dump_files": DUMP_FILES,
    "snapshot_listing": SNAPSHOT_LISTING,
    "pairs": PAIRS,
    "snapshot_files": SNAPSHOT_FILES,
}

# Published results.
KPI_COLUMNS = ["count_cryptos", "last_price_min", "last_price_max", "last_price_avg", "latest_ingestion"]
RANKING_COLUMNS = ["batch_id", "rank", "symbol", "lastPrice", "quoteVolume"]
