"""A current-state table keyed by symbol: the newest row of every pair.

Merging keeps, per symbol, the newest of the held row and the incoming
rows (see :mod:`tickerscope.operators.latest`): a row is replaced only by a
newer one, new symbols are inserted and nothing is deleted, so merging the
same input again changes nothing.

Each merge writes a new whole version (:mod:`tickerscope.plans.versioned`);
the table holds one row per pair, so its size follows the number of pairs,
not the ticker volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerscope import schemas
from tickerscope.operators.latest import ORDER_FIELDS, current_tickers_frame, newest_per
from tickerscope.plans import versioned
from tickerscope.sources import tables
from tickerscope.workspace import run_folder


def read_current(spark: SparkSession, root: str) -> DataFrame:
    """The current-state table (empty before the first merge)."""
    return versioned.read_latest(spark, root, schemas.TICKERS)


def merge_current(updates: DataFrame, root: str) -> DataFrame:
    """Merge ``updates`` into the table at ``root``; return the new version.

    Merging the same rows again changes nothing, so a retried micro-batch is
    merged like any other, on top of whatever was written before it.
    """
    spark = updates.sparkSession
    base = versioned.latest_committed(spark, root)
    version = (base + 1) if base is not None else 1
    candidates = current_tickers_frame(updates.select(*schemas.STORE_COLUMNS))
    if base is not None:
        held = versioned.read_version(spark, root, base, schemas.TICKERS)
        candidates = newest_per(candidates.unionByName(held), ["symbol"], ORDER_FIELDS)
    versioned.write_version(candidates, root, version)
    return versioned.read_version(spark, root, version, schemas.TICKERS)


def current_tickers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the stored history into a fresh current-state table and return it."""
    return merge_current(tables.tickers(spark, sf_dir), run_folder(spark, "current_tickers"))
