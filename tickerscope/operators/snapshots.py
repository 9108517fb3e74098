"""Choosing snapshots: the newest one, live ones and replays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPLAY_SUFFIX = "_test"


def is_replay(batch_id: str = "batch_id"):
    return F.col(batch_id).endswith(REPLAY_SUFFIX)


def live_only(df: DataFrame) -> DataFrame:
    """Drop replayed dumps (``batch_id`` ending ``_test``)."""
    return df.where(~is_replay())


def newest_batch_id(df: DataFrame, exclude_replays: bool = False) -> str:
    """The greatest ``batch_id`` in text order; raises when there is none.

    Only the id travels to the driver, so the snapshot can then be read
    with a literal filter that reaches the scan (partition pruning on a
    partitioned store, row-group skipping on a single file).
    """
    ids = df.select("batch_id")
    if exclude_replays:
        ids = live_only(ids)
    newest = ids.agg(F.max("batch_id").alias("b")).first()["b"]
    if newest is None:
        raise LookupError("no snapshot found: the ticker history is empty")
    return newest


def newest_snapshot(df: DataFrame, exclude_replays: bool = False) -> tuple[str, DataFrame]:
    """The newest snapshot id and its rows."""
    newest = newest_batch_id(df, exclude_replays)
    return newest, df.where(F.col("batch_id") == F.lit(newest))
