"""Finding where texts may repeat each other, without comparing them.

A text is an array of units, words or bytes. In every window of hashes the least is chosen, so two
equal stretches of units choose the same ones, and stretches whose choice is unique occur only once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerscope.llm.tables import free_shuffles, held, stored

BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)
LARGEST = np.uint64(0xFFFFFFFFFFFFFFFF)


def powers(base: int, n: int) -> np.ndarray:
    return np.concatenate([[np.uint64(1)], np.cumprod(np.full(n, base, dtype=np.uint64))])


def rolling(units: np.ndarray, length: int, base: int = BASES[0]) -> np.ndarray:
    """The hash of every ``length`` units in a row: a polynomial modulo 2**64, mixed."""
    if len(units) < length:
        return np.empty(0, dtype=np.uint64)
    sums = np.concatenate([[np.uint64(0)], np.cumsum((units.astype(np.uint64) + np.uint64(1)) * powers(base, len(units))[:-1])])
    window = (sums[length:] - sums[:-length]) * powers(pow(base, -1, 1 << 64), len(units) - length)
    window ^= window >> np.uint64(32)
    return window * np.uint64(0xBF58476D1CE4E5B9)


def sliding(values: np.ndarray, width: int, least: bool) -> np.ndarray:
    """The least or greatest of every ``width`` values in a row, from running ones within blocks."""
    pick, pad = (np.minimum, LARGEST) if least else (np.maximum, np.uint64(0))
    blocks = np.concatenate([values, np.full(-len(values) % width, pad)]).reshape(-1, width)
    ahead = pick.accumulate(blocks, axis=1).ravel()
    back = pick.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return pick(back[:n], ahead[width - 1:width - 1 + n])


def chosen(hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The least hash of each window, and the hashes, once per place, that some window chose."""
    if len(hashes) < width:
        return np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.uint64)
    least = sliding(hashes, width, True)
    edge = np.zeros(width - 1, dtype=np.uint64)
    return least, hashes[sliding(np.concatenate([edge, least, edge]), width, False) == hashes]


def marked_texts(texts: DataFrame, gram: int, window: int) -> DataFrame:
    """``id, hash, marks`` for texts (``doc_id, text_hash, units``) with hashes that occur more than once.

    Every window of ``window`` units that starts in two places has its least hash among ``marks``.
    """
    def prints(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [np.unique(chosen(rolling(units_of(u), gram), window - gram + 1)[1], return_counts=True) for u in batch["units"]]
            counts = [len(f) for f, _ in found]
            yield pd.DataFrame({"id": np.repeat(batch["doc_id"].astype("Int64").array, counts),
                                "hash": np.repeat(batch["text_hash"].to_numpy(), counts),
                                "print": np.concatenate([*(f for f, _ in found), np.empty(0, dtype=np.uint64)]).view(np.int64),
                                "times": np.concatenate([*(n for _, n in found), np.empty(0, dtype=np.int64)]).astype(np.int32)})

    each = texts.select("doc_id", "text_hash", "units").mapInPandas(prints, "id long, hash long, print long, times int")
    with held(each, "anchors/prints") as each:
        # Counted before they are shuffled, so a hash that is everywhere arrives as one row a task.
        common = each.groupBy("print").agg(F.sum("times").alias("places")).where("places > 1").select("print")
        marks = stored(each.join(common, "print").groupBy("id", "hash").agg(F.collect_set("print").alias("marks")), "anchors/marks")
    free_shuffles(texts.sparkSession)
    return marks


def cuts(hashes: np.ndarray, gap: int) -> np.ndarray:
    """Where to cut a text: about every ``gap`` places, by the hashes nearby alone, so equal stretches are cut alike."""
    hits = np.flatnonzero(hashes < LARGEST // np.uint64(gap))
    return hits[np.diff(hits, prepend=-gap) > gap // 8]


def pieces(texts: DataFrame, gram: int, window: int, gap: int) -> DataFrame:
    """``id, hash, at, piece, name`` for the parts of ``texts`` (``doc_id, text_hash, units, marks``) that may repeat.

    Every window with its least hash among ``marks`` lies whole in one piece, the one in whose first units
    it starts. ``piece`` holds the units' bytes, ``at`` its first unit's place and ``name`` its digest.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc_id, text_hash, value, marks in zip(batch["doc_id"].astype("Int64"), batch["text_hash"], batch["units"], batch["marks"]):
                units = units_of(value)
                hashes = rolling(units, gram)
                starts = np.flatnonzero(np.isin(chosen(hashes, window - gram + 1)[0], np.asarray(marks, dtype=np.int64).view(np.uint64)))
                part = np.searchsorted(cuts(hashes, gap), starts, "right")
                for first, last in zip(starts[np.diff(part, prepend=-1) != 0], starts[np.diff(part, append=-1) != 0]):
                    piece = units[first:last + window].tobytes()
                    out.append((doc_id, text_hash, first, piece, hashlib.blake2b(piece, digest_size=16).digest()))
            yield pd.DataFrame(out, columns=["id", "hash", "at", "piece", "name"]).astype({"id": "Int64"})

    return texts.select("doc_id", "text_hash", "units", "marks").mapInPandas(cut, "id long, hash long, at int, piece binary, name binary")


def spans(starts: str) -> Column:
    """Runs of consecutive numbers in a sorted array, as ``first, last``."""
    edge = lambda step: F.filter(starts, lambda s, i: F.coalesce(F.when(i + step >= 0, F.get(starts, i + step)) != s + step, F.lit(True)))
    return F.arrays_zip(edge(-1).alias("first"), edge(1).alias("last"))


def text_spans(places: DataFrame, whole: Column, own: Column) -> DataFrame:
    """``id, hash, spans``: where windows to remove start in each text, as first and last of consecutive starts.

    ``places`` has a row for each piece of a text, with the place ``at`` of its first window, how many ``more``
    follow, and the spans of those to remove in ``own``; where ``whole`` holds, that is all of them. Spans are in
    order and don't overlap.
    """
    everything = F.array(F.struct(F.col("at").alias("first"), (F.col("at") + F.col("more")).alias("last")))
    some = F.transform(own, lambda s: F.struct((s["first"] + F.col("at")).alias("first"), (s["last"] + F.col("at")).alias("last")))
    return (places.withColumn("spans", F.when(whole, everything).otherwise(some)).where("spans is not null")
            .groupBy("id", "hash").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("spans")))).alias("spans")))


def units_of(value: object) -> np.ndarray:
    """The units of a text: its bytes, or the word hashes of an array column."""
    if isinstance(value, (bytes, bytearray)):
        return np.frombuffer(value, dtype=np.uint8)
    return np.asarray(value, dtype=np.int64).view(np.uint64)
