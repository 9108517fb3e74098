"""Removing long byte strings that occur more than once, by sorting suffixes with a difference cover.

Of every 31 positions six are sampled, so that any two positions, moved on by the same 0 to 30 bytes, are
both sampled. Suffixes at sampled positions are sorted by their first 170 bytes. Where these are equal, the
30 bytes before and after are compared too, and show which of the strings of 200 bytes around them are equal.
Only stretches with a repeated anchor take part; a string that occurs twice always has one. They are cut
into pieces where their bytes say so, and equal pieces take part once.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerscope.llm.anchors import BASES, marked_texts, pieces, powers, rolling, text_spans
from tickerscope.llm.prefilter import may_match, possible_matches
from tickerscope.llm.tables import free_shuffles, held, read, stored

LENGTH = 200
GRAM = 32
#: About how many bytes lie between two cuts.
GAP = 256
#: Every difference of two positions modulo the period is one of two numbers of the cover.
PERIOD, COVER = 31, (0, 1, 3, 8, 12, 18)
#: How far a string reaches at most before and after the prefix of a sampled suffix in it.
SIDE = PERIOD - 1
PREFIX = LENGTH - SIDE
#: Suffixes are sorted in so many shares, one after the other, so that only one share is shuffled at a time.
SHARES = 4
#: About how many suffixes one task sorts.
SORTED = 250_000


def runs(covered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of each run of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], covered.astype(np.int8), [0]])))
    return edges[::2], edges[1::2]


def coverage(spans: list | None, size: int) -> np.ndarray:
    """Which of ``size`` bytes the strings of :data:`LENGTH` cover that start within ``spans``."""
    covered = np.zeros(size, dtype=bool)
    for span in spans if spans is not None else ():
        covered[span["first"]:span["last"] + LENGTH] = True
    return covered


def sampled_suffixes(share: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """From pieces (``stretch, piece``) the sampled suffixes of a share: a hash of the prefix as ``name``, the bytes
    ``around`` it, and ``at``, the position times 32 plus how many bytes of the piece follow the prefix, 30 at most."""
    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = batch.column("piece").to_pylist()
            sizes = np.array([len(p) for p in parts], dtype=np.int64)
            units = np.frombuffer(b"".join(parts), dtype=np.uint8)
            names = rolling(units, PREFIX)
            own = np.repeat(np.arange(len(parts)), sizes)[:len(names)]
            pos = np.arange(len(names)) - (np.cumsum(sizes) - sizes)[own]
            room = sizes[own] - pos - PREFIX
            at = np.flatnonzero((room >= 0) & np.isin(np.arange(PERIOD), COVER)[pos % PERIOD]
                                & (names >> np.uint64(32) & np.uint64(SHARES - 1) == share))
            pos, after = pos[at], np.minimum(room[at], SIDE)
            edge = np.zeros(SIDE, dtype=np.uint8)
            sides = np.lib.stride_tricks.sliding_window_view(np.concatenate([edge, units, edge]), SIDE)
            step = np.arange(SIDE)
            around = np.hstack([sides[at] * (step >= SIDE - pos[:, None]), sides[at + LENGTH] * (step < after[:, None])])
            ends = np.arange(len(at) + 1, dtype=np.int32) * (2 * SIDE)
            yield pa.RecordBatch.from_arrays(
                [pa.array(names[at].view(np.int64)), batch.column("stretch").take(pa.array(own[at])), pa.array(pos * 32 + after),
                 pa.Array.from_buffers(pa.binary(), len(at), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(around))])],
                ["name", "stretch", "at", "around"])

    return sample


def occurring_twice(keys: np.ndarray) -> np.ndarray:
    """Which keys equal another, by comparing neighbours in their order."""
    order = np.argsort(keys)
    same = np.concatenate([[False], keys[order][1:] == keys[order][:-1], [False]])
    twice = np.empty(len(keys), dtype=bool)
    twice[order] = same[1:] | same[:-1]
    return twice


def equal_strings(names: np.ndarray, around: np.ndarray, before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """For each suffix a number whose bit k is set if the string that begins k bytes before it begins elsewhere too.

    ``around`` has the bytes ``before`` and ``after`` the prefix; strings that reach beyond them are none.
    """
    def mixed(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = (names ^ left) * np.uint64(BASES[0])
        key = (key ^ key >> np.uint64(32) ^ right) * np.uint64(BASES[1])
        return key ^ key >> np.uint64(29)

    scale = powers(BASES[1], SIDE + 1)
    columns = np.ascontiguousarray(around.T)
    term = lambda column, power: (columns[column].astype(np.uint64) + np.uint64(1)) * scale[power]
    left, right = np.zeros(len(names), dtype=np.uint64), sum(term(SIDE + m, m + 1) for m in range(SIDE))
    found = np.zeros(len(names), dtype=np.int64)
    for k in range(SIDE + 1):
        whole = np.flatnonzero((before >= k) & (after >= SIDE - k))
        found[whole[occurring_twice(mixed(left, right)[whole])]] |= 1 << k
        if k < SIDE:
            left = left + term(SIDE - 1 - k, k + 1)
            right = right - term(2 * SIDE - 1 - k, SIDE - k)
    return found


def repeated_starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``stretch, starts`` from all suffixes with some names: the position times 2**31 plus the :func:`equal_strings`."""
    batches = [b for b in batches if b.num_rows]
    if not batches:
        return
    table = pa.Table.from_batches(batches)
    names = table["name"].to_numpy().view(np.uint64)
    kept = np.flatnonzero(occurring_twice(names))
    names, at = names[kept], table["at"].to_numpy()[kept]
    around = np.frombuffer(b"".join(table["around"].take(pa.array(kept)).to_pylist()), dtype=np.uint8).reshape(-1, 2 * SIDE)
    pos, after = at >> 5, at & 31
    before = np.minimum(pos, SIDE)
    # Suffixes with equal bytes around them too are compared with others once.
    sides = np.ascontiguousarray(np.hstack([around, before[:, None], after[:, None], np.zeros((len(at), 2))]).astype(np.uint8)).view(np.uint64)
    whole = names.copy()
    for column in sides.T:
        whole = (whole ^ column) * np.uint64(BASES[0])
        whole ^= whole >> np.uint64(32)
    _, first, which, times = np.unique(whole, return_index=True, return_inverse=True, return_counts=True)
    every = ((2 << before[first]) - 1) & -(1 << (SIDE - after[first]))
    found = np.where(times > 1, every, 0)
    several = np.flatnonzero(occurring_twice(names[first]))
    own = first[several]
    found[several] |= equal_strings(names[own], around[own], before[own], after[own])
    found = found[which]
    some = np.flatnonzero(found)
    yield pa.RecordBatch.from_arrays([table["stretch"].take(pa.array(kept[some])).combine_chunks(), pa.array((pos[some] << 31) + found[some])],
                                     ["stretch", "starts"])


def start_spans(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``stretch, own``: first and last of consecutive starts, from all ``starts`` of a piece."""
    for batch in batches:
        counts = batch["starts"].map(len).to_numpy()
        starts = np.concatenate([*batch["starts"], np.empty(0, dtype=np.int64)])
        pos, found = starts >> 31, starts & (1 << 31) - 1
        # All pieces of the batch in a row, with a gap after each.
        room = np.array([s.max() >> 31 for s in batch["starts"]], dtype=np.int64) + 2
        base = np.cumsum(room) - room
        begins, pos = np.zeros(int(room.sum()), dtype=bool), pos + np.repeat(base, counts)
        for k in range(PERIOD):
            begins[pos[found >> k & 1 == 1] - k] = True
        own = [[] for _ in counts]
        firsts, ends = runs(begins)
        pieces_of = np.searchsorted(base, firsts, "right") - 1
        for i, first, last in zip(pieces_of.tolist(), (firsts - base[pieces_of]).tolist(), (ends - base[pieces_of] - 1).tolist()):
            own[i].append({"first": first, "last": last})
        yield pd.DataFrame({"stretch": batch["stretch"], "own": own})


def repeated_strings(texts: DataFrame) -> DataFrame:
    """``id, hash, spans``: where strings of 200 bytes begin in ``texts`` (``doc_id, text_hash, units``)
    that also begin elsewhere, as in :func:`tickerscope.llm.anchors.text_spans`."""
    marks = marked_texts(texts, GRAM, LENGTH)
    marked = (possible_matches(texts, F.col("text_hash"), marks.select("hash"))
              .join(marks, texts.doc_id.eqNullSafe(marks.id) & (texts.text_hash == marks.hash)))
    with held(pieces(marked, GRAM, LENGTH, GAP), "suffixes/pieces") as found:
        parts = found.groupBy("name").agg(F.count("*").alias("n"), F.min("piece").alias("piece"))
        parts = stored(parts.withColumn("stretch", F.monotonically_increasing_id()), "suffixes/stretches")
        places = stored(found.select("id", "hash", "at", "name", (F.length("piece") - LENGTH).alias("more")), "suffixes/places")
    free_shuffles(texts.sparkSession)
    suffixes = (parts.agg(F.sum(F.length("piece"))).first()[0] or 0) * len(COVER) / PERIOD
    tasks = max(1, math.ceil(suffixes / SHARES / SORTED))
    shares = []
    for share in range(SHARES):
        sampled = parts.select("stretch", "piece").mapInArrow(sampled_suffixes(share), "name long, stretch long, at long, around binary")
        shares.append(stored(sampled.repartition(tasks, "name").mapInArrow(repeated_starts, "stretch long, starts long"), "suffixes/starts"))
        free_shuffles(texts.sparkSession)
    starts = reduce(DataFrame.unionByName, shares).groupBy("stretch").agg(F.collect_list("starts").alias("starts"))
    own = stored(starts.mapInPandas(start_spans, "stretch long, own array<struct<first: int, last: int>>"), "suffixes/own")
    known = parts.select("name", "stretch", "n").join(own, "stretch", "left")
    found = stored(text_spans(places.join(known, "name"), F.col("n") > 1, F.col("own")), "suffixes/spans")
    free_shuffles(texts.sparkSession)
    return found


def remainders(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for text, spans in zip(batch["units"], batch["spans"]):
            covered = coverage(spans, len(text))
            kept = np.frombuffer(text, dtype=np.uint8)[~covered].tobytes()
            out.append((len(text), int(covered.sum()), len(runs(covered)[0]), hashlib.sha256(kept).hexdigest()))
        yield pd.concat([batch[["doc_id"]], pd.DataFrame(out, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256"])], axis=1)


def without_repeated_strings(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (``doc_id, text``): its bytes, those removed, in how many runs, and a digest of the rest.

    Null texts are empty. Rows that repeat a text are copies of each other, whatever their doc_id.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    texts = docs.select("doc_id", F.xxhash64(F.lit("text"), text).alias("text_hash"), F.encode(text, "UTF-8").alias("units"))
    found = repeated_strings(texts)
    rows = may_match(texts, F.col("text_hash"), found.select("hash"))
    # Texts without a repeat need no partner, so they stay where they were read.
    repeating = rows.where("__may").join(found, texts.doc_id.eqNullSafe(found.id) & (texts.text_hash == found.hash), "left")
    return (repeating.select("doc_id", "units", "spans")
            .unionByName(rows.where("not __may").select("doc_id", "units", F.lit(None).cast(found.schema["spans"].dataType).alias("spans")))
            .mapInPandas(remainders, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"))


def document_remainders(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without byte strings that occur more than once."""
    return without_repeated_strings(read(spark, folder, "documents"))
