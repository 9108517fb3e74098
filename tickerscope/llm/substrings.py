"""Removing word sequences that occurred before, by looking up pieces of texts at their first occurrence.

Texts are cut into pieces where their words say so, each reaching nineteen words into the next. Every
different piece is a block of the reference, placed where it first occurs: there a document that has it
again copies it whole. Only inside the different pieces is each run of twenty words looked up by itself.
Runs that follow each other make one span, across pieces too.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerscope.llm.anchors import BASES, marked_texts, pieces, rolling, spans, text_spans
from tickerscope.llm.prefilter import may_match, possible_matches
from tickerscope.llm.tables import free_shuffles, held, read, stored

BLANKS = r"[\x20\x09-\x0D]+"
WINDOW = 20
GRAM = 5
#: About how many words lie between two cuts.
GAP = 64
#: Runs are looked up in so many shares, one after the other, so that only one share is shuffled at a time.
SHARES = 4


def with_words(docs: DataFrame, *more: str) -> DataFrame:
    words = F.coalesce(F.array_remove(F.split("text", BLANKS), ""), F.array().cast("array<string>"))
    return docs.select("doc_id", F.xxhash64(F.lit("text"), "text").alias("text_hash"), words.alias("words"), *more)


def runs_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Place and two hashes of each run of words in pieces (``block, id, at, piece``)."""
    for batch in batches:
        units = [np.frombuffer(piece, dtype=np.uint64) for piece in batch["piece"]]
        counts = [len(u) - WINDOW + 1 for u in units]
        offsets = np.concatenate([*(np.arange(n, dtype=np.int32) for n in counts), np.empty(0, dtype=np.int32)])
        run, run2 = (np.concatenate([*(rolling(u, WINDOW, base) for u in units), np.empty(0, dtype=np.uint64)]).view(np.int64) for base in BASES)
        yield pd.DataFrame({"block": np.repeat(batch["block"].to_numpy(), counts), "id": np.repeat(batch["id"].astype("Int64").array, counts),
                            "start": np.repeat(batch["at"].to_numpy(), counts) + offsets, "offset": offsets, "run": run, "run2": run2})


def earlier_runs(docs: DataFrame) -> DataFrame:
    """``id, hash, spans``: where runs of twenty words begin that also begin earlier in the corpus.

    Spans are as in :func:`tickerscope.llm.anchors.text_spans`.
    """
    hashed = F.transform("words", lambda w: F.xxhash64(w)).alias("units")
    marks = marked_texts(with_words(docs).select("doc_id", "text_hash", hashed), GRAM, WINDOW)
    texts = possible_matches(docs.select("doc_id", "text", F.xxhash64(F.lit("text"), "text").alias("text_hash")),
                             F.col("text_hash"), marks.select("hash"))
    # Texts are joined as they are: their word hashes take more than twice the room.
    marked = texts.join(marks, texts.doc_id.eqNullSafe(marks.id) & (texts.text_hash == marks.hash))
    units = with_words(marked, "marks").select("doc_id", "text_hash", hashed, "marks")
    with held(pieces(units, GRAM, WINDOW, GAP), "substrings/pieces") as found:
        blocks = found.groupBy("name").agg(F.min(F.struct("id", "at", "piece")).alias("first"))
        blocks = stored(blocks.select("name", "first.*").withColumn("block", F.monotonically_increasing_id()), "substrings/blocks")
        places = stored(found.select("id", "hash", "at", "name", (F.length("piece") / 8 - WINDOW).cast("int").alias("more")), "substrings/places")
    free_shuffles(docs.sparkSession)
    runs = blocks.select("block", "id", "at", "piece").mapInPandas(runs_of, "block long, id long, start int, offset int, run long, run2 long")
    shares = []
    with held(runs.withColumn("share", F.pmod("run", F.lit(SHARES))), "substrings/runs", "share") as runs:
        for share in range(SHARES):
            own = runs.where(F.col("share") == share).drop("share")
            firsts = own.groupBy("run", "run2").agg(F.min(F.struct("id", "start")).alias("first"), F.count("*").alias("n")).where("n > 1")
            # Joined as a table, not in the step that counts, so that Spark can split the rows of a run that is everywhere.
            with held(firsts, "substrings/firsts") as firsts:
                shares.append(stored(own.join(firsts, ["run", "run2"]).where(F.struct("id", "start") > F.col("first"))
                                     .groupBy("block").agg(F.collect_set("offset").alias("offsets")), "substrings/later"))
            free_shuffles(docs.sparkSession)
    later = reduce(DataFrame.unionByName, shares).groupBy("block").agg(F.array_sort(F.flatten(F.collect_list("offsets"))).alias("offsets"))
    known = blocks.select("name", "block", F.struct("id", "at").alias("first")).join(later, "block", "left")
    found = stored(text_spans(places.join(known, "name"), F.struct("id", "at") > F.col("first"), spans("offsets")), "substrings/spans")
    free_shuffles(docs.sparkSession)
    return found


def without_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, kept`` for each row of ``docs`` (``doc_id, text``): the words outside all repeated runs.

    The order of the corpus is by doc_id, null first, then by place in the text. Rows with the same
    doc_id are at one place of this order: neither is earlier. Null texts have no words.
    """
    texts, runs = docs.select("doc_id", "text", F.xxhash64(F.lit("text"), "text").alias("text_hash")), earlier_runs(docs)
    found = may_match(texts, F.col("text_hash"), runs.select("hash"))
    repeating = found.where("__may").join(runs, texts.doc_id.eqNullSafe(runs.id) & (texts.text_hash == runs.hash), "left")
    none = F.array().cast("array<struct<first: int, last: int>>")
    # Texts without a repeat need no partner, so they stay where they were read.
    both = repeating.select("doc_id", "text", F.coalesce("spans", none).alias("spans")).unionByName(
        found.where("not __may").select("doc_id", "text", none.alias("spans")))
    parts = with_words(both, "spans").select("doc_id", "words", F.size("words").alias("n"), "spans")
    # Between two spans, what the first one's last run doesn't reach is kept; so are the words before and after all.
    after = lambda i: F.when(i == 0, 0).otherwise(F.get("spans", i - 1)["last"] + WINDOW)
    until = lambda i: F.coalesce(F.get("spans", i)["first"], F.col("n"))
    kept = F.flatten(F.transform(F.sequence(F.lit(0), F.size("spans")), lambda i: F.slice(
        "words", after(i) + 1, F.greatest(until(i) - after(i), F.lit(0)))))
    return parts.select("doc_id", F.col("n").cast("long").alias("n_words"), kept.alias("kept"))


def document_remainders(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the word sequences that occurred before it."""
    left = without_repeats(read(spark, folder, "documents"))
    return left.select("doc_id", "n_words", (F.col("n_words") - F.size("kept")).alias("n_removed"),
                       F.sha2(F.array_join("kept", " "), 256).alias("kept_sha256"))
