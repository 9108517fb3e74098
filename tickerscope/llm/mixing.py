"""Mixing the sources of a corpus to target weights.

The words of each source are packed into blocks of a fixed length, shorter ones for small sources, whose
targets a few long blocks would miss. Every slot of the output is dealt to a source by a random draw, the slots of a source are mapped to its blocks by a
pseudorandom permutation for each pass over the source, and the blocks are joined by their index.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerscope.llm.permute import permuted
from tickerscope.llm.tables import read, stored

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
MOST_PASSES = 3
BLOCK_WORDS = 64
#: A source with fewer blocks than this gets shorter ones.
LEAST_BLOCKS = 256
SHARD_SLOTS = 8192
BIN_SLOTS = 4096


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def laid_out(docs: DataFrame) -> DataFrame:
    """The documents (``doc_id, source, size``) with the place of each among its source's words.

    A source is split into about the square root of all documents' number of buckets, so
    neither a bucket nor the list of a source's buckets grows with the rows of a large source.
    ``bucket`` and ``place`` tell rows apart that share a doc_id.
    """
    buckets = max(1, math.isqrt(docs.count()))
    rows = docs.select("doc_id", "source", "size",
                       F.pmod(F.xxhash64(F.lit("bucket"), "doc_id"), F.lit(buckets)).alias("bucket"))
    within = Window.partitionBy("source", "bucket").orderBy(F.xxhash64("doc_id"), "doc_id", "size")
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy("source", "bucket").agg(F.sum("size").alias("words"))
              .select(F.col("source").alias("of"), F.col("bucket").alias("part"),
                      F.coalesce(F.sum("words").over(before), F.lit(0)).alias("bucket_start")))
    placed = rows.select("*", F.row_number().over(within).alias("place"),
                         (F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0))
                          - F.col("size")).alias("offset"))
    return (placed.join(starts, (F.col("bucket") == F.col("part")) & F.col("source").eqNullSafe(F.col("of")))
            .withColumn("start", F.col("bucket_start") + F.col("offset"))
            .drop("of", "part", "bucket_start", "offset"))


def source_targets(docs: DataFrame) -> DataFrame:
    """Per source: its words, the words the mix should take, its blocks, their length and its range of slots.

    Sources in code point order, null last, weigh 5, 2, 1 and so on, and share the words of all.
    A target stops at three times the source's words; what is over goes to the other sources by
    weight. That ends where every target is ``min(3 * words, rate * weight)`` for one rate, found
    here by going through the sources from the first to reach its limit.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    weights = F.array(*[F.lit(w) for w in WEIGHTS])
    rated = (docs.groupBy("source").agg(F.sum("size").alias("source_size"))
             .withColumn("weight", weights[(F.row_number().over(by_name) - 1) % len(WEIGHTS)])
             .withColumn("limit", (F.col("source_size") * MOST_PASSES).cast("double"))
             .withColumn("total", F.sum("source_size").over(everything))
             .withColumn("limits_before", F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, 0))
                         - F.col("limit"))
             .withColumn("weights_from", F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing)))
             .withColumn("full", F.col("limits_before") + F.col("limit") / F.col("weight") * F.col("weights_from")
                         <= F.col("total"))
             .withColumn("rate", (F.col("total") - F.sum(F.when(F.col("full"), F.col("limit")).otherwise(0.0))
                                  .over(everything))
                         / F.nullif(F.sum(F.when(F.col("full"), 0).otherwise(F.col("weight"))).over(everything),
                                    F.lit(0))))
    target = F.when(F.col("full"), F.col("limit")).otherwise(F.col("rate") * F.col("weight"))
    return (rated.withColumn("target", target)
            .withColumn("block_words", F.greatest(F.lit(1), F.least(F.lit(BLOCK_WORDS), F.expr(f"source_size div {LEAST_BLOCKS}"))))
            .withColumn("blocks", F.ceil(F.col("source_size") / F.col("block_words")))
            .withColumn("slots", F.when(F.col("source_size") > 0,
                                        F.round(F.col("target") / F.col("source_size") * F.col("blocks")))
                        .otherwise(0).cast("long"))
            .withColumn("last_slot", F.sum("slots").over(by_name.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("first_slot", F.col("last_slot") - F.col("slots"))
            .select("source", "source_size", "target", "block_words", "blocks", "slots", "first_slot", "last_slot"))


def drawn_slots(spark: SparkSession, targets: DataFrame, seed: int) -> DataFrame:
    """One row per slot of the mix: ``shard, slot, source, block``.

    All slots are shuffled over the sources' ranges, so the source counts of a shard are a
    multinomial draw under the condition that the counts of all shards add up to the targets.
    """
    total = targets.agg(F.coalesce(F.sum("slots"), F.lit(0))).first()[0]
    bins = (targets.where("slots > 0")
            .withColumn("bin", F.explode(F.expr(f"sequence(first_slot div {BIN_SLOTS}, (last_slot - 1) div {BIN_SLOTS})"))))
    slots = (spark.range(total).withColumnRenamed("id", "slot")
             .withColumn("draw", permuted(F.col("slot"), F.lit(total), F.lit(seed)))
             .withColumn("bin", F.expr(f"draw div {BIN_SLOTS}")))
    nth = F.col("draw") - F.col("first_slot")
    passes = F.floor(nth / F.col("blocks"))
    return (slots.join(bins, "bin").where("draw >= first_slot and draw < last_slot")
            .select(F.expr(f"slot div {SHARD_SLOTS}").alias("shard"), "slot", "source",
                    permuted(nth % F.col("blocks"), F.col("blocks"),
                             F.xxhash64(F.lit(seed), "source", passes)).alias("block")))


def packed(layout: DataFrame, targets: DataFrame) -> DataFrame:
    """One row per document and block that holds words of it, with the range of these words."""
    lengths = targets.select(F.col("source").alias("of"), "block_words")
    block = F.explode(F.expr("sequence(start div block_words, (start + size - 1) div block_words)"))
    first = F.greatest(F.col("block") * F.col("block_words") - F.col("start"), F.lit(0))
    last = F.least((F.col("block") + 1) * F.col("block_words") - F.col("start"), F.col("size"))
    return (layout.where("size > 0").join(lengths, F.col("source").eqNullSafe(F.col("of"))).withColumn("block", block)
            .select("source", "block", "doc_id", "bucket", "place", first.alias("from_word"),
                    (last - first).alias("words")))


def mix(layout: DataFrame, targets: DataFrame, seed: int = 17) -> DataFrame:
    """The mix: for every output shard and slot, the document pieces that fill it.

    Columns ``shard, slot, source, doc_id, bucket, place, from_word, words``. Every pass over a
    source uses each block once and there are at most three passes, so no word is taken more often.
    """
    slots, pieces = drawn_slots(layout.sparkSession, targets, seed), packed(layout, targets)
    same = (slots.block == pieces.block) & slots.source.eqNullSafe(pieces.source)
    return slots.join(pieces, same).select("shard", "slot", slots.source, "doc_id", "bucket", "place",
                                           "from_word", "words")


def words_taken(docs: DataFrame, seed: int = 17) -> DataFrame:
    """``doc_id, size, source_size, target, taken`` for each row of ``docs`` (``doc_id, source, size``).

    Null sources are one source, the last. Documents without words take part with size 0 and
    nothing taken; rows that repeat a doc_id count as documents of their own.
    """
    layout = stored(laid_out(docs), "mixing/layout")
    targets = stored(source_targets(layout), "mixing/targets")
    taken = (mix(layout, targets, seed).groupBy("source", "bucket", "place").agg(F.sum("words").alias("taken"))
             .select(F.col("source").alias("of"), F.col("bucket").alias("b"), F.col("place").alias("p"), "taken"))
    shares = targets.select(F.col("source").alias("name"), "source_size", "target")
    return (layout.join(taken, (F.col("bucket") == F.col("b")) & (F.col("place") == F.col("p"))
                        & F.col("source").eqNullSafe(F.col("of")), "left")
            .join(shares, F.col("source").eqNullSafe(F.col("name")))
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "source"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all documents takes."""
    docs = read(spark, folder, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return words_taken(stored(docs, "mixing/sizes"))


def repeat_to_targets(docs: DataFrame) -> DataFrame:
    """``docs`` with each row as often as the mix takes its words, from not at all to three times.

    A part of a document that is taken counts as a whole copy with a chance equal to that part,
    drawn from the doc_id, so that each source still comes near its target.
    """
    sizes = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mixing/sizes")
    chance = F.pmod(F.xxhash64(F.lit("copies"), "doc_id"), F.lit(1 << 20)) / float(1 << 20)
    copies = (words_taken(sizes).where("size > 0").groupBy("doc_id")
              .agg((F.sum("taken") / F.sum("size")).alias("share"))
              .select(F.col("doc_id").alias("__id"), F.floor(F.col("share") + chance).cast("int").alias("__copies"))
              .where("__copies > 0"))
    return (docs.join(copies, F.col("doc_id").eqNullSafe(F.col("__id")))
            .withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies")))).select(*docs.columns))
