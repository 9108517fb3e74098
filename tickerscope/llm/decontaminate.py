"""Finding passages of benchmark items in documents.

Winnowing keeps the least k-gram hash of every window of hashes, so any ten words in a row that a
document shares with an item leave at least one common fingerprint. Fingerprints are joined, and
around each common one the document's windows are compared with the item's, word for word.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerscope.llm.tables import read, stored

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WINDOW = 10
GRAM = 5


def words(text: Column) -> Column:
    """Letters and digits of ``text`` in runs, A-Z lower-cased; text beyond ASCII counts as letters."""
    lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(F.array_remove(F.split(lowered, SEPARATORS), ""), F.array().cast("array<string>"))


def grams(hashes: str, length: int) -> Column:
    """The hash of every run of ``length`` entries in the column of word hashes."""
    of = F.col(hashes)
    starts = F.sequence(F.lit(0), F.size(of) - length)
    return F.when(F.size(of) >= length, F.transform(
        starts, lambda i: F.xxhash64(F.lit(length), *[F.get(of, i + k) for k in range(length)]))) \
        .otherwise(F.array().cast("array<long>"))


def winnowed(grams_column: str) -> Column:
    """The least gram hash of every window of :data:`WINDOW` words."""
    of, width = F.col(grams_column), WINDOW - GRAM + 1
    return F.when(F.size(of) >= width, F.array_distinct(F.transform(
        F.sequence(F.lit(0), F.size(of) - width), lambda i: F.least(*[F.get(of, i + k) for k in range(width)])))) \
        .otherwise(F.array().cast("array<long>"))


def with_grams(texts: DataFrame, short: list[int]) -> DataFrame:
    """``texts`` with ``words``, their hashes, 5-gram hashes and those of the lengths in ``short``."""
    return (texts.withColumn("words", words(F.col("text")))
            .withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
            .withColumn("grams", grams("hashes", GRAM))
            .withColumns({f"short_{m}": grams("hashes", m) for m in short}))


def places_near(grams_column: str, width: int, span: int) -> Column:
    """Where runs of ``span`` words begin that hold one of ``marks`` among their ``width`` gram hashes."""
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - span, F.lit(0)))
    marked = F.filter(starts, lambda i: F.arrays_overlap(F.slice(grams_column, i + 1, width), F.col("marks")))
    return F.transform(marked, lambda i: F.struct(i.alias("start"), F.lit(span).alias("span")))


def item_windows(benchmark: DataFrame) -> DataFrame:
    """``window, length, items``: each run of ten words, or whole shorter item, and the items it occurs in."""
    items = (benchmark.select(F.col("item_id").cast("string").alias("item_id"), words(F.col("text")).alias("words"))
             .where(F.size("words") > 0).withColumn("length", F.least(F.size("words"), F.lit(WINDOW))))
    starts = items.withColumn("start", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("length") + 1)))
    return (starts.groupBy(F.array_join(F.slice("words", F.col("start"), F.col("length")), " ").alias("window"), "length")
            .agg(F.collect_set("item_id").alias("items")))


def benchmark_hits(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per row of ``docs`` (``doc_id, text``): ``n_words``, ``n_hit`` and the sorted ``items`` found in it.

    ``text_hash`` tells rows apart that share a doc_id. A null or wordless text has no words and no
    hits; items without words match nothing; an item_id that repeats counts once.
    """
    windows = stored(item_windows(benchmark), "decontaminate/windows")
    short = sorted(r.length for r in windows.where(F.col("length") < WINDOW).select("length").distinct().collect())
    own = winnowed("grams")
    for m in short:
        own = F.when(F.col("length") == m, F.col(f"short_{m}")).otherwise(own)
    known = stored(with_grams(windows.withColumnRenamed("window", "text"), short)
                   .select(F.explode(own).alias("known")).distinct(), "decontaminate/fingerprints")

    keyed = docs.select("doc_id", "text", F.xxhash64(F.lit("text"), "text").alias("text_hash"))
    prints = F.concat(winnowed("grams"), *[F.col(f"short_{m}") for m in short])
    marked = (with_grams(keyed.withColumn("row", F.monotonically_increasing_id()), short)
              .select("doc_id", "text_hash", "row", F.size("words").alias("n_words"), F.explode_outer(prints).alias("print"))
              .join(known, F.col("print") == F.col("known"), "left")
              .groupBy("row").agg(F.first("doc_id").alias("doc_id"), F.first("text_hash").alias("text_hash"),
                                  F.first("n_words").cast("long").alias("n_words"), F.collect_set("known").alias("marks")))
    marked = stored(marked.drop("row"), "decontaminate/marked")

    suspects = (marked.where(F.size("marks") > 0).groupBy("doc_id", "text_hash").agg(F.first("marks").alias("marks"))
                .select(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"), "marks"))
    same = keyed.doc_id.eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash"))
    places = F.concat(places_near("grams", WINDOW - GRAM + 1, WINDOW), *[places_near(f"short_{m}", 1, m) for m in short])
    found = (with_grams(keyed.join(suspects, same).dropDuplicates(["doc_id", "text_hash"]), short)
             # An inner explode would have Spark test the computed places first, and compute them twice.
             .select("doc_id", "text_hash", "words", F.explode_outer(places).alias("at"))
             .select("doc_id", "text_hash", "at", F.array_join(F.slice("words", F.col("at.start") + 1, F.col("at.span")), " ").alias("window"))
             .join(windows, "window").where(F.col("at.span") == F.col("length"))
             .groupBy(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"))
             .agg(F.size(F.array_distinct(F.flatten(F.collect_list(
                 F.expr("sequence(at.start, at.start + at.span - 1)"))))).cast("long").alias("n_hit"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items")))
    return (marked.drop("marks").join(found, marked.doc_id.eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash")), "left")
            .select("doc_id", "text_hash", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and of which items."""
    hits = benchmark_hits(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    return hits.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                       F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                       (F.col("n_hit") > 0).alias("contaminated"))


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that hold a benchmark passage."""
    leaked = (benchmark_hits(docs, benchmark).where("n_hit > 0")
              .select(F.col("doc_id").alias("__id"), F.col("text_hash").alias("__hash")).distinct())
    return docs.join(leaked, F.col("doc_id").eqNullSafe(F.col("__id"))
                     & (F.xxhash64(F.lit("text"), "text") == F.col("__hash")), "left_anti")
