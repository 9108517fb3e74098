"""Putting documents into shards along a Hilbert curve through their metadata.

Each dimension is cut at its quantiles, the cell of a document gets its place on the curve, and
the rows in curve order are cut into runs. Neighbours on the curve are alike in every dimension,
so a filter on any of them skips most shards by their minimum and maximum.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerscope.llm.tables import read, stored

BITS = 5
SHARDS = 16
DIMENSIONS = ("source", "lang", "n_chars")


def ordinal(df: DataFrame, name: str) -> Column:
    """A number that sorts as the column does: text by its first seven bytes; null lowest."""
    if dict(df.dtypes)[name] == "string":
        prefix = F.rpad(F.hex(F.substring(F.encode(F.col(name), "UTF-8"), 1, 7)), 14, "0")
        number = F.conv(prefix, 16, 10).cast("double")
    else:
        number = F.col(name).cast("double")
    return F.coalesce(number, F.lit(-1e300))


def cuts_below(number: Column, cuts: list[float]) -> Column:
    return F.size(F.filter(F.array(*[F.lit(c) for c in sorted(set(cuts))]).cast("array<double>"), lambda c: c < number))


def with_hilbert_index(cells: DataFrame, names: list[str], bits: int) -> DataFrame:
    """``cells`` with ``curve``, the place on the Hilbert curve of the cell at coordinates ``names``.

    From the highest bit down, the coordinates are mirrored and exchanged into the frame of the
    subcube that holds the cell; the Gray code of the result, its bits interleaved, is the place.
    """
    axes = [f"axis_{i}" for i in range(len(names))]
    out = cells.select("*", *[F.col(n).cast("int").alias(a) for n, a in zip(names, axes)])
    first, last = F.col(axes[0]), F.col(axes[-1])
    for b in range(bits - 1, 0, -1):
        below = (1 << b) - 1
        for axis in axes:
            here = F.col(axis)
            out = out.withColumn("upper", here.bitwiseAND(1 << b) != 0)
            out = out.withColumn("change", F.when(F.col("upper"), F.lit(below))
                                 .otherwise(first.bitwiseXOR(here).bitwiseAND(below)))
            if axis != axes[0]:
                out = out.withColumn(axis, F.when(F.col("upper"), here).otherwise(here.bitwiseXOR(F.col("change"))))
            elif axis == axes[0]:
                out = out.withColumn("change", F.when(F.col("upper"), F.col("change")).otherwise(0))
            out = out.withColumn(axes[0], first.bitwiseXOR(F.col("change")))
    for before, axis in zip(axes, axes[1:]):
        out = out.withColumn(axis, F.col(axis).bitwiseXOR(F.col(before)))
    flips = F.lit(0)
    for b in range(1, bits):
        flips = flips.bitwiseXOR(F.when(last.bitwiseAND(1 << b) != 0, (1 << b) - 1).otherwise(0))
    out = out.withColumn("flips", flips)
    place = F.lit(0).cast("long")
    for k, (b, axis) in enumerate((b, axis) for b in range(bits - 1, -1, -1) for axis in axes):
        bit = F.shiftright(F.col(axis).bitwiseXOR(F.col("flips")), b).bitwiseAND(1).cast("long")
        place = place + F.shiftleft(bit, len(axes) * bits - 1 - k)
    return out.withColumn("curve", place).drop(*axes, "upper", "change", "flips")


def curve_sharded(docs: DataFrame, dimensions: tuple[str, ...] = DIMENSIONS, shards: int = SHARDS,
                  bits: int = BITS) -> DataFrame:
    """``docs`` with ``shard`` and ``slot``, its place in the shard from 0; shard sizes differ by a row at most.

    Rows in one cell follow each other by a hash of ``doc_id``, in about the square root of all
    rows' number of buckets, so that no window holds more than a small part of a common cell.
    A null in a dimension sorts below every value; repeated rows get slots of their own; columns of these
    two names are replaced.
    """
    numbers = [ordinal(docs, d) for d in dimensions]
    cuts = [i / (1 << bits) for i in range(1, 1 << bits)]
    total, *bounds = docs.agg(F.count("*"), *[F.percentile_approx(n, cuts, 10_000) for n in numbers]).first()
    buckets = max(1, math.isqrt(total))
    names = [f"__cell_{i}" for i in range(len(dimensions))]
    above = [cuts_below(n, own or []) for n, own in zip(numbers, bounds)]
    rows = docs.select("*", *[a.alias(n) for a, n in zip(above, names)],
                       F.pmod(F.xxhash64(F.lit("slot"), "doc_id"), F.lit(buckets)).alias("__bucket"))

    counts = rows.groupBy(*names, "__bucket").agg(F.count("*").alias("rows"))
    cells = with_hilbert_index(counts.groupBy(*names).agg(F.sum("rows").alias("rows")), names, bits)
    before = lambda w: F.coalesce(F.sum("rows").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    cells = cells.select(*names, before(Window.orderBy("curve")).alias("cell_start"))
    starts = (counts.withColumn("in_cell", before(Window.partitionBy(*names).orderBy("__bucket")))
              .join(cells, names).select(*names, "__bucket", (F.col("cell_start") + F.col("in_cell")).alias("__start")))

    order = Window.partitionBy(*names, "__bucket").orderBy(F.xxhash64("doc_id"), "doc_id")
    rank = F.col("__start") + F.row_number().over(order) - 1
    shard = F.expr(f"__rank * {shards} div {max(total, 1)}")
    first = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return (rows.join(starts, [*names, "__bucket"]).withColumn("__rank", rank)
            .withColumn("shard", shard.cast("int")).withColumn("slot", F.col("__rank") - first)
            .select(*[c for c in docs.columns if c not in ("shard", "slot")], "shard", "slot"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document, with its size in bytes and the checksum of its text.

    A null text has no bytes: size 1 and the checksum of empty text.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read(spark, folder, "documents").select(
        "doc_id", "source", "lang", "n_chars", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"))
    return curve_sharded(stored(docs, "sharding/documents")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
