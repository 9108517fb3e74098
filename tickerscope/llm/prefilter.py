"""Leaving rows out of a join before they are shuffled, when most of them have no partner.

The keys of the smaller side set bits in a map of fixed size. The map is sent to every task whatever the
number of keys; with very many it lets more rows through, and the join that follows stays right.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the map: 8 MB in pieces of 32,768 bits.
BITS = 1 << 26


def may_match(df: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """``df`` with ``__may``: whether ``key`` may be among ``keys``, a table with one column. False is certain.

    A null key may match if the table holds a null.
    """
    place = lambda c: F.pmod(F.xxhash64(F.lit("bit"), c), F.lit(BITS)) + 1
    bit = place(F.col(keys.columns[0]))
    pieces = keys.groupBy(F.bitmap_bucket_number(bit).alias("__piece")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("__bits"))
    own = df.withColumn("__place", place(key))
    found = own.join(F.broadcast(pieces), F.bitmap_bucket_number("__place") == F.col("__piece"), "left")
    at = F.bitmap_bit_position("__place").cast("int")
    byte = F.conv(F.hex(F.substring("__bits", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.coalesce(byte.bitwiseAND(F.element_at(F.array(*[F.lit(1 << k) for k in range(8)]), at % 8 + 1)) != 0, F.lit(False))
    return found.withColumn("__may", is_set).drop("__place", "__piece", "__bits")


def possible_matches(df: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """The rows of ``df`` whose ``key`` may be among ``keys``."""
    return may_match(df, key, keys).where("__may").drop("__may")
