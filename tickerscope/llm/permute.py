"""A pseudorandom order of the numbers below n, computed one number at a time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ROUNDS = 16


def permuted(x: Column, n: Column, seed: Column, rounds: int = ROUNDS) -> Column:
    """Where the number ``x`` in ``[0, n)`` goes in the permutation of ``[0, n)`` chosen by ``seed``.

    Each round pairs every number with its mirror image about a random point and swaps the
    pair or not by a hash of the pair, so every round, and hence the whole, is one-to-one.
    """
    def swap_or_not(at: Column, step: Column) -> Column:
        mirrored = F.pmod(F.pmod(F.xxhash64(seed, step), n) - at, n)
        swap = F.xxhash64(seed, step, F.greatest(at, mirrored)).bitwiseAND(1) == 1
        return F.when(swap, mirrored).otherwise(at)

    return F.aggregate(F.sequence(F.lit(1), F.lit(rounds)), x.cast("long"), swap_or_not)
