"""A pseudorandom permutation of row numbers that any task can compute on its own."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An even number, so that the digits end in the order in which they started.
ROUNDS = 4
# Steps outside the range before the walk gives up. At most one in sqrt(size)
# numbers lies outside, so even one long walk is practically impossible.
MAX_WALK = 64


def _feistel(index: Column, high: Column, low: Column, key: Column) -> Column:
    """Permute 0 .. high * low - 1: two digits in mixed base, each shifted in turn by a hash of the other.

    The rounds run as a fold, since written out they would repeat each other's expressions.
    """
    digits = F.struct(F.pmod(index, low).alias("a"), low.alias("size_a"), F.floor(index / low).cast("long").alias("b"), high.alias("size_b"))

    def shifted(d: Column, r: Column) -> Column:
        a = F.pmod(d["a"] + F.pmod(F.xxhash64(d["b"], key, r), d["size_a"]), d["size_a"])
        return F.struct(d["b"].alias("a"), d["size_b"].alias("size_a"), a.alias("b"), d["size_a"].alias("size_b"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), digits, shifted, lambda d: d["b"] * d["size_a"] + d["a"])


def permuted(index: Column, size: Column, key: Column) -> Column:
    """Where ``index`` (long, 0 to size - 1) goes under the permutation of 0 .. size - 1 named by ``key``.

    A Feistel network permutes a slightly larger range; a result outside the
    wanted range is permuted again until it falls inside (cycle walking), which
    keeps the mapping one to one.
    """
    high = F.ceil(F.sqrt(size.cast("double"))).cast("long")
    low = F.ceil(size / high).cast("long")
    steps = F.sequence(F.lit(1), F.lit(MAX_WALK))

    def walked(start: Column) -> Column:
        return F.aggregate(steps, start, lambda at, _: F.when(at < size, at).otherwise(_feistel(at, high, low, key)))

    # Through an array of one element, so that the first step is computed once.
    first = F.array(_feistel(index, high, low, key))
    return F.get(F.transform(first, lambda at: F.when(at < size, at).otherwise(walked(at))), F.lit(0))
