"""A blocked Bloom filter as a small table: tells most keys that are not in a set, whatever the set's size.

A key sets one bit in each of the eight 64-bit words of one block. The number of
blocks is fixed, so the filter can always be broadcast (2 MB); with more keys it
only passes more false hits, which a join with the real keys removes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = 8
BLOCKS = 1 << 15


def _block(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BLOCKS)).cast("int")


def _bits(key: Column) -> list[Column]:
    """For each word of the key's block, the word with the key's bit set."""
    h = F.xxhash64(key, F.lit("bits"))
    return [
        F.call_function("shiftleft", F.lit(1).cast("bigint"), F.shiftrightunsigned(h, 6 * i).bitwiseAND(F.lit(63)).cast("int"))
        for i in range(WORDS)
    ]


def bloom_filter(keys: DataFrame, key: str) -> DataFrame:
    """Blocks of the filter that hold at least one key: ``block`` and ``w0`` to ``w7``."""
    bits = [b.alias(f"w{i}") for i, b in enumerate(_bits(F.col(key)))]
    return (
        keys.where(F.col(key).isNotNull())
        .select(_block(F.col(key)).alias("block"), *bits)
        .groupBy("block")
        .agg(*[F.bit_or(f"w{i}").alias(f"w{i}") for i in range(WORDS)])
    )


def possible_hits(keys: DataFrame, key: str, bloom: DataFrame) -> DataFrame:
    """Rows of ``keys`` whose key may be in the filter; none that is in it is lost."""
    passes = F.lit(True)
    for i, b in enumerate(_bits(F.col(key))):
        passes = passes & (F.col(f"bloom.w{i}").bitwiseAND(b) != 0)
    probe = keys.alias("keys")
    return probe.join(F.broadcast(bloom.alias("bloom")), (_block(F.col(key)) == F.col("bloom.block")) & passes).select("keys.*")
