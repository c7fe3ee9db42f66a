"""A one-array Bloom filter of fixed size, built by aggregation and safe to broadcast.

The filter holds ``bits`` positions in words of 64. A key sets two positions,
both taken from its 64-bit hash. The filter never grows with the data: when
more keys come than it was sized for, more rows pass as "possible" and take the
exact path behind it, so results stay the same.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procurespark.llm.frames import free_name

DEFAULT_BITS = 1 << 25


def positions(key_hash: Column, bits: int) -> Column:
    """The two positions of a key, as an array of longs."""
    return F.array(F.pmod(key_hash, F.lit(bits)), F.pmod(F.shiftrightunsigned(key_hash, 27), F.lit(bits)))


def _words(positions_df: DataFrame) -> DataFrame:
    """Pack rows of ``position`` into (word, mask): at most one row per 64 positions."""
    mask = F.expr("shiftleft(1L, CAST(position % 64 AS INT))")
    return positions_df.groupBy(F.expr("position div 64").alias("word")).agg(F.bit_or(mask).alias("mask"))


def filter_of(hashes: DataFrame, column: str, bits: int = DEFAULT_BITS) -> DataFrame:
    """The filter that holds every hash in ``column``."""
    return _words(hashes.select(F.explode(positions(F.col(column), bits)).alias("position")))


def repeated_filter_of(hashes: DataFrame, column: str, bits: int = DEFAULT_BITS) -> DataFrame:
    """The filter of the positions that two rows or more have set.

    A hash that occurs twice has set each of its positions twice, so it is
    always held; a hash that occurs once is held only by chance.
    """
    hit = hashes.select(F.explode(positions(F.col(column), bits)).alias("position"))
    return _words(hit.groupBy("position").agg(F.count(F.lit(1)).alias("hits")).where("hits > 1").select("position"))


def with_possible(df: DataFrame, key_hash: Column, words: DataFrame, flag: str, bits: int = DEFAULT_BITS) -> DataFrame:
    """Add boolean ``flag``: whether the filter may hold the key. Rows stay in place; nothing of ``df`` shuffles.

    The broadcast side has at most ``bits / 64`` rows of 16 bytes.
    """
    spot = free_name(df, "spot")
    out = df.withColumn(spot, positions(key_hash, bits))
    for i in (0, 1):
        mask, word = free_name(out, f"mask{i}"), free_name(out, f"word{i}")
        side = words.select(F.col("word").alias(word), F.col("mask").alias(mask))
        out = out.join(F.broadcast(side), F.expr(f"`{spot}`[{i}] div 64") == F.col(word), "left").withColumn(
            mask, F.expr(f"coalesce(shiftrightunsigned(`{mask}`, CAST(`{spot}`[{i}] % 64 AS INT)) & 1L, 0L) = 1L")
        ).drop(word)
        flag_part = F.col(mask)
        out = out.withColumn(flag, flag_part if i == 0 else F.col(flag) & flag_part).drop(mask)
    return out.drop(spot)


def as_array(words: DataFrame, bits: int) -> np.ndarray:
    """The filter as an array of 64-bit words, for tasks in Python. Its size is ``bits / 8`` bytes."""
    array = np.zeros(bits // 64, dtype=np.uint64)
    rows = words.toArrow()
    array[rows["word"].to_numpy()] = rows["mask"].to_numpy().view(np.uint64)
    return array


def holds(array: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """For each unsigned 64-bit hash, whether the filter may hold it."""
    bits = np.uint64(len(array) * 64)
    # bits is a power of two, so the remainder of the signed and the unsigned value agree
    first, second = hashes % bits, (hashes >> np.uint64(27)) % bits
    test = lambda p: (array[p >> np.uint64(6)] >> (p & np.uint64(63))) & np.uint64(1)
    return (test(first) & test(second)).astype(bool)
