"""Reproducible shuffle into equal shards by a keyed permutation of global row numbers.

Rows get gapless numbers 0 to N-1, and a Feistel network maps these numbers
onto themselves. The permuted number gives the shard (remainder) and the slot in
it (quotient), so row counts of shards differ by at most one, and where row number
n lands can be computed without reading any data. Everything is built from Spark
expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from procurespark.llm.frames import free_name

ROUNDS = 6
# Steps of the cycle walk. The permuted domain exceeds the row count by less than its square root, so a step
# fails with a chance below 1 in sqrt(N); up to 4,096 rows this many steps always reach the end.
WALK = 64


def permuted(number: Column, total: Column, key: int) -> Column:
    """Map ``number`` in 0..total-1 one-to-one onto the same range.

    The Feistel network works on pairs (left, right) with left < a and
    right < b, where a * b is the smallest such product at or above ``total``. A value
    that lands outside the range goes through the network again (cycle
    walking), which keeps the map one-to-one.
    """
    a = F.ceil(F.sqrt(total)).cast("long")
    b = F.ceil(total / a).cast("long")

    def network(value: Column) -> Column:
        start = F.struct(F.floor(value / b).cast("long").alias("x"), F.pmod(value, b).alias("y"), a.alias("mx"), b.alias("my"))
        # One round adds a hash of the other half to this half and swaps the two.
        step = lambda s, r: F.struct(
            s["y"].alias("x"), F.pmod(s["x"] + F.pmod(F.xxhash64(F.lit(key), r, s["y"]), s["mx"]), s["mx"]).alias("y"),
            s["my"].alias("mx"), s["mx"].alias("my"))
        return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step, lambda s: s["x"] * s["my"] + s["y"])

    return F.aggregate(F.sequence(F.lit(1), F.lit(WALK)), network(number),
                       lambda value, _: F.when(value < total, value).otherwise(network(value)))


def numbered(df: DataFrame, order: list[str], number: str, total: str, buckets: int = 1024,
             within: tuple[str, ...] = ()) -> DataFrame:
    """Add gapless row numbers from 0 and the row count, without sorting the table as a whole.

    Rows are dealt by a hash of the ``order`` columns to ``buckets`` groups, numbered
    in each and shifted by the sizes of the groups before. Only the table of
    group sizes is brought together. Rows equal in all ``order`` columns are
    interchangeable. With ``within``, each combination of these columns, of which
    there may only be a bounded number, is numbered and counted for itself.
    """
    bucket, before, place = (free_name(df, n) for n in ("bucket", "before", "place"))
    dealt = df.withColumn(bucket, F.pmod(F.xxhash64(*order), F.lit(buckets)).cast("int"))
    sizes = dealt.groupBy(*within, bucket).agg(F.count(F.lit(1)).alias(place))
    up_to = Window.partitionBy(*within).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(*within).orderBy(bucket).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = sizes.select(*within, bucket, F.coalesce(F.sum(place).over(up_to), F.lit(0)).alias(before),
                           F.sum(place).over(everything).alias(total))
    in_bucket = F.row_number().over(Window.partitionBy(*within, bucket).orderBy(*order))
    return dealt.withColumn(place, in_bucket).join(F.broadcast(offsets), [*within, bucket]).withColumn(
        number, F.col(before) + F.col(place) - 1).drop(bucket, before, place)


def shard_rows(df: DataFrame, shards: int, order: list[str], key: int = 20_240_601) -> DataFrame:
    """Add ``shard`` (0 to shards-1) and ``slot`` (gapless from 0 in each shard) to every row.

    The same rows, order columns, key and number of shards give the same places
    whatever the partitioning. Nulls in the order columns are values like
    any other. An empty table gives an empty result. Existing columns named
    ``shard`` or ``slot`` are replaced.
    """
    base = df.drop("shard", "slot")
    number, total, place = (free_name(base, n) for n in ("number", "total", "permuted"))
    out = numbered(base, order, number, total).withColumn(place, permuted(F.col(number), F.col(total), key))
    return out.withColumns({
        "shard": F.pmod(F.col(place), F.lit(shards)).cast("int"),
        "slot": F.floor(F.col(place) / shards).cast("long"),
    }).drop(number, total, place)
