"""Places of rows in a sorted table, found without sorting it in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from procurespark.session import run_folder

PART, ROW, FIRST, BEFORE = "__part", "__row", "__first", "__before"


def with_positions(df: DataFrame, order: Sequence[Column | str], within: Sequence[str] = (), name: str = "Position",
                   total: str | None = None) -> DataFrame:
    """Add ``name``, the place of each row from 0 in the order of ``order``, and ``total``, the number of rows.

    With ``within``, each combination of these columns (null is a value) is counted
    for itself. The table is sorted in ranges that many tasks write at the same
    time; a place is the number of rows in earlier ranges plus the place in its
    own range. Only the table of range sizes is brought together. Rows equal
    in all of ``order`` get their places in any order.
    """
    spark, path = df.sparkSession, run_folder(df.sparkSession, "sorted-rows")
    keys = [*within, *order]
    df.repartitionByRange(*keys).sortWithinPartitions(*keys).select(
        "*", F.spark_partition_id().alias(PART), F.monotonically_increasing_id().alias(ROW)).write.parquet(path)
    rows = spark.read.parquet(path)

    sizes = rows.groupBy(*within, PART).agg(F.count(F.lit(1)).alias("n"), F.min(ROW).alias(FIRST))
    group = Window.partitionBy(*within)
    earlier = group.orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        *(F.col(c).alias(f"__{i}") for i, c in enumerate(within)), F.col(PART).alias("__range"), FIRST,
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias(BEFORE), *([F.sum("n").over(group).alias(total)] if total else []))
    same = F.col(PART) == F.col("__range")
    for i, c in enumerate(within):
        same &= F.col(c).eqNullSafe(F.col(f"__{i}"))
    return rows.join(offsets, same).select(
        *df.columns, (F.col(BEFORE) + F.col(ROW) - F.col(FIRST)).alias(name), *([total] if total else []))
