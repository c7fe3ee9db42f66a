"""Join helpers that keep hot and null keys from landing in a single task.

Spark sends every row with the same join key to the same reducer. Two cases
matter here:

* **Null keys.** A null key never matches, yet a shuffled join still hashes
  all null-key rows to one partition. ``left_join_spread`` gives each such row
  a private key built from a column that varies per row, so those rows spread
  over all partitions and, as before, match nothing.
* **Hot keys.** One vendor can hold a large share of all orders. A shuffled
  left outer join lets adaptive execution split the oversized left partition
  (``spark.sql.adaptive.skewJoin.enabled``), and when the right side is small
  enough, adaptive execution turns the join into a broadcast hash join with no
  shuffle of the left side at all. Spark makes that choice from measured sizes
  (``spark.sql.adaptive.autoBroadcastJoinThreshold``), so the broadcast always
  sits behind a size check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Prefix of the private keys given to null-key rows. Real keys are stripped
# identifiers and never start with a NUL character.
PRIVATE_KEY_PREFIX = "\u0000"


def spread_key(key: Column, spread_by: Column) -> Column:
    """The key itself, or a private per-row key when it is null."""
    return F.coalesce(key, F.concat(F.lit(PRIVATE_KEY_PREFIX), spread_by.cast("string")))


def left_join_spread(
    left: DataFrame,
    right: DataFrame,
    key: str,
    spread_by: str,
    right_key: str | None = None,
) -> DataFrame:
    """Left outer equi-join on ``key`` where null keys match nothing and do not pile up.

    ``right`` must carry ``right_key`` (default ``key``) and the columns to add;
    its key column is dropped from the result.
    """
    rk = right_key or key
    tmp = "__join_key"
    lhs = left.withColumn(tmp, spread_key(F.col(key), F.col(spread_by)))
    rhs = right.withColumnRenamed(rk, tmp).where(F.col(tmp).isNotNull())
    return lhs.join(rhs, tmp, "left").drop(tmp)


def attach_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Make the values of a one-row aggregate available on every row.

    The right side is a global aggregate, so it has exactly one row whatever
    the input size; broadcasting it is always safe.
    """
    return df.crossJoin(F.broadcast(one_row))


def join_as_of(left: DataFrame, versions: DataFrame, key: str, day: str, since: str, spread_by: str) -> DataFrame:
    """Each left row with the version of its key that was the newest on its ``day``; nulls where there was none yet.

    ``versions`` has one row per key and ``since`` (a date). A version holds until the
    next one starts. It is listed once for every month in which it holds, so both sides meet on key and
    month: an order is compared with the few versions of its month, however long the history, and a key with
    very many rows is spread over the months. Left rows with a null key or day match nothing.
    """
    month, start, until, end = "__month", "__since", "__until", "__end"
    newest = left.agg(F.trunc(F.max(day), "MM").alias(end))
    after = F.lead(start).over(Window.partitionBy(key).orderBy(start))
    spans = attach_scalars(versions.withColumnRenamed(since, start).where(F.col(key).isNotNull()).withColumn(until, after), newest)
    first, last = F.trunc(start, "MM"), F.coalesce(F.least(F.trunc(F.date_sub(until, 1), "MM"), end), end)
    months = F.when(first <= last, F.sequence(first, last, F.expr("INTERVAL 1 MONTH")))
    spans = spans.withColumn(month, F.explode(months)).drop(end).withColumnRenamed(key, "__key")
    rows = left.withColumns({"__left_key": spread_key(F.col(key), F.col(spread_by)), "__left_month": F.trunc(day, "MM")})
    held = (F.col("__left_key") == F.col("__key")) & (F.col("__left_month") == F.col(month)) & (F.col(day) >= F.col(start)) & (
        F.col(until).isNull() | (F.col(day) < F.col(until)))
    return rows.join(spans, held, "left").drop("__left_key", "__left_month", "__key", month, start, until)
