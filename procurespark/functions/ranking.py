"""Top-k selection with deterministic ties."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: list[Column], rank_col: str = "Rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with a 1-based rank.

    ``orderBy(...).limit(k)`` plans as TakeOrderedAndProject: every task keeps
    only its own best ``k`` rows, so at most ``k`` rows per task travel to the
    final merge, whatever the input size. The rank window then runs over those
    ``k`` rows only.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def largest_first(df: DataFrame, metric: str) -> DataFrame:
    """A small result sorted by ``metric``, largest first and nulls last; ties follow the text columns."""
    names = [name for name, kind in df.dtypes if kind == "string"]
    return df.orderBy(F.col(metric).desc_nulls_last(), *names)
