"""Small helpers shared by the corpus operators: Arrow batches, stored tables and free column names."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

from procurespark.session import run_folder

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def bound_batches(df: DataFrame) -> None:
    """Let rows reach Python in batches of about 4 MB, unless the session has a setting of its own.

    Spark's own bound is 64 MB, which an executor and each of its Python workers hold
    several times over while they pass texts or n-gram sets on.
    """
    if df.sparkSession.conf.get(BATCH_BYTES, None) is None:
        df.sparkSession.conf.set(BATCH_BYTES, "4m")


def give_back() -> None:
    """Return freed memory to the system, where the C library can do that: workers live on after their tasks."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


_kept: dict = {}


def kept_for_stage(key: object = None, make: Callable[[], object] = lambda: None) -> object:
    """The result of ``make()``, which a worker keeps for the tasks of one stage and drops at the first task of another.

    Workers outlive stages, so what one stage looked up or learned would otherwise
    take memory from all later ones.
    """
    stage = TaskContext.get().stageId()
    if _kept.get("stage") != stage:
        _kept.clear()
        _kept["stage"] = stage
        give_back()
    if key not in _kept:
        _kept[key] = make()
    return _kept[key]


def map_columns(df: DataFrame, function: Callable[..., dict], schema: str, rows: int = 512) -> DataFrame:
    """Apply ``function(*columns)`` to pieces of at most ``rows`` rows of ``df``.

    Each column arrives as a Python list (null as ``None``); the function
    returns a dict of lists or arrays, one per field of ``schema``, of any common
    length.
    """
    fields: StructType = _parse_datatype_string(schema)
    arrow = to_arrow_schema(fields)
    bound_batches(df)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept_for_stage()
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                out = function(*(column.to_pylist() for column in batch.slice(start, rows).columns))
                yield pa.RecordBatch.from_pydict({name: out[name] for name in arrow.names}, schema=arrow)
            give_back()

    return df.mapInArrow(run, fields)


def stream_rows(df: DataFrame, function: Callable[[Iterator[dict]], Iterator[tuple]], schema: str, rows: int = 256) -> DataFrame:
    """Pass the rows of each partition, in order and one by one, to ``function``, which yields rows of ``schema``.

    The function sees a whole partition as one iterator, so it can follow groups of any
    length while it holds a single row.
    """
    fields: StructType = _parse_datatype_string(schema)
    arrow = to_arrow_schema(fields)
    bound_batches(df)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept_for_stage()
        source = (row for batch in batches for start in range(0, batch.num_rows, rows) for row in batch.slice(start, rows).to_pylist())
        results = function(source)
        while out := list(islice(results, rows)):
            yield pa.RecordBatch.from_arrays([pa.array(values, field.type) for values, field in zip(zip(*out), arrow)], schema=arrow)
        give_back()

    return df.mapInArrow(run, fields)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder in the shared working folder and read it back.

    Later plans start from the files, so the rows are computed once and the
    loss of an executor never repeats the work behind them.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores added until no column of ``df`` has that name (case ignored)."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted
