"""Publishing datasets whole or not at all, and the readers that go with it.

A dataset lives in a folder. Each attempt to write it goes to a new
sub-folder ``attempt-<id>`` (never over existing files); once Spark's job
commit has moved every task's output into place, one commit record naming
that attempt is appended to ``_published``. Readers follow the commit record
only, so the remains of a stopped attempt are never read, and a rerun writes
a new attempt instead of deleting anything.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMIT_SCHEMA = "attempt string"


def read_if_exists(read: Callable[[], DataFrame]) -> DataFrame | None:
    """The frame that ``read`` gives, or None when its path does not exist. Any other failure is raised."""
    try:
        return read()
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def new_attempt(path: str) -> str:
    return f"{path.rstrip('/')}/attempt-{uuid.uuid4().hex}"


def _commit(spark: SparkSession, path: str, attempt: str) -> None:
    spark.createDataFrame([(attempt,)], COMMIT_SCHEMA).coalesce(1).write.mode("append").json(
        f"{path.rstrip('/')}/_published")


def published_attempt(spark: SparkSession, path: str) -> str | None:
    """The committed attempt folder of a dataset, or None when none has been committed."""
    records = read_if_exists(lambda: spark.read.schema(COMMIT_SCHEMA).json(f"{path.rstrip('/')}/_published"))
    attempts = sorted(r.attempt for r in records.collect() if r.attempt) if records is not None else []
    return attempts[0] if attempts else None


def is_published(spark: SparkSession, path: str) -> bool:
    """Whether a write of ``path`` has been committed."""
    return published_attempt(spark, path) is not None


def read_published(spark: SparkSession, path: str, fmt: str = "parquet", schema=None) -> DataFrame:
    attempt = published_attempt(spark, path)
    if attempt is None:
        raise FileNotFoundError(f"no committed dataset at {path}")
    r = spark.read.format(fmt)
    if schema is not None:
        r = r.schema(schema)
    return r.load(attempt)


CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def publish_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write a dataset as Parquet in a new attempt folder and commit it; returns the attempt folder."""
    attempt = new_attempt(path)
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(attempt)
    _commit(df.sparkSession, path, attempt)
    return attempt


def published(df: DataFrame, path: str) -> DataFrame:
    """Publish a dataset and return it read back, so that later steps start from the stored rows."""
    publish_parquet(df, path)
    return read_published(df.sparkSession, path)


def publish_csv(df: DataFrame, path: str) -> None:
    """Write a dataset as headed CSV into a new folder: null as an empty field, dates as yyyy-MM-dd, RFC 4180 quoting."""
    df.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headed CSV folder with a declared schema; quoted fields may span lines."""
    return (
        spark.read.schema(schema).options(**CSV_OPTIONS).option("multiLine", "true")
        .option("enforceSchema", "false").option("mode", "FAILFAST").csv(path)
    )


def publish_json_object(df: DataFrame, path: str) -> str:
    """Write a one-row frame as a single JSON object, keeping null fields, and commit it."""
    attempt = new_attempt(path)
    df.coalesce(1).write.mode("errorifexists").option("ignoreNullFields", "false").json(attempt)
    _commit(df.sparkSession, path, attempt)
    return attempt


def read_json(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    r = spark.read
    if schema is not None:
        r = r.schema(schema)
    return r.option("multiLine", "true").json(path)


def balanced_file_key(df: DataFrame, key: str, spread_by: str, rows_per_file: int) -> DataFrame:
    """Add ``_file`` so that (key, _file) groups hold at most about ``rows_per_file`` rows.

    Rows are counted per key with a map-side-combined aggregate; a key with
    n rows is split into ceil(n / rows_per_file) groups by a hash of
    ``spread_by``. Repartitioning by (key, _file) then writes each key in
    several balanced files instead of sending a hot key to a single task.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    parts = F.greatest(F.ceil(F.col("_n") / F.lit(rows_per_file)), F.lit(1))
    return (
        df.join(counts, key, "left")
        .withColumn("_file", F.pmod(F.xxhash64(F.col(spread_by)), parts.cast("long")))
        .drop("_n")
    )
