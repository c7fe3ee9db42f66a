"""Headed CSV extracts, the form in which a purchasing system delivers its tables.

A table is a folder of CSV files. Columns are found by the names in each file's header, so files may
order them differently and hold further ones. A record that does not fit, by its number of fields or by a
value that is not of the column's type, is set aside with its text.
"""

from __future__ import annotations

from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from procurespark.plans.publish import CSV_OPTIONS, published
from procurespark.schemas import TableSpec

RECORD = "__record"
DAMAGED = "TableName string, File string, Record string"


def files_by_header(spark: SparkSession, folder: str) -> dict[tuple[str, ...], list[str]]:
    """The files of a folder by their header. Only first lines are read, many files at a time."""
    header = lambda file: tuple(spark.read.options(**CSV_OPTIONS).option("multiLine", "true").csv(file).columns)
    files = sorted(spark.read.text(folder).inputFiles())
    found = defaultdict(list)
    with ThreadPoolExecutor(16) as pool:
        for file, columns in zip(files, pool.map(header, files)):
            found[columns].append(file)
    return found


def _parsed(spark: SparkSession, spec: TableSpec, header: tuple[str, ...], files: list[str]) -> DataFrame:
    """The records of files with one header: the table's columns and, where a record does not fit, its text."""
    file = F.col("_metadata.file_path").alias("File")
    if len(set(header)) < len(header) or not set(spec.columns) <= set(header):
        lines = spark.read.text(files)
        return lines.select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in spec.raw), F.col("value").alias(RECORD), file)
    types = {f.name: f.dataType for f in spec.raw}
    schema = T.StructType([T.StructField(c, types.get(c, T.StringType())) for c in header] + [T.StructField(RECORD, T.StringType())])
    rows = spark.read.schema(schema).options(**CSV_OPTIONS).options(
        multiLine="true", mode="PERMISSIVE", columnNameOfCorruptRecord=RECORD).csv(files)
    return rows.select(*spec.columns, RECORD, file)


def read_extract(spark: SparkSession, folder: str, spec: TableSpec, out: str) -> tuple[DataFrame, DataFrame]:
    """The table in ``folder``, and its damaged records (TableName, File, Record).

    Records are parsed once and published under ``out``; a record is in exactly one of the two results. Files without one
    of the table's columns are set aside line by line. An empty field is null.
    """
    groups = files_by_header(spark, folder)
    parts = [_parsed(spark, spec, header, files) for header, files in groups.items()]
    if not parts:
        return spark.createDataFrame([], spec.raw), spark.createDataFrame([], DAMAGED)
    records = published(reduce(DataFrame.unionByName, parts), out)
    damaged = records.where(F.col(RECORD).isNotNull()).select(F.lit(spec.name).alias("TableName"), "File", F.col(RECORD).alias("Record"))
    return records.where(F.col(RECORD).isNull()).select(*spec.columns), damaged
