"""Readers for the raw extract tables.

Each table lives in ``<tables_dir>/<name>.parquet``. The reader applies the
declared schema, so only the columns a plan needs are read from Parquet and
filters reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from procurespark.schemas import PO_CHANGES_RAW, TABLES, VENDOR_LOADS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    others = {"po_changes": PO_CHANGES_RAW, "vendor_loads": VENDOR_LOADS.raw}
    schema = others[name] if name in others else TABLES[name].raw
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))


def read_all_raw(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The five raw tables of the procure-to-pay extract, by name."""
    return {name: read_raw(spark, tables_dir, name) for name in TABLES}
