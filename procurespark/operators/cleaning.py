"""Cleaning of the raw extract tables, and the data-quality counts that go with it.

Cleaning follows a fixed order: exact repeats are removed first, on the raw
text, so rows that differ only in padding all survive; then every text
column is stripped of outer white space, date columns are parsed, and nulls
are filled (numbers with 0, descriptive text with a placeholder). Identifier
columns stay null so that a missing key never matches another missing key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from procurespark.functions.expressions import parse_ymd, strip_ws
from procurespark.functions.sqltext import date_sql, strip_sql
from procurespark.schemas import TABLES, TableSpec

UNKNOWN = "Unknown"


def dedup_rows(df: DataFrame, key: Column | None = None, key_name: str = "") -> DataFrame:
    """Drop rows equal in every column (one shuffle, combined map-side).

    With ``key``, rows are dealt out and sorted by it and carry it as column ``key_name``, so a join on it
    that follows needs neither a shuffle nor a sort of its own.
    """
    if key is None:
        return df.dropDuplicates()
    same_rows = Window.partitionBy(key_name, *df.columns).orderBy(key_name)
    first = df.repartition(key).withColumn(key_name, key).withColumn("__copy", F.row_number().over(same_rows)).where("__copy = 1")
    # Zero and negative zero are equal; like dropDuplicates, this returns zero for both.
    return first.withColumns({c: F.col(c) + 0.0 for c, kind in df.dtypes if kind == "double"}).drop("__copy")


def clean_columns(spec: TableSpec, unknown: str = UNKNOWN) -> list[Column]:
    """Projection that strips text, parses dates and fills nulls, in the raw column order."""
    out = []
    for f in spec.raw.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            c = strip_ws(c)
            if f.name in spec.dates:
                c = parse_ymd(c)
            elif f.name in spec.fill_unknown:
                c = F.coalesce(c, F.lit(unknown))
        elif f.name in spec.fill_zero:
            c = F.coalesce(c, F.lit(0).cast(f.dataType))
        out.append(c.alias(f.name))
    return out


def clean_table(raw: DataFrame, spec: TableSpec, unknown: str = UNKNOWN, join_key: str | None = None) -> DataFrame:
    """Deduplicate, strip, parse dates and fill nulls of one raw table.

    With ``join_key``, an identifier column, the rows come out dealt and sorted by it, ready for a join.
    """
    rows = raw.select(*spec.columns)
    if join_key is None:
        return dedup_rows(rows).select(*clean_columns(spec, unknown))
    key = "__join_id"
    cleaned = dict(zip(spec.columns, clean_columns(spec, unknown))) | {join_key: F.col(key).alias(join_key)}
    return dedup_rows(rows, strip_ws(join_key), key).select(*cleaned.values())


def clean_all(raw: dict[str, DataFrame], unknown: str = UNKNOWN, join_keys: dict[str, str] | None = None) -> dict[str, DataFrame]:
    """Clean each of the five raw tables; those named in ``join_keys`` come out ready for a join on that column."""
    return {name: clean_table(raw[name], TABLES[name], unknown, (join_keys or {}).get(name)) for name in TABLES}


def quality_report(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows read, exact repeats removed and null dates per date column of one raw table.

    One aggregation: the rows are grouped by their whole value (combined
    map-side, so repeated rows never travel more than once per task), then a
    single global aggregate counts raw rows, distinct rows and null dates.
    """
    cols = spec.columns
    distinct_rows = raw.select(*cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    aggs = [F.sum("_n").alias("RawRows"), F.count(F.lit(1)).alias("CleanRows")]
    aggs += [F.count_if(parse_ymd(strip_ws(F.col(d))).isNull()).alias(f"_null_{d}") for d in spec.dates]
    totals = distinct_rows.agg(*aggs)
    per_date = F.explode(F.array(*[
        F.struct(F.lit(d).alias("DateColumn"), F.col(f"_null_{d}").alias("NullDates")) for d in spec.dates
    ])).alias("_d")
    raw_rows = F.coalesce(F.col("RawRows"), F.lit(0))
    return totals.select("*", per_date).select(
        F.lit(spec.name).alias("TableName"),
        F.col("_d.DateColumn").alias("DateColumn"),
        raw_rows.cast("bigint").alias("RawRows"),
        F.lit(len(cols)).cast("int").alias("ColumnCount"),
        (raw_rows - F.col("CleanRows")).cast("bigint").alias("RepeatsRemoved"),
        F.col("CleanRows").cast("bigint").alias("CleanRows"),
        F.col("_d.NullDates").cast("bigint").alias("NullDates"),
    )


def raw_quality_report(raw: dict[str, DataFrame]) -> DataFrame:
    """Quality counts for every raw table and date column (nine rows)."""
    return reduce(DataFrame.unionByName, [quality_report(raw[n], TABLES[n]) for n in TABLES])


# Reference SQL of the cleaned tables, one SELECT per raw table.
def _s(c: str) -> str:
    return strip_sql(c)


def _u(c: str) -> str:
    return f"coalesce({strip_sql(c)}, 'Unknown')"


def _d(c: str) -> str:
    return date_sql(strip_sql(c))


CLEAN_VENDOR_MASTER_SQL = f"""
SELECT {_s('VendorID')} AS VendorID, {_u('VendorName')} AS VendorName, {_u('Country')} AS Country,
       {_u('Category')} AS Category, {_u('PaymentTerms')} AS PaymentTerms,
       coalesce(Rating, 0)::DOUBLE AS Rating, {_u('IsActive')} AS IsActive,
       {_u('ContactEmail')} AS ContactEmail, coalesce(CreditLimit, 0)::BIGINT AS CreditLimit,
       {_d('OnboardingDate')} AS OnboardingDate
FROM (SELECT DISTINCT * FROM vendor_master)
"""

CLEAN_PURCHASE_ORDERS_SQL = f"""
SELECT {_s('POID')} AS POID, {_s('VendorID')} AS VendorID, {_u('Material')} AS Material,
       {_u('Department')} AS Department, coalesce(Quantity, 0)::BIGINT AS Quantity,
       coalesce(UnitPrice, 0)::DOUBLE AS UnitPrice, coalesce(TotalAmount, 0)::DOUBLE AS TotalAmount,
       {_u('Currency')} AS Currency, {_d('PODate')} AS PODate, {_d('ExpectedDelivery')} AS ExpectedDelivery,
       {_s('POStatus')} AS POStatus, {_u('PlantCode')} AS PlantCode, {_s('PurchasingGroup')} AS PurchasingGroup,
       LoadedAt
FROM (SELECT DISTINCT * FROM purchase_orders)
"""

CLEAN_GOODS_RECEIPTS_SQL = f"""
SELECT {_s('GRID')} AS GRID, {_s('POID')} AS POID, {_s('VendorID')} AS VendorID,
       {_d('ReceivedDate')} AS ReceivedDate, {_d('ExpectedDate')} AS ExpectedDate,
       coalesce(ReceivedQuantity, 0)::BIGINT AS ReceivedQuantity,
       coalesce(OrderedQuantity, 0)::BIGINT AS OrderedQuantity,
       {_u('GRStatus')} AS GRStatus, {_u('StorageLocation')} AS StorageLocation,
       {_u('InspectionResult')} AS InspectionResult, LoadedAt
FROM (SELECT DISTINCT * FROM goods_receipts)
"""

CLEAN_INVOICES_SQL = f"""
SELECT {_s('InvoiceID')} AS InvoiceID, {_s('POID')} AS POID, {_s('GRID')} AS GRID, {_s('VendorID')} AS VendorID,
       {_d('InvoiceDate')} AS InvoiceDate, coalesce(InvoiceAmount, 0)::DOUBLE AS InvoiceAmount,
       coalesce(TaxAmount, 0)::DOUBLE AS TaxAmount, coalesce(TotalPayable, 0)::DOUBLE AS TotalPayable,
       {_u('Currency')} AS Currency, {_u('InvoiceStatus')} AS InvoiceStatus, {_d('DueDate')} AS DueDate,
       {_u('PaymentTerms')} AS PaymentTerms, {_s('DisputeNote')} AS DisputeNote, LoadedAt
FROM (SELECT DISTINCT * FROM invoices)
"""

CLEAN_PAYMENTS_SQL = f"""
SELECT {_s('PaymentID')} AS PaymentID, {_s('InvoiceID')} AS InvoiceID, {_s('VendorID')} AS VendorID,
       {_d('PaymentDate')} AS PaymentDate, {_d('DueDate')} AS DueDate,
       coalesce(AmountPaid, 0)::DOUBLE AS AmountPaid, coalesce(DiscountTaken, 0)::DOUBLE AS DiscountTaken,
       {_u('PaymentMethod')} AS PaymentMethod, {_u('BankAccount')} AS BankAccount,
       {_u('PaymentStatus')} AS PaymentStatus, {_u('CostCenter')} AS CostCenter, LoadedAt
FROM (SELECT DISTINCT * FROM payments)
"""

CLEAN_TABLES_SQL = {
    "vendor_master": CLEAN_VENDOR_MASTER_SQL,
    "purchase_orders": CLEAN_PURCHASE_ORDERS_SQL,
    "goods_receipts": CLEAN_GOODS_RECEIPTS_SQL,
    "invoices": CLEAN_INVOICES_SQL,
    "payments": CLEAN_PAYMENTS_SQL,
}


def _quality_sql(table: str, date_col: str, ncols: int) -> str:
    return f"""
SELECT '{table}' AS TableName, '{date_col}' AS DateColumn,
       (SELECT count(*) FROM {table})::BIGINT AS RawRows, {ncols}::INTEGER AS ColumnCount,
       ((SELECT count(*) FROM {table}) - (SELECT count(*) FROM clean_{table}))::BIGINT AS RepeatsRemoved,
       (SELECT count(*) FROM clean_{table})::BIGINT AS CleanRows,
       (SELECT count(*) FROM clean_{table} WHERE {date_col} IS NULL)::BIGINT AS NullDates"""


RAW_QUALITY_REPORT_SQL = "\nUNION ALL".join(
    _quality_sql(name, d, len(TABLES[name].columns)) for name in TABLES for d in TABLES[name].dates
)
