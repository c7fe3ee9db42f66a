"""Data-integrity reports: broken links between tables and late arrival of rows in the extract."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurespark.functions.expressions import strip_ws
from procurespark.functions.joins import left_join_spread
from procurespark.functions.sqltext import strip_sql
from procurespark.operators.changes import distinct_changes

# Links between the tables: name, child table, child key, parent table, parent key, and a
# per-row column of the child used to spread null keys.
LINKS = [
    ("order_vendor", "purchase_orders", "VendorID", "vendor_master", "VendorID", "POID"),
    ("receipt_order", "goods_receipts", "POID", "purchase_orders", "POID", "GRID"),
    ("invoice_order", "invoices", "POID", "purchase_orders", "POID", "InvoiceID"),
    ("invoice_receipt", "invoices", "GRID", "goods_receipts", "GRID", "InvoiceID"),
    ("payment_invoice", "payments", "InvoiceID", "invoices", "InvoiceID", "PaymentID"),
    ("change_order", "po_changes", "POID", "purchase_orders", "POID", "ChangeSeq"),
]

# Document date of each table whose arrival lag is reported.
DOCUMENT_DATES = [
    ("purchase_orders", "PODate"),
    ("goods_receipts", "ReceivedDate"),
    ("invoices", "InvoiceDate"),
    ("payments", "PaymentDate"),
]


def _tables(cleaned: dict[str, DataFrame], changes: DataFrame) -> dict[str, DataFrame]:
    return {**cleaned, "po_changes": distinct_changes(changes)}


def _flagged(tables: dict[str, DataFrame], link: tuple) -> DataFrame:
    """Child rows of one link with a flag telling whether the key found a parent."""
    name, child, key, parent, pkey, spread = link
    parents = (
        tables[parent].select(strip_ws(pkey).alias("_pk")).where(F.col("_pk").isNotNull())
        .distinct().withColumn("_found", F.lit(True))
    )
    rows = tables[child].withColumn("_k", strip_ws(key))
    return left_join_spread(rows, parents, "_k", spread_by=spread, right_key="_pk")


def checked_links(cleaned: dict[str, DataFrame], changes: DataFrame) -> DataFrame:
    """One row per link and child row: ``LinkOrder`` and ``NullKey``, and for orphans ``Key`` and ``Row``, the child row as JSON.

    Meant to be stored, so that each link is joined once for the counts and the orphans.
    """
    tables = _tables(cleaned, changes)
    parts = []
    for i, link in enumerate(LINKS):
        orphan = F.col("_k").isNotNull() & F.col("_found").isNull()
        parts.append(_flagged(tables, link).select(
            F.lit(i + 1).cast("int").alias("LinkOrder"), F.col("_k").isNull().alias("NullKey"), F.when(orphan, F.col("_k")).alias("Key"),
            F.when(orphan, F.to_json(F.struct(*tables[link[1]].columns))).alias("Row")))
    return reduce(DataFrame.unionByName, parts)


def _link_names(df: DataFrame) -> DataFrame:
    return F.broadcast(df.sparkSession.createDataFrame([(i + 1, link[0]) for i, link in enumerate(LINKS)], "LinkOrder int, Link string"))


def orphan_report(checked: DataFrame) -> DataFrame:
    """Per link of ``checked_links``: child rows, null keys and non-null keys that match no parent key."""
    counts = checked.groupBy("LinkOrder").agg(
        F.count(F.lit(1)).alias("ChildRows"), F.count_if("NullKey").alias("NullKeys"), F.count("Key").alias("Orphans"))
    number = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return _link_names(checked).join(counts, "LinkOrder", "left").select("LinkOrder", "Link", *map(number, ["ChildRows", "NullKeys", "Orphans"])).orderBy("LinkOrder")


def orphan_rows(checked: DataFrame) -> DataFrame:
    """Every orphan child row of ``checked_links`` with its link name, key and the row as JSON, for quarantine."""
    return checked.where("Key IS NOT NULL").join(_link_names(checked), "LinkOrder").select("Link", "Key", "Row")


def late_arrival_report(cleaned: dict[str, DataFrame], late_after_days: int = 7) -> DataFrame:
    """Per table and load month: rows, rows loaded over a week after their document date, largest lag.

    The input is the cleaned tables: exact repeats are already removed and
    document dates already parsed.
    """
    parts = []
    for table, date_col in DOCUMENT_DATES:
        t = cleaned[table].where(F.col(date_col).isNotNull()).select(
            F.trunc(F.to_date("LoadedAt"), "month").alias("LoadMonth"),
            F.datediff(F.to_date("LoadedAt"), F.col(date_col)).alias("_lag"),
        )
        parts.append(
            t.groupBy("LoadMonth").agg(
                F.count(F.lit(1)).alias("Rows"),
                F.count_if(F.col("_lag") > late_after_days).alias("LateRows"),
                F.max("_lag").alias("MaxLagDays"),
            ).select(F.lit(table).alias("TableName"), "LoadMonth", "Rows", "LateRows", "MaxLagDays")
        )
    return reduce(DataFrame.unionByName, parts)


# Reference SQL over the cleaned tables and the raw change feed.
def _orphan_sql(i: int, link: tuple) -> str:
    name, child, key, parent, pkey, _ = link
    child_rel = f"(SELECT DISTINCT * FROM po_changes)" if child == "po_changes" else f"clean_{child}"
    k = strip_sql(f"c.{key}")
    return f"""
SELECT {i}::INTEGER AS LinkOrder, '{name}' AS Link, count(*)::BIGINT AS ChildRows,
       count_if(coalesce({k} IS NULL, false))::BIGINT AS NullKeys,
       count_if(coalesce({k} IS NOT NULL AND {k} NOT IN (SELECT {strip_sql(pkey)} FROM clean_{parent}
                                                   WHERE {pkey} IS NOT NULL), false))::BIGINT AS Orphans
FROM {child_rel} c"""


ORPHAN_REPORT_SQL = "\nUNION ALL".join(_orphan_sql(i + 1, link) for i, link in enumerate(LINKS))

LATE_ARRIVAL_REPORT_SQL = "\nUNION ALL".join(f"""
SELECT '{table}' AS TableName, date_trunc('month', LoadedAt)::DATE AS LoadMonth, count(*)::BIGINT AS Rows,
       count_if(coalesce(date_diff('day', {date_col}, LoadedAt::DATE) > 7, false))::BIGINT AS LateRows,
       max(date_diff('day', {date_col}, LoadedAt::DATE))::INTEGER AS MaxLagDays
FROM clean_{table} WHERE {date_col} IS NOT NULL GROUP BY 2""" for table, date_col in DOCUMENT_DATES)
