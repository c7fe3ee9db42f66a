"""Month-end accrual of goods that have been received but not invoiced."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurespark.functions.expressions import money


def received_not_invoiced(orders: DataFrame, receipts: DataFrame, invoices: DataFrame, first_month: str, last_month: str) -> DataFrame:
    """Open receipts per vendor and month end, from the month of ``first_month`` to that of ``last_month`` (dates).

    A receipt is open from its day until the day before its first invoice. Receipts of a vendor that open and close
    between the same month ends are added up first. Only these sums are then
    listed for each month end they span, so the number of rows never depends on receipts or days.
    """
    first, last = (F.last_day(F.lit(m).cast("date")) for m in (first_month, last_month))
    # An order may have several rows; the last loaded has the price, on ties the higher one.
    prices = orders.groupBy("POID").agg(F.max(F.struct("LoadedAt", "UnitPrice")).alias("o")).select("POID", "o.UnitPrice")
    billed = invoices.groupBy("GRID").agg(F.min(F.coalesce("InvoiceDate", F.to_date("LoadedAt"))).alias("Invoiced"))
    value = money(F.coalesce(F.col("ReceivedQuantity") * F.col("UnitPrice"), F.lit(0.0)))
    # The first month end on or after the receipt, and the last one before the invoice.
    opened = F.greatest(F.last_day("ReceivedDate"), first)
    closed = F.least(F.date_sub(F.trunc("Invoiced", "MM"), 1), last)
    open_receipts = (
        receipts.where("ReceivedDate IS NOT NULL").select("GRID", "POID", "VendorID", "ReceivedDate", "ReceivedQuantity")
        .join(prices, "POID", "left").join(billed, "GRID", "left")
        .select("VendorID", "ReceivedDate", value.alias("Value"), opened.alias("Opened"), F.coalesce(closed, last).alias("Closed"))
        .where("Opened <= Closed"))
    spans = open_receipts.groupBy("VendorID", "Opened", "Closed").agg(
        F.count(F.lit(1)).alias("n"), F.sum("Value").alias("Value"), F.min("ReceivedDate").alias("Oldest"))
    months = F.transform(F.sequence(F.trunc("Opened", "MM"), F.trunc("Closed", "MM"), F.expr("INTERVAL 1 MONTH")), F.last_day)
    return spans.withColumn("MonthEnd", F.explode(months)).groupBy("MonthEnd", "VendorID").agg(
        F.sum("n").alias("OpenReceipts"), F.sum("Value").cast("double").alias("OpenValue"), F.min("Oldest").alias("OldestReceived"))


RECEIVED_NOT_INVOICED_SQL = """, prices AS (
  SELECT POID, UnitPrice FROM clean_purchase_orders
  QUALIFY row_number() OVER (PARTITION BY POID ORDER BY LoadedAt DESC, UnitPrice DESC) = 1),
receipts AS (
  SELECT g.VendorID, g.ReceivedDate, coalesce(g.ReceivedQuantity * p.UnitPrice, 0)::DECIMAL(18,2) AS Value,
         (SELECT min(coalesce(i.InvoiceDate, i.LoadedAt::DATE)) FROM clean_invoices i WHERE i.GRID = g.GRID) AS Invoiced
  FROM clean_goods_receipts g LEFT JOIN prices p ON p.POID = g.POID
  WHERE g.ReceivedDate IS NOT NULL),
months AS (SELECT last_day(m::DATE) AS MonthEnd FROM range(DATE '2022-01-01', DATE '2025-01-01', INTERVAL 1 MONTH) r(m))
SELECT MonthEnd, VendorID, count(*) AS OpenReceipts, sum(Value)::DOUBLE AS OpenValue, min(ReceivedDate) AS OldestReceived
FROM months JOIN receipts ON ReceivedDate <= MonthEnd AND (Invoiced IS NULL OR Invoiced > MonthEnd)
GROUP BY MonthEnd, VendorID
"""
